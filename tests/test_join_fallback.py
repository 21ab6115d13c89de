"""With broadcasts disabled and skewed partitions split, as happens when the
key sets outgrow the broadcast threshold, the jobs return the same rows."""

from __future__ import annotations

import contextlib

import pytest
from pyspark.sql import functions as F

from labtally.operators.accounts import join_accounts
from labtally.plans import daily, query_sql, storage
from tests.compare import assert_same

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


@contextlib.contextmanager
def session_conf(spark, conf):
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_shuffle_join_plan_is_used(spark, odd, capsys):
    with session_conf(spark, LARGE_SCALE_CONF):
        daily.otd_daily_ops(spark, odd).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "BroadcastHashJoin" not in plan


def test_quarantine_counts_with_shuffle_joins(spark, odd, duck_odd, tmp_path):
    with session_conf(spark, LARGE_SCALE_CONF):
        df = storage.validate_shipments(spark, odd, out_dir=str(tmp_path))
        assert_same(df, duck_odd, query_sql("validate_shipments"))


def test_a_busy_account_is_dealt_to_many_tasks(spark):
    """Made up: one account ships every case."""
    rows = spark.range(4000).selectExpr("'A1' AS account_id", "string(id) AS case_number", "DATE'2026-05-04' AS report_date")
    accounts = spark.createDataFrame([("A1", True), ("A2", False)], "account string, flag boolean")
    conf = LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    with session_conf(spark, conf):
        joined = join_accounts(rows, accounts, "account")
        sizes = [r["count"] for r in joined.where("flag").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000
    assert max(sizes) < 1500
