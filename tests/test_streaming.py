"""Live tables: whole versions for readers, and the same figures however rows are split into batches."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import non_blank
from labtally.operators.shipments import ratio_daily
from labtally.plans import scorecards
from labtally.sources import LabTables, read_table
from labtally.streaming import VersionedTable, live_ratios, live_scorecard, start_live_ratios, start_live_scorecard
from tests.lab_rows import ACCOUNTS, SHIPMENTS, write_lab


def same_rows(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_versions_are_whole_kept_and_never_repeated(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table", keep=2)
    assert table.latest() == -1
    with pytest.raises(LookupError):
        table.read()
    held = None
    for version in range(5):
        assert table.publish(spark.range(3).withColumn("of", F.lit(version)), version)
        if held is not None:  # opened before this version came
            assert {row["of"] for row in held.collect()} == {version - 1}
        held = table.read()
    assert not table.publish(spark.range(9).withColumn("of", F.lit(99)), 4)
    assert {row["of"] for row in table.read().collect()} == {4} and {row["of"] for row in table.read(3).collect()} == {3}
    with pytest.raises(LookupError):
        table.read(2)


def test_readers_get_one_version_while_others_are_published(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    table.publish(spark.range(50).withColumn("of", F.lit(0)), 0)
    done, seen, failed = threading.Event(), [], []

    def look() -> None:
        while not done.is_set():
            try:
                rows = table.read().groupBy("of").count().collect()
                seen.append(rows[0]["of"])
                assert [row["count"] for row in rows] == [50]
            except Exception as error:
                failed.append(error)

    reader = threading.Thread(target=look)
    reader.start()
    for version in range(1, 9):
        table.publish(spark.range(50).withColumn("of", F.lit(version)), version)
    done.set()
    reader.join()
    assert not failed and seen == sorted(seen)


def arrive(spark, rows, folder: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_ratios_of_split_cases_across_restarts(spark, tmp_path):
    lab = write_lab(spark, f"{tmp_path}/lab", shipped_cases=SHIPMENTS * 2, accounts=ACCOUNTS)
    shipped, accounts = read_table(spark, lab, "shipped_cases"), read_table(spark, lab, "accounts")
    for turn in range(3):  # rows of one case arrive in several batches, with a restart between them
        for part in range(2):
            rows = SHIPMENTS[turn * 2 + part::6] * 2
            arrive(spark, spark.createDataFrame(rows, shipped.schema), f"{tmp_path}/arriving")
        start_live_ratios(spark, f"{tmp_path}/arriving", accounts, f"{tmp_path}/result", f"{tmp_path}/progress", files_per_batch=1).awaitTermination()
    assert VersionedTable(spark, f"{tmp_path}/result").latest() == 5
    assert same_rows(live_ratios(spark, f"{tmp_path}/result"), ratio_daily(shipped, accounts))


def test_ratios_store_each_batch_once_and_keep_no_state_per_case(spark, tmp_path):
    lab = write_lab(spark, f"{tmp_path}/lab", shipped_cases=SHIPMENTS, accounts=ACCOUNTS)
    shipped, accounts = read_table(spark, lab, "shipped_cases"), read_table(spark, lab, "accounts")
    stored = f"{tmp_path}/result/rows"
    # Made up for the test: what a first batch that was stopped half way may have left.
    shipped.limit(1).drop("loaded_at").withColumn("report_month", F.lit(dt.date(2026, 5, 1))).write.partitionBy("report_month").parquet(f"{stored}/batch=0")
    for progress in ("progress", "progress", "lost progress"):  # the last run sees the first batch again
        arrive(spark, shipped, f"{tmp_path}/arriving") if progress == "progress" else None
        query = start_live_ratios(spark, f"{tmp_path}/arriving", accounts, f"{tmp_path}/result", f"{tmp_path}/{progress}")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    per_batch = spark.read.parquet(stored).groupBy("batch").count().collect()
    known = shipped.where((F.col("report_date") >= F.lit(settings.REPORTING_FLOOR)) & non_blank("business_unit_l2")).count()
    assert {row["batch"]: row["count"] for row in per_batch} == {0: known, 1: known}
    assert same_rows(live_ratios(spark, f"{tmp_path}/result"), ratio_daily(shipped.union(shipped), accounts))


def test_scorecard_whichever_stream_runs_ahead(spark, odd, tmp_path):
    tables, folders = LabTables(spark, odd), {name: f"{tmp_path}/{name}" for name in ("shipped_cases", "invoice_lines", "line_items")}
    start = dt.date(2026, 1, 1)

    def run() -> None:
        start_live_scorecard(spark, folders, tables, f"{tmp_path}/result", f"{tmp_path}/progress").awaitTermination()

    half = {"shipped_cases": F.crc32("case_number") % 2 == 0, "invoice_lines": F.lit(False), "line_items": F.col("received_date") < F.lit(start)}
    for name, test in half.items():
        arrive(spark, getattr(tables, name).where(F.coalesce(test, F.lit(False))), folders[name])
    run()
    assert live_scorecard(spark, f"{tmp_path}/result").count() == 50
    for name, test in half.items():
        arrive(spark, getattr(tables, name).where(~F.coalesce(test, F.lit(False))), folders[name])
    run()
    assert same_rows(live_scorecard(spark, f"{tmp_path}/result"), scorecards.scorecard_ranges(spark, odd))


def test_scorecard_keeps_no_state_per_case_and_adds_amounts_once(spark, odd, tmp_path):
    tables, folders = LabTables(spark, odd), {name: f"{tmp_path}/{name}" for name in ("shipped_cases", "invoice_lines", "line_items")}
    for name, folder in folders.items():
        getattr(tables, name).repartition(2).write.parquet(folder)
    query = start_live_scorecard(spark, folders, tables, f"{tmp_path}/result", f"{tmp_path}/progress", files_per_batch=dict.fromkeys(folders, 1))
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    assert VersionedTable(spark, f"{tmp_path}/result/totals").latest() == 1
    assert same_rows(live_scorecard(spark, f"{tmp_path}/result"), scorecards.scorecard_ranges(spark, odd))
