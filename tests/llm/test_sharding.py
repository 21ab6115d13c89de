"""Sharding of small made-up records, held against its laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labtally.llm import sharding


def dealt(spark, count: int, weights, grown=None):
    records = spark.range(count).select(F.col("id").alias("key"), F.lit("x").alias("record"), F.lit(7).alias("slot"))
    return sharding.deal(records.repartition(5), "key", weights, grown).toPandas()


def test_slots_are_gapless_and_shares_follow_weights(spark):
    found = dealt(spark, 20_000, [1, 2, 0, 1])
    for _, rows in found.groupby("shard"):
        assert sorted(rows["slot"]) == list(range(len(rows)))
    shares = found.groupby("shard").size() / len(found)
    assert set(shares.index) == {0, 1, 3}
    assert shares[1] == pytest.approx(0.5, abs=0.02) and shares[0] == pytest.approx(0.25, abs=0.02)
    assert set(found["record"]) == {"x"} and len(found.columns) == 4


def test_a_new_shard_takes_records_only_into_itself(spark):
    found = dealt(spark, 5_000, [1] * 4, [1] * 5)
    moved = found[found["shard"] != found["grown_shard"]]
    assert set(moved["grown_shard"]) == {4} and 800 < len(moved) < 1_200
    again = dealt(spark, 5_000, [1] * 5)
    assert dict(zip(found["key"], found["grown_shard"])) == dict(zip(again["key"], again["shard"]))


def test_repeated_and_missing_keys(spark):
    rows = [("a",)] * 50 + [(None,)] * 50 + [("b",)]
    found = sharding.deal(spark.createDataFrame(rows, "key string"), "key", [1, 1]).toPandas()
    assert len(found) == 101
    assert found.groupby("key", dropna=False)["shard"].nunique().max() == 1
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert sharding.deal(spark.createDataFrame([], "key string"), "key", [1, 1]).count() == 0
    with pytest.raises(ValueError):
        sharding.deal(spark.createDataFrame(rows, "key string"), "key", [0, 0])


def test_written_shards_hold_consecutive_slots(spark, tmp_path):
    records = sharding.deal(spark.range(1_000), "id", [1, 1, 1])
    sharding.write_shards(records, f"{tmp_path}/shards", rows_per_file=100)
    stored = spark.read.parquet(f"{tmp_path}/shards").withColumn("file", F.input_file_name())
    files = stored.groupBy("shard", "file").agg(F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high")).collect()
    assert sum(x["n"] for x in files) == 1_000
    assert all(x["n"] <= 100 and x["high"] - x["low"] == x["n"] - 1 for x in files)
