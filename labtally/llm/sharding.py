"""Deals records to weighted shards by rendezvous hashing.

Every shard draws a number from each record's key, and the luckiest draw takes
the record.  A record's shard depends on its key and the shards alone, so a new
shard takes records only into itself, each old one losing its fair part, and a
shard that leaves hands its own to the others.  Twice the weight gets twice the
records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.storage import stored


def _draw(key_hash: Column, shard: int, weight: float) -> Column:
    # The smallest of independent exponential times, each at its weight's pace, wins.
    even = (F.shiftrightunsigned(F.xxhash64(key_hash, F.lit(shard)), 12) + F.lit(0.5)) * F.lit(2.0**-52)
    return F.struct((-F.log(even) / F.lit(float(weight))).alias("time"), F.lit(shard).alias("shard"))


def shard_of(key_hash: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that takes a record; ``weights`` has one entry a shard, 0 for a shard that is closed."""
    draws = [_draw(key_hash, shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    if not draws:
        raise ValueError("no shard has a weight above 0")
    return F.array_min(F.array(*draws))["shard"]


def deal(records: DataFrame, key: str, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """``records`` with the ``shard`` of each and its ``slot`` there, counted from 0 without gaps.

    With ``grown``, ``grown_shard`` says where a record would be under those
    weights.  Columns that already bear one of these names are replaced.  Rows
    with equal keys, or none, share a shard and have slots of their own.

    Slots follow the order of the input.  Rows are counted by shard and part of
    the input and numbered within these, so no task sees a whole shard.
    """
    names = ["shard", "slot"] + ["grown_shard"] * (grown is not None)
    hashed = records.select(F.struct("*").alias("record"), F.xxhash64(key).alias("key_hash"),
                            F.monotonically_increasing_id().alias("row"))
    placed = hashed.select("record", "row", F.shiftright("row", 33).alias("part"), shard_of(F.col("key_hash"), weights).alias("shard"),
                           *([shard_of(F.col("key_hash"), grown).alias("grown_shard")] if grown is not None else []))
    placed = stored(placed, "dealt-records")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")))
    order = Window.partitionBy("shard", "part").orderBy("row")
    numbered = placed.withColumn("place", F.row_number().over(order) - 1).join(starts, ["shard", "part"])
    numbered = numbered.withColumn("slot", F.col("start") + F.col("place"))
    return numbered.select(*[F.col("record")[name].alias(name) for name in records.columns if name not in names], *names)


def write_shards(dealt: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write each shard to ``path/shard=N``, in files of consecutive slots."""
    file = F.floor(F.col("slot") / rows_per_file)
    (dealt.repartition("shard", file).sortWithinPartitions("shard", "slot")
     .write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path))
