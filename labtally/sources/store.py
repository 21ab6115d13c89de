"""Storing derived tables under the output root.

Each run of a job writes a folder of its own under the table's name, so results
and views of earlier runs stay readable, and a job that dies half way leaves the
last good table alone.  Month-partitioned daily tables are the exception: a
refresh replaces the months it touches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from labtally.session import output_root


def table_location(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return f"{output_root(spark, out_dir)}/{name}"


def run_location(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A new folder under the table's name; later runs sort after earlier ones."""
    now = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_location(spark, name, out_dir)}/run={now}-{uuid.uuid4().hex[:8]}"


def store_table(df: DataFrame, name: str, out_dir: str | None = None,
                small: bool = False) -> DataFrame:
    """Write ``df`` as a new run of table ``name`` and return what was stored.

    Reading the stored copy back cuts the lineage: later steps depend on the
    files, not on recomputing the plan.  ``small`` writes one file, for
    results that are small by construction (a scorecard has one row per tab).
    """
    spark = df.sparkSession
    path = run_location(spark, name, out_dir)
    (df.coalesce(1) if small else df).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class CopyMismatch(ValueError):
    """A stored copy does not hold exactly its source's rows."""


def row_checksum(columns: list[str]) -> list[Column]:
    """The number of rows and a sum over their hashes, whatever their order.

    NULLs are hashed by their place too, so a value that slips into the next column shows."""
    row = F.xxhash64(*columns, *[F.isnull(name) for name in columns])
    return [F.count("*").alias("row_count"), F.coalesce(F.sum(row.cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)").alias("checksum")]


def confirm_copy(name: str, written: dict, found: dict) -> None:
    """Fail unless what was read back has the count and checksum of what was written."""
    if any(written[key] != found[key] for key in ("row_count", "checksum")):
        raise CopyMismatch(f"{name}: wrote {written['row_count']} rows, found {found['row_count']}, or rows with other values")


def store_copy(df: DataFrame, name: str, out_dir: str | None = None, **also: Column) -> tuple[DataFrame, dict]:
    """Store ``df`` and prove that every row arrived: its checksum is taken while
    it is written and again from the files.  Returns the copy and, from the same
    reading, its ``row_count`` and the aggregates in ``also``."""
    seen = Observation(f"rows of {name}")
    stored = store_table(df.observe(seen, *row_checksum(df.columns)), name, out_dir)
    found = stored.agg(*row_checksum(df.columns), *[value.alias(key) for key, value in also.items()]).first().asDict()
    confirm_copy(name, seen.get, found)
    return stored, found
