"""Daily totals per business unit, kept current from streams of rows.

Money adds up by itself: a batch's amounts are added to the totals so far.  Case
counts do not, since a case must count once however its rows are spread over
batches.  So each batch of shipment rows is stored once, under its number and by
month, and the months that it touches are counted anew from their stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from labtally import settings
from labtally.operators import GRAIN
from labtally.operators.shipments import floor_rows, shipment_daily
from labtally.plans.storage import stored_months
from labtally.streaming.versions import VersionedTable

MONEY = ("revenue", "bookings")
COUNTS = ("otd_shipped", "on_time", "tat_rows", "tat_cases", "tat_sum", "remake_shipped", "remakes", "lab_fault")


def read_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream; new files are new rows."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _summed(rows: DataFrame) -> DataFrame:
    """One row per day and unit."""
    return rows.groupBy(*GRAIN).agg(*[F.sum(name).cast("decimal(28,2)" if name in MONEY else "bigint").alias(name)
                                      for name in rows.columns if name not in GRAIN])


def _start(rows: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_live_totals(changes: DataFrame, totals: VersionedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add a stream of amounts to ``totals``, one row per day and unit, as a new version after each batch.

    Versions are numbered like the batches of ``checkpoint``, so the two belong
    together, and a batch that runs again after a failure changes nothing.
    """
    def add(batch: DataFrame, number: int) -> None:
        latest = totals.latest()
        if number > latest:
            totals.publish(_summed(batch if latest < 0 else batch.unionByName(totals.read(latest))), number)

    return _start(changes, add, checkpoint, available_now)


def start_live_counts(shipped: DataFrame, accounts: DataFrame, rows_path: str, totals: VersionedTable, checkpoint: str,
                      floor: dt.date = settings.REPORTING_FLOOR, available_now: bool = True, amounts: DataFrame | None = None,
                      then: Callable[[DataFrame, int], object] | None = None) -> StreamingQuery:
    """Keep the operations case counts of a stream of shipment rows in ``totals``, like :func:`start_live_totals`.

    The rows are stored under ``rows_path``, which belongs to ``totals`` and
    ``checkpoint``.  ``amounts`` is a stream with a day, a unit and :data:`MONEY`,
    added up beside the counts.  ``then`` gets the new totals and the version's number.
    """
    spark, money = totals.spark, [] if amounts is None else list(MONEY)
    rows = floor_rows(shipped, floor).drop("loaded_at").withColumn("report_month", F.trunc("report_date", "month"))
    if amounts is not None:  # needed once, so they are stored without a month
        rows = rows.unionByName(amounts, allowMissingColumns=True)

    def add(batch: DataFrame, number: int) -> None:
        latest = totals.latest()
        if number > latest:
            folder = f"{rows_path}/batch={number}"
            batch.write.mode("overwrite").partitionBy("report_month").parquet(folder)
            months = sorted(stored_months(spark, folder))
            known = spark.read.schema(rows.schema).parquet(rows_path).where(F.col("report_month").isin(months))
            parts = [shipment_daily(known, accounts, floor).select(*GRAIN, *COUNTS)]
            if money:
                parts.append(spark.read.schema(rows.schema).parquet(folder).where(F.col("report_month").isNull()).select(*GRAIN, *money))
            if latest >= 0:
                untouched = ~F.trunc("report_date", "month").isin(months)
                parts.append(totals.read(latest).select(*GRAIN, *money, *[F.when(untouched, F.col(name)).alias(name) for name in COUNTS])
                             .dropna("all", subset=[*money, *COUNTS]))
            totals.publish(_summed(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)), number)
        if then:
            then(totals.read(number), number)

    return _start(rows, add, checkpoint, available_now)
