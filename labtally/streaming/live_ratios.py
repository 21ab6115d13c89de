"""Operations on-time, turnaround and remake tables kept current from a stream of shipment rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labtally import settings
from labtally.operators.shipments import ratio_columns
from labtally.sources.schemas import SHIPPED_CASES
from labtally.streaming.live_totals import read_stream, start_live_counts
from labtally.streaming.versions import VersionedTable


def start_live_ratios(spark: SparkSession, shipments_dir: str, accounts: DataFrame, result_path: str, checkpoint: str,
                      floor: dt.date = settings.REPORTING_FLOOR, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Stream shipment rows from ``shipments_dir`` (accounts static) and publish,
    after each batch, the counts behind the three operations tables.

    Read them with :func:`live_ratios`, at any moment."""
    rows = read_stream(spark, shipments_dir, SHIPPED_CASES, files_per_batch)
    return start_live_counts(rows, accounts, f"{result_path}/rows", VersionedTable(spark, result_path), checkpoint, floor, available_now)


def live_ratios(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest version: the three operations tables side by side, NULL where one lacks the day and unit."""
    return ratio_columns(VersionedTable(spark, result_path).read())
