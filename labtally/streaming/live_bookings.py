"""Product-native daily bookings kept current from a stream of order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labtally import settings
from labtally.operators.bookings import booked_lines
from labtally.sources.schemas import LINE_ITEMS
from labtally.streaming.live_totals import read_stream, start_live_totals
from labtally.streaming.versions import VersionedTable


def start_live_bookings(spark: SparkSession, lines_dir: str, products: DataFrame, result_path: str, checkpoint: str,
                        floor: dt.date = settings.REPORTING_FLOOR, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Stream order lines from ``lines_dir`` (products static) and publish, after
    each batch, the bookings daily table of all lines read so far.

    Read it with ``VersionedTable(spark, result_path).read()``, at any moment.  A
    late line books on its own received day."""
    lines = read_stream(spark, lines_dir, LINE_ITEMS, files_per_batch)
    return start_live_totals(booked_lines(lines, products, floor), VersionedTable(spark, result_path), checkpoint, available_now)
