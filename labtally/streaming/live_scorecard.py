"""The whole dashboard kept current while shipments, invoices and order lines arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labtally import settings
from labtally.functions import non_blank
from labtally.operators import GRAIN, metrics, periods
from labtally.operators.bookings import booked_lines
from labtally.operators.shipments import ratio_columns
from labtally.plans.scorecards import RANGE_COLUMNS
from labtally.sources import LabTables
from labtally.sources.schemas import INVOICE_LINES, LINE_ITEMS, SHIPPED_CASES
from labtally.streaming.live_totals import COUNTS, MONEY, read_stream, start_live_counts
from labtally.streaming.versions import VersionedTable


def revenue_changes(lines: DataFrame, floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """What each invoice line adds to the operations revenue of its day and unit."""
    kept = lines.where((F.col("report_date") >= F.lit(floor)) & non_blank("business_unit_l2"))
    return kept.select(*GRAIN, F.col("line_revenue").cast("decimal(28,2)").alias("revenue"))


def scorecard_of(totals: DataFrame, static: LabTables, as_of: dt.date) -> DataFrame:
    """Every tab and range as of a day, from daily totals."""
    ratios = ratio_columns(totals.fillna(0, list(COUNTS)))
    parts = [totals.select("report_date", "business_unit_l2", *MONEY),
             ratios.select("report_date", "business_unit_l2", *metrics.COUNT_MEASURES)]
    windows = periods.scorecard_windows(static.holidays, as_of, settings.RANGE_NAMES)
    return metrics.with_ratios(metrics.period_sums(parts, static.tabs, windows=windows)).select(*RANGE_COLUMNS)


def start_live_scorecard(spark: SparkSession, arrivals: dict[str, str], static: LabTables, result_path: str, checkpoint: str,
                         as_of: dt.date = settings.DEFAULT_AS_OF, floor: dt.date = settings.REPORTING_FLOOR,
                         files_per_batch: dict[str, int] | None = None, available_now: bool = True) -> StreamingQuery:
    """Publish a complete new scorecard after each batch of new rows.

    ``arrivals`` names the folders in which ``shipped_cases``, ``invoice_lines``
    and ``line_items`` arrive; ``static`` holds accounts, products, tabs and
    holidays.  All three run in one query, so a batch and its version cover them
    together.  Read the scorecard with :func:`live_scorecard`, at any moment.
    """
    def rows(name: str, schema) -> DataFrame:
        return read_stream(spark, arrivals[name], schema, (files_per_batch or {}).get(name))

    amounts = revenue_changes(rows("invoice_lines", INVOICE_LINES), floor).unionByName(
        booked_lines(rows("line_items", LINE_ITEMS), static.products, floor), allowMissingColumns=True)
    cards = VersionedTable(spark, f"{result_path}/scorecard")
    return start_live_counts(rows("shipped_cases", SHIPPED_CASES), static.accounts, f"{result_path}/rows",
                             VersionedTable(spark, f"{result_path}/totals"), checkpoint, floor, available_now, amounts,
                             then=lambda totals, number: cards.publish(scorecard_of(totals, static, as_of), number))


def live_scorecard(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest whole scorecard."""
    return VersionedTable(spark, f"{result_path}/scorecard").read()
