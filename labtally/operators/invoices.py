"""Daily revenue and invoice-line bookings from invoice lines.

Invoice lines carry the billed unit (a location override may bill a line to
another unit than the product's own).  Repeated lines are not removed: every
row adds to the sums.  A sum over only NULL amounts stays NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import as_money, non_blank
from labtally.operators import GRAIN


def revenue_daily_ops(invoices: DataFrame, floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Operations revenue per invoice date and unit: revenue, distinct invoices,
    lines and qualifying units, for rows with a non-blank L2.

    The distinct invoice count is taken in two steps (per invoice, then per
    unit) so no row is expanded and both steps combine map-side.
    """
    rows = invoices.where(F.col("report_date") >= F.lit(floor)).where(non_blank("business_unit_l2"))
    per_invoice = rows.groupBy(*GRAIN, "invoice_number").agg(
        F.sum("line_revenue").alias("_revenue"),
        F.count("*").alias("_lines"),
        F.sum("qualifying_units").alias("_units"))
    return per_invoice.groupBy(*GRAIN).agg(
        as_money(F.sum("_revenue")).alias("revenue"),
        F.count("invoice_number").alias("invoice_count"),
        F.sum("_lines").alias("line_count"),
        F.sum("_units").alias("qualifying_units"))


def revenue_daily_l2_board(invoices: DataFrame, floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Board revenue per invoice date and unit for rows with a non-blank L1;
    the L2 is not tested, so blank and NULL L2 groups appear."""
    rows = invoices.where(F.col("report_date") >= F.lit(floor)).where(non_blank("business_unit_l1"))
    return rows.groupBy(*GRAIN).agg(as_money(F.sum("line_revenue")).alias("revenue"))


def revenue_daily_l1(invoices: DataFrame, floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Revenue per invoice date and top-level unit."""
    rows = invoices.where(F.col("report_date") >= F.lit(floor)).where(non_blank("business_unit_l1"))
    return (rows.groupBy("report_date", "business_unit_l1")
            .agg(as_money(F.sum("line_revenue")).alias("revenue")))


def bookings_daily_l1(invoices: DataFrame, floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Invoice-line bookings per received date and top-level unit."""
    rows = invoices.where(F.col("received_date") >= F.lit(floor)).where(non_blank("business_unit_l1"))
    return (rows.groupBy(F.col("received_date").alias("report_date"), "business_unit_l1")
            .agg(as_money(F.sum("line_revenue")).alias("bookings")))
