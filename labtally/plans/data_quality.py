"""Data-quality jobs over the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import is_true, non_blank, ratio
from labtally.operators import invoices, quality, shipments
from labtally.sources import LabTables

FLOOR = settings.REPORTING_FLOOR
START = settings.DEFAULT_PERIOD_START
END = settings.DEFAULT_PERIOD_END
L2 = "business_unit_l2"
FACT_AND_MASTER_TABLES = ("shipped_cases", "invoice_lines", "line_items", "cases", "accounts")


def dq_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows per raw table, arrival time left out of the comparison."""
    t = LabTables(spark, root)
    return quality.duplicate_rows({name: getattr(t, name) for name in FACT_AND_MASTER_TABLES})


def dq_unmatched_products(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Order-line product numbers that match no product."""
    t = LabTables(spark, root)
    return quality.unmatched_products(t.line_items, t.products, floor)


def dq_unmatched_modes(spark: SparkSession, root: str) -> DataFrame:
    """Shipment and invoice rows whose case finds no mode."""
    t = LabTables(spark, root)
    return quality.unmatched_modes({"shipped_cases": t.shipped_cases,
                                    "invoice_lines": t.invoice_lines}, t.cases)


def dq_university_accounts(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Accounts the University rule excludes and the near misses it does not."""
    t = LabTables(spark, root)
    return quality.university_candidates(t.accounts, t.shipped_cases, floor=floor)


def late_rows_by_month(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Report months that kept receiving shipment rows after they closed."""
    return quality.late_rows_by_month(LabTables(spark, root).shipped_cases, floor).orderBy("report_month")


def dq_case_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Cases with several master rows or modes."""
    return quality.case_fanout(LabTables(spark, root).cases)


def dq_tat_grain(spark: SparkSession, root: str) -> DataFrame:
    """Cases with more than one turnaround row."""
    return quality.tat_grain(LabTables(spark, root).shipped_cases)


def dq_fault_share(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                   floor: dt.date = FLOOR) -> DataFrame:
    """Share of remakes tagged lab fault per unit over a period (operations table)."""
    t = LabTables(spark, root)
    daily = shipments.remake_daily(t.shipped_cases, t.accounts, floor)
    sums = (daily.where(F.col("report_date").between(F.lit(start), F.lit(end)))
            .groupBy(L2).agg(F.sum("remake_case_count").alias("remake_case_count"),
                             F.sum("lab_fault_remake_count").alias("lab_fault_remake_count")))
    return sums.withColumn("fault_share", ratio("lab_fault_remake_count", "remake_case_count"))


def fault_share_outliers(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Units and quarters whose share of remakes tagged lab fault is odd even for their size."""
    t = LabTables(spark, root)
    return quality.share_outliers(shipments.remake_daily(t.shipped_cases, t.accounts, floor))


def dq_revenue_only_units(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Units with revenue but never a shipped case."""
    t = LabTables(spark, root)
    revenue = invoices.revenue_daily_ops(t.invoice_lines, floor)
    shipped = is_true("is_shipped_case") & non_blank("case_number") & non_blank(L2)
    shipped_units = t.shipped_cases.where(shipped & (F.col("report_date") >= F.lit(floor))).select(L2).distinct()
    totals = revenue.groupBy(L2).agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                                     F.min("report_date").alias("first_date"),
                                     F.max("report_date").alias("last_date"))
    return totals.join(shipped_units, L2, "left_anti")


def bu_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """The observed (L1, L2) hierarchy and how often each source uses it."""
    t = LabTables(spark, root)
    return quality.bu_taxonomy(t.products, t.shipped_cases, t.invoice_lines)
