"""Jobs that build one daily table each from the raw lab tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from labtally import settings
from labtally.operators import bookings, invoices, modes, shipments
from labtally.sources import LabTables

FLOOR = settings.REPORTING_FLOOR


def otd_daily_ops(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Shipped and on-time cases per day and unit, University accounts excluded."""
    t = LabTables(spark, root)
    return shipments.otd_daily(t.shipped_cases, t.accounts, floor)


def tat_daily_ops(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Turnaround sums and case counts per day and unit, University excluded."""
    t = LabTables(spark, root)
    return shipments.tat_daily(t.shipped_cases, t.accounts, floor)


def remake_daily_ops(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Shipped, remake and lab-fault remake cases per day and unit, University excluded."""
    t = LabTables(spark, root)
    return shipments.remake_daily(t.shipped_cases, t.accounts, floor)


def otd_daily_board(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """The on-time table with University accounts kept."""
    return shipments.otd_daily(LabTables(spark, root).shipped_cases, None, floor)


def tat_daily_board(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """The turnaround table with University accounts kept."""
    return shipments.tat_daily(LabTables(spark, root).shipped_cases, None, floor)


def remake_daily_board(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """The remake table with University accounts kept."""
    return shipments.remake_daily(LabTables(spark, root).shipped_cases, None, floor)


def revenue_daily_ops(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Revenue, invoices, lines and units per invoice date and unit."""
    return invoices.revenue_daily_ops(LabTables(spark, root).invoice_lines, floor)


def revenue_daily_l2_board(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Board revenue per invoice date and unit (non-blank L1, any L2)."""
    return invoices.revenue_daily_l2_board(LabTables(spark, root).invoice_lines, floor)


def bookings_daily_l2(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Product-native bookings per received date and the product's unit."""
    t = LabTables(spark, root)
    return bookings.bookings_daily_l2(t.line_items, t.products, floor)


def health_by_mode(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Case health per day, unit and analog/digital mode."""
    t = LabTables(spark, root)
    return modes.health_by_mode(t.shipped_cases, t.cases, floor)


def bu_health_daily(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Case health per day and unit for the whole lab."""
    return modes.bu_health_daily(LabTables(spark, root).shipped_cases, floor)


def revenue_by_mode(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Revenue per invoice date, unit and mode, keeping two-mode fan-out."""
    t = LabTables(spark, root)
    return modes.revenue_by_mode(t.invoice_lines, t.cases, floor)


def bookings_by_mode(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Invoice-line bookings per received date, billed unit and mode."""
    t = LabTables(spark, root)
    return modes.bookings_by_mode(t.invoice_lines, t.cases, floor)


def revenue_daily_l1(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Revenue per invoice date and top-level unit."""
    return invoices.revenue_daily_l1(LabTables(spark, root).invoice_lines, floor)


def otd_daily_l1(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Shipped and on-time cases per day and top-level unit, University kept."""
    return shipments.otd_daily_l1(LabTables(spark, root).shipped_cases, floor)


def tat_daily_l1(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Mean turnaround and cases per day and top-level unit."""
    return shipments.tat_daily_l1(LabTables(spark, root).shipped_cases, floor)


def bookings_daily_l1(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Invoice-line bookings per received date and top-level unit."""
    return invoices.bookings_daily_l1(LabTables(spark, root).invoice_lines, floor)


def ops_ratio_daily(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """On-time, turnaround and remake operations tables side by side."""
    t = LabTables(spark, root)
    return shipments.ratio_daily(t.shipped_cases, t.accounts, floor)


# Daily tables that are stored and published, by name.
DAILY_TABLES = {
    "otd_daily_ops": otd_daily_ops,
    "tat_daily_ops": tat_daily_ops,
    "remake_daily_ops": remake_daily_ops,
    "revenue_daily_ops": revenue_daily_ops,
    "bookings_daily_l2": bookings_daily_l2,
    "otd_daily_board": otd_daily_board,
    "tat_daily_board": tat_daily_board,
    "remake_daily_board": remake_daily_board,
    "revenue_daily_l2_board": revenue_daily_l2_board,
    "health_by_mode": health_by_mode,
    "revenue_by_mode": revenue_by_mode,
    "bookings_by_mode": bookings_by_mode,
}


_G = "report_date date, business_unit_l1 string, business_unit_l2 string, "

# Schemas of the stored daily tables (before the month partition column).
DAILY_SCHEMAS = {
    "otd_daily_ops": _G + "shipped_case_count bigint, on_time_case_count bigint",
    "tat_daily_ops": _G + "case_count bigint, tat_sum bigint",
    "remake_daily_ops": _G + "shipped_case_count bigint, remake_case_count bigint, lab_fault_remake_count bigint",
    "revenue_daily_ops": _G + "revenue decimal(28,2), invoice_count bigint, line_count bigint, "
                              "qualifying_units bigint",
    "bookings_daily_l2": _G + "bookings decimal(28,2)",
    "otd_daily_board": _G + "shipped_case_count bigint, on_time_case_count bigint",
    "tat_daily_board": _G + "case_count bigint, tat_sum bigint",
    "remake_daily_board": _G + "shipped_case_count bigint, remake_case_count bigint, "
                               "lab_fault_remake_count bigint",
    "revenue_daily_l2_board": _G + "revenue decimal(28,2)",
    "health_by_mode": _G + "analog_digital string, shipped_case_count bigint, on_time_case_count bigint, "
                           "remake_case_count bigint, lab_fault_remake_count bigint, "
                           "avg_tat_business_days double",
    "revenue_by_mode": _G + "analog_digital string, revenue decimal(28,2)",
    "bookings_by_mode": _G + "analog_digital string, bookings decimal(28,2)",
}
