"""Tables split by analog or digital mode.

A case's modes are the distinct (case_number, analog_digital) pairs of the
case master, matched on the exact stored case number.  A case with two modes
puts its rows under both, on purpose: these tables keep that fan-out, and the
reconciliation jobs report it.

Facts are first reduced to one row per (day, unit, case) so the join with the
case master (which grows with the data and is shuffled, not broadcast) moves
as few rows as possible, and a hot blank case number becomes one row per
group before the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import as_money, is_true, non_blank
from labtally.operators import GRAIN

CASE = "case_number"
MODE = "analog_digital"


def case_modes(cases: DataFrame) -> DataFrame:
    """Distinct (case_number, analog_digital) pairs.

    A case's modes are gathered in one set, of at most a few values: repeated
    master rows combine before the shuffle, which is by case number alone, so
    the join with the facts needs no other."""
    modes = F.collect_set(F.struct(MODE)).alias("_modes")  # a set of structs keeps the NULL mode
    return cases.groupBy(CASE).agg(modes).select(CASE, F.inline("_modes"))


def _with_modes(per_case: DataFrame, cases: DataFrame) -> DataFrame:
    # A NULL case number never matches and gets mode NULL.
    return per_case.join(case_modes(cases), CASE, "left")


def _case_health(shipped: DataFrame, floor: dt.date) -> DataFrame:
    """Per day, unit and case: what its rows say.  Rows need a non-blank L1;
    L2, the shipped flag and the account are not tested."""
    rows = shipped.where(F.col("report_date") >= F.lit(floor)).where(non_blank("business_unit_l1"))
    remake_row = is_true("is_remake")
    return rows.groupBy(*GRAIN, CASE).agg(
        F.bool_or(is_true("is_on_time_delivery")).alias("_on_time"),
        F.bool_or(remake_row).alias("_remake"),
        F.bool_or(remake_row & is_true(F.col("remake_fault") == F.lit("Lab Fault"))).alias("_lab"),
        F.sum("tat_business_days").alias("_tat_sum"),
        F.count("tat_business_days").alias("_tat_rows"))


def _health_measures() -> list[Column]:
    has_case = F.col(CASE).isNotNull()
    return [
        F.count(CASE).alias("shipped_case_count"),
        F.count_if(has_case & F.col("_on_time")).alias("on_time_case_count"),
        F.count_if(has_case & F.col("_remake")).alias("remake_case_count"),
        F.count_if(has_case & F.col("_lab")).alias("lab_fault_remake_count"),
        F.try_divide(F.sum("_tat_sum").cast("double"),
                     F.sum("_tat_rows").cast("double")).alias("avg_tat_business_days")]


def health_by_mode(shipped: DataFrame, cases: DataFrame,
                   floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Case health per day, unit and mode: distinct cases shipped, on time,
    remade and remade for exactly 'Lab Fault', and the row-level mean turnaround."""
    return _with_modes(_case_health(shipped, floor), cases).groupBy(*GRAIN, MODE).agg(*_health_measures())


def bu_health_daily(shipped: DataFrame, floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """The same case health per day and unit, without the mode split: a case
    with two modes counts once here and twice there."""
    return _case_health(shipped, floor).groupBy(*GRAIN).agg(*_health_measures())


def _amount_by_mode(invoices: DataFrame, cases: DataFrame, date_column: str,
                    measure: str, floor: dt.date) -> DataFrame:
    rows = (invoices.where(F.col(date_column) >= F.lit(floor))
            .where(non_blank("business_unit_l1"))
            .select(F.col(date_column).alias("report_date"), "business_unit_l1",
                    "business_unit_l2", CASE, "line_revenue"))
    per_case = rows.groupBy(*GRAIN, CASE).agg(F.sum("line_revenue").alias("_amount"))
    return (_with_modes(per_case, cases).groupBy(*GRAIN, MODE)
            .agg(as_money(F.sum("_amount")).alias(measure)))


def revenue_by_mode(invoices: DataFrame, cases: DataFrame,
                    floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Revenue per invoice date, unit and mode; two-mode cases count twice."""
    return _amount_by_mode(invoices, cases, "report_date", "revenue", floor)


def bookings_by_mode(invoices: DataFrame, cases: DataFrame,
                     floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Invoice-line bookings per received date, billed unit and mode."""
    return _amount_by_mode(invoices, cases, "received_date", "bookings", floor)
