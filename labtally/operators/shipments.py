"""Daily case tables from shipment facts.

Case counts are distinct counts of ``case_number`` as stored.  Instead of
several ``count(DISTINCT ...)`` aggregates (which Spark expands into one copy
of every row per distinct expression), each table first reduces the rows to
one per (day, unit, case) with boolean flags, then counts flagged cases.  Both
steps aggregate partially before their shuffle, so a hot group (a blank case
number, a busy day) is collapsed on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import is_true, non_blank
from labtally.operators import GRAIN
from labtally.operators.accounts import drop_excluded_accounts, excluded_account_keys, join_accounts

CASE = "case_number"


def _after_floor(df: DataFrame, floor: dt.date, column: str = "report_date") -> DataFrame:
    return df.where(F.col(column) >= F.lit(floor))


def lab_fault_substring(fault: Column) -> Column:
    """Operations rule: the fault, lower-cased, contains 'lab' anywhere."""
    return F.coalesce(F.lower(fault).contains("lab"), F.lit(False))


def shipment_daily(shipped: DataFrame, accounts: DataFrame | None = None,
                   floor: dt.date = settings.REPORTING_FLOOR,
                   segments=settings.EXCLUDED_SEGMENTS,
                   prefilter: Column | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """All three shipment ratio sources in one pass over the facts.

    Keeps rows on or after ``floor`` with a non-blank L2 and, when
    ``accounts`` is given, without excluded accounts.  Returns one row per
    (report_date, L1, L2) with:

    * ``otd_shipped`` / ``on_time``: shipped cases (a row with
      ``is_shipped_case`` true and a non-blank case number) and those with any
      such row on time;
    * ``tat_rows``, ``tat_cases``, ``tat_sum``: rows with a turnaround,
      distinct non-NULL cases among them, and the row sum of turnaround;
    * ``remake_shipped``, ``remakes``, ``lab_fault``: distinct non-NULL cases,
      those with a remake row, and those with a remake row whose fault
      contains 'lab'.

    With ``by``, columns of ``shipped`` that split the groups further, each part
    is counted as if it were alone.

    A group is in the on-time table when ``otd_shipped > 0``, in the TAT table
    when ``tat_rows > 0`` and always in the remake table.  Columns a caller
    does not select are pruned by the optimizer, down to the Parquet scan.
    """
    kept = (F.col("report_date") >= F.lit(floor)) & non_blank("business_unit_l2")
    if prefilter is not None:
        kept = kept & prefilter
    rows = shipped.where(kept).select(*by, *GRAIN, CASE, "account_id", "is_shipped_case",
                                      "is_on_time_delivery", "tat_business_days", "is_remake",
                                      "remake_fault")
    if accounts is not None:
        rows = drop_excluded_accounts(rows, accounts, segments)
    shipped_row = is_true("is_shipped_case")
    remake_row = is_true("is_remake")
    per_case = rows.groupBy(*by, *GRAIN, CASE).agg(
        F.bool_or(shipped_row).alias("_otd"),
        F.bool_or(shipped_row & is_true("is_on_time_delivery")).alias("_on_time"),
        F.count("tat_business_days").alias("_tat_rows"),
        F.sum("tat_business_days").alias("_tat_sum"),
        F.bool_or(remake_row).alias("_remake"),
        F.bool_or(remake_row & lab_fault_substring(F.col("remake_fault"))).alias("_lab"),
    )
    has_case = F.col(CASE).isNotNull()
    otd_case = F.col("_otd") & non_blank(CASE)
    return per_case.groupBy(*by, *GRAIN).agg(
        F.count_if(otd_case).alias("otd_shipped"),
        F.count_if(otd_case & F.col("_on_time")).alias("on_time"),
        F.sum("_tat_rows").alias("tat_rows"),
        F.count_if(has_case & (F.col("_tat_rows") > 0)).alias("tat_cases"),
        F.sum("_tat_sum").alias("tat_sum"),
        F.count(CASE).alias("remake_shipped"),
        F.count_if(has_case & F.col("_remake")).alias("remakes"),
        F.count_if(has_case & F.col("_lab")).alias("lab_fault"),
    )


_COMBINED = ("otd_shipped", "on_time", "tat_rows", "tat_cases", "tat_sum",
             "remake_shipped", "remakes", "lab_fault")


def daily_all_and_subset(rows: DataFrame, subset: Column) -> DataFrame:
    """:func:`shipment_daily`'s measures twice from one aggregation: over all
    ``rows`` (columns ``all_*``) and over the rows where ``subset`` holds
    (``sub_*``), plus the row counts ``all_rows`` and ``sub_rows``.

    ``rows`` are shipment rows already past the floor with a non-blank L2.
    Every per-case flag is taken over both row sets, so one shuffle of the facts
    serves two variants of the daily tables.  Split with :func:`variant_rows`.
    """
    shipped_row = is_true("is_shipped_case")
    remake_row = is_true("is_remake")
    tat = F.col("tat_business_days")
    flags = {
        "_otd": shipped_row,
        "_on_time": shipped_row & is_true("is_on_time_delivery"),
        "_remake": remake_row,
        "_lab": remake_row & lab_fault_substring(F.col("remake_fault")),
    }
    aggs = []
    for prefix, keep in (("all", F.lit(True)), ("sub", F.coalesce(subset, F.lit(False)))):
        aggs += [F.bool_or(keep & cond).alias(f"{prefix}{name}") for name, cond in flags.items()]
        aggs += [F.count(F.when(keep, tat)).alias(f"{prefix}_tat_rows"),
                 F.sum(F.when(keep, tat)).alias(f"{prefix}_tat_sum"),
                 F.count_if(keep).alias(f"{prefix}_rows")]
    per_case = rows.groupBy(*GRAIN, CASE).agg(*aggs)
    has_case = F.col(CASE).isNotNull()
    sums = []
    for prefix in ("all", "sub"):
        def c(name: str, prefix: str = prefix) -> Column:
            return F.col(f"{prefix}{name}")
        otd_case = c("_otd") & non_blank(CASE)
        present = has_case & (c("_rows") > 0)
        sums += [
            F.count_if(otd_case).alias(f"{prefix}_otd_shipped"),
            F.count_if(otd_case & c("_on_time")).alias(f"{prefix}_on_time"),
            F.sum(c("_tat_rows")).alias(f"{prefix}_tat_rows"),
            F.count_if(has_case & (c("_tat_rows") > 0)).alias(f"{prefix}_tat_cases"),
            F.sum(c("_tat_sum")).alias(f"{prefix}_tat_sum"),
            F.count_if(present).alias(f"{prefix}_remake_shipped"),
            F.count_if(present & c("_remake")).alias(f"{prefix}_remakes"),
            F.count_if(present & c("_lab")).alias(f"{prefix}_lab_fault"),
            F.sum(c("_rows")).alias(f"{prefix}_rows"),
        ]
    return per_case.groupBy(*GRAIN).agg(*sums)


def variant_rows(both: DataFrame, prefix: str) -> DataFrame:
    """One variant ('all' or 'sub') of :func:`daily_all_and_subset`, with
    :func:`shipment_daily`'s columns; groups without rows in it are absent."""
    return (both.where(F.col(f"{prefix}_rows") > 0)
            .select(*GRAIN, *[F.col(f"{prefix}_{m}").alias(m) for m in _COMBINED]))


def floor_rows(shipped: DataFrame, floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Shipment rows every shipment daily table starts from: on or after the
    floor with a non-blank L2, narrowed to the columns the tables read."""
    return (shipped.where((F.col("report_date") >= F.lit(floor)) & non_blank("business_unit_l2"))
            .select(*GRAIN, CASE, "account_id", "is_shipped_case", "is_on_time_delivery",
                    "tat_business_days", "is_remake", "remake_fault", "loaded_at"))


# Which variant of the two-way pass each profile is.
PROFILE_VARIANT = {"ops": "sub", "board": "all"}


def shipment_daily_both(shipped: DataFrame, accounts: DataFrame,
                        floor: dt.date = settings.REPORTING_FLOOR,
                        segments=settings.EXCLUDED_SEGMENTS) -> DataFrame:
    """:func:`shipment_daily` for both profiles side by side, from one pass.

    Instead of dropping excluded accounts, each row is flagged by a left join
    with the distinct excluded keys: the board profile is all rows, the
    operations profile the rows of other accounts.  ``profile_rows`` splits
    the result; persist this frame, not the splits, when both are used.
    """
    keys = excluded_account_keys(accounts, segments).distinct().withColumn("_excluded", F.lit(True))
    rows = join_accounts(floor_rows(shipped, floor), keys, "_excluded_account")
    return daily_all_and_subset(rows, ~is_true("_excluded"))


def profile_rows(both: DataFrame, profile: str) -> DataFrame:
    """One profile's rows of :func:`shipment_daily_both`, with
    :func:`shipment_daily`'s columns; a group whose rows all belong to
    excluded accounts is absent from 'ops'."""
    return variant_rows(both, PROFILE_VARIANT[profile])


def shipment_daily_profiles(shipped: DataFrame, accounts: DataFrame,
                            floor: dt.date = settings.REPORTING_FLOOR,
                            segments=settings.EXCLUDED_SEGMENTS) -> tuple[DataFrame, DataFrame]:
    """``(ops, board)`` :func:`shipment_daily` tables from one pass."""
    both = shipment_daily_both(shipped, accounts, floor, segments)
    return profile_rows(both, "ops"), profile_rows(both, "board")


def otd_daily(shipped: DataFrame, accounts: DataFrame | None = None,
              floor: dt.date = settings.REPORTING_FLOOR,
              segments=settings.EXCLUDED_SEGMENTS) -> DataFrame:
    """Shipped and on-time case counts per day and unit.

    Only rows with ``is_shipped_case`` true and a non-blank case number count;
    a case is on time when any of its rows in the group is.  With ``accounts``
    the excluded (University) accounts are dropped: the operations table;
    without, they are kept: the board table.
    """
    prefilter = (F.col("is_shipped_case") == F.lit(True)) & non_blank(CASE)
    return otd_columns(shipment_daily(shipped, accounts, floor, segments, prefilter))


def otd_columns(daily: DataFrame) -> DataFrame:
    """The on-time table out of :func:`shipment_daily`'s combined rows."""
    return (daily.where(F.col("otd_shipped") > 0)
            .select(*GRAIN, F.col("otd_shipped").alias("shipped_case_count"),
                    F.col("on_time").alias("on_time_case_count")))


def tat_daily(shipped: DataFrame, accounts: DataFrame | None = None,
              floor: dt.date = settings.REPORTING_FLOOR,
              segments=settings.EXCLUDED_SEGMENTS) -> DataFrame:
    """Turnaround per day and unit: distinct non-NULL cases with a turnaround
    row, and the sum of turnaround over every such row (so a case with two
    turnaround rows adds both).  The period mean is sum(tat_sum) / sum(case_count)."""
    daily = shipment_daily(shipped, accounts, floor, segments,
                           F.col("tat_business_days").isNotNull())
    return tat_columns(daily)


def tat_columns(daily: DataFrame) -> DataFrame:
    """The turnaround table out of :func:`shipment_daily`'s combined rows."""
    return (daily.where(F.col("tat_rows") > 0)
            .select(*GRAIN, F.col("tat_cases").alias("case_count"), "tat_sum"))


def remake_daily(shipped: DataFrame, accounts: DataFrame | None = None,
                 floor: dt.date = settings.REPORTING_FLOOR,
                 segments=settings.EXCLUDED_SEGMENTS) -> DataFrame:
    """Distinct cases per day and unit, those remade, and those remade for a
    lab fault (fault text containing 'lab', any capitals).  Neither the shipped
    flag nor a blank case number is tested here."""
    return remake_columns(shipment_daily(shipped, accounts, floor, segments))


def remake_columns(daily: DataFrame) -> DataFrame:
    """The remake table out of :func:`shipment_daily`'s combined rows."""
    return daily.select(*GRAIN, F.col("remake_shipped").alias("shipped_case_count"),
                        F.col("remakes").alias("remake_case_count"),
                        F.col("lab_fault").alias("lab_fault_remake_count"))


def ratio_daily(shipped: DataFrame, accounts: DataFrame | None = None,
                floor: dt.date = settings.REPORTING_FLOOR,
                segments=settings.EXCLUDED_SEGMENTS) -> DataFrame:
    """The on-time, turnaround and remake tables side by side, one row per key
    present in any of them, NULL where a table lacks the key.  With
    ``accounts`` these are the operations tables, without the board tables."""
    return ratio_columns(shipment_daily(shipped, accounts, floor, segments))


def ratio_columns(daily: DataFrame) -> DataFrame:
    """Combined rows with NULL measures where a table lacks the key."""
    in_otd = F.col("otd_shipped") > 0
    in_tat = F.col("tat_rows") > 0
    return daily.select(
        *GRAIN,
        F.when(in_otd, F.col("otd_shipped")).alias("otd_shipped"),
        F.when(in_otd, F.col("on_time")).alias("on_time"),
        F.when(in_tat, F.col("tat_cases")).alias("tat_cases"),
        F.when(in_tat, F.col("tat_sum")).alias("tat_sum"),
        "remake_shipped", "remakes", "lab_fault")


def otd_daily_l1(shipped: DataFrame, floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Shipped and on-time cases per day and top-level unit, University kept.

    Rows need a non-blank L1 only; a case under two L2 values of one L1 counts
    once."""
    rows = _after_floor(shipped, floor).where(non_blank("business_unit_l1"))
    per_case = (rows.groupBy("report_date", "business_unit_l1", CASE)
                .agg(F.bool_or(is_true("is_on_time_delivery")).alias("_on_time")))
    return per_case.groupBy("report_date", "business_unit_l1").agg(
        F.count(CASE).alias("shipped_case_count"),
        F.count_if(F.col(CASE).isNotNull() & F.col("_on_time")).alias("on_time_case_count"))


def tat_daily_l1(shipped: DataFrame, floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Distinct cases and the row-level mean turnaround per day and top-level unit."""
    rows = (_after_floor(shipped, floor)
            .where(non_blank("business_unit_l1") & F.col("tat_business_days").isNotNull()))
    per_case = rows.groupBy("report_date", "business_unit_l1", CASE).agg(
        F.sum("tat_business_days").alias("_tat_sum"), F.count("*").alias("_tat_rows"))
    return per_case.groupBy("report_date", "business_unit_l1").agg(
        F.count(CASE).alias("case_count"),
        F.try_divide(F.sum("_tat_sum").cast("double"),
                     F.sum("_tat_rows").cast("double")).alias("avg_tat_business_days"))
