"""Period figures per scorecard tab: sums of daily rows, divided once.

Every daily source is renamed to a common set of measures and the sources are
stacked with ``unionByName``.  Rows are summed per L2 first (a few dozen rows
per window), then tagged with tabs, which doubles them, then summed per tab.
A ratio is always sum over sum; daily ratios are never averaged, and daily
distinct counts are summed, never recounted.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from labtally.functions import one_minus, ratio
from labtally.operators.periods import outer_bounds, window_literals
from labtally.operators.tabs import tab_assign

L2 = "business_unit_l2"

# Measures that run to the revenue end of a window; all others are ratio
# inputs and run to its ratio end.
AMOUNT_MEASURES = ("revenue", "bookings")
COUNT_MEASURES = ("otd_shipped", "on_time", "tat_cases", "tat_sum",
                  "remake_shipped", "remakes", "lab_fault")
MEASURES = AMOUNT_MEASURES + COUNT_MEASURES


def _typed_sum(name: str):
    kind = "decimal(28,2)" if name in AMOUNT_MEASURES else "bigint"
    return F.expr(f"CAST(sum({name}) AS {kind}) AS {name}")


def stack(parts: list[DataFrame]) -> DataFrame:
    """Stack daily sources that carry different measures into one frame."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def period_sums(parts: list[DataFrame], tabs: DataFrame,
                start: dt.date | None = None, end: dt.date | None = None,
                windows: list[Row] | None = None) -> DataFrame:
    """Summed measures per tab, for one inclusive period or for several windows.

    ``parts`` hold ``report_date``, ``business_unit_l2`` and any of
    :data:`MEASURES`.  With ``start``/``end`` the result has one row per tabs
    row.  With ``windows`` (see ``periods.scorecard_windows``) it has one row
    per tab and range, carrying the window's dates; amount measures are summed
    up to ``revenue_end`` and counts up to ``ratio_end``.  A tab without rows
    keeps its row with NULL sums.
    """
    rows = stack(parts)
    measures = [m for m in MEASURES if m in rows.columns]
    frame = tabs.select("tab_order", "tab", "label")
    if windows is None:
        in_period = rows.where(F.col("report_date").between(F.lit(start), F.lit(end)))
        per_l2 = in_period.groupBy(L2).agg(*[_typed_sum(m) for m in measures])
        keys: list[str] = []
    else:
        lo, hi = outer_bounds(windows)
        near = rows.where(F.col("report_date").between(F.lit(lo), F.lit(hi)))
        day = F.col("report_date")
        around = F.filter(window_literals(windows), lambda w: (day >= w["start_date"])
                          & (day <= F.greatest(w["revenue_end"], w["ratio_end"])))
        joined = near.select("*", F.inline(around))
        capped = [F.when(F.col("report_date") <= F.col("revenue_end" if m in AMOUNT_MEASURES
                                                        else "ratio_end"), F.col(m)).alias(m)
                  for m in measures]
        per_l2 = (joined.select("range_name", L2, *capped)
                  .groupBy("range_name", L2).agg(*[_typed_sum(m) for m in measures]))
        keys = ["range_name"]
        frame = frame.select("*", F.inline(window_literals(windows)))
    per_tab = (tab_assign(per_l2, tabs).groupBy("tab", *keys)
               .agg(*[_typed_sum(m) for m in measures]))
    return frame.join(per_tab, ["tab", *keys], "left")


def with_ratios(sums: DataFrame) -> DataFrame:
    """Add every ratio whose inputs are present: otd, quality, tat,
    remake_rate and the rejected quality_by_remakes."""
    cols = set(sums.columns)
    added = {}
    if {"on_time", "otd_shipped"} <= cols:
        added["otd"] = ratio("on_time", "otd_shipped")
    if {"lab_fault", "remake_shipped"} <= cols:
        added["quality"] = one_minus(ratio("lab_fault", "remake_shipped"))
    if {"tat_sum", "tat_cases"} <= cols:
        added["tat"] = ratio("tat_sum", "tat_cases")
    if {"remakes", "remake_shipped"} <= cols:
        added["remake_rate"] = ratio("remakes", "remake_shipped")
    if {"lab_fault", "remakes"} <= cols:
        added["quality_by_remakes"] = one_minus(ratio("lab_fault", "remakes"))
    return sums.withColumns(added) if added else sums


def l1_period(parts: list[DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """Sums per top-level unit over a period, for the L1 daily tables.

    Turnaround from daily means is weighted by the day's case count."""
    rows = stack(parts).where(F.col("report_date").between(F.lit(start), F.lit(end)))
    aggs = []
    if "revenue" in rows.columns:
        aggs.append(F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    if "shipped_case_count" in rows.columns:
        aggs += [F.sum("shipped_case_count").alias("shipped_case_count"),
                 F.sum("on_time_case_count").alias("on_time_case_count")]
    if "avg_tat_business_days" in rows.columns:
        aggs += [F.sum("case_count").alias("case_count"),
                 F.sum(F.col("avg_tat_business_days") * F.col("case_count")).alias("_weighted_tat")]
    return rows.groupBy("business_unit_l1").agg(*aggs)
