"""Scorecard jobs: period figures per tab, ranges as of a date, targets and
the monthly heat map.  Operations figures leave University accounts out of
the ratios; board figures keep them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import ratio
from labtally.operators import bookings as bookings_ops
from labtally.operators import invoices, metrics, periods, shipments, tabs as tab_ops, targets
from labtally.plans.storage import refresh_all, stored_daily_table
from labtally.sources import LabTables
from labtally.sources.store import run_location, store_table

FLOOR = settings.REPORTING_FLOOR
START = settings.DEFAULT_PERIOD_START
END = settings.DEFAULT_PERIOD_END
AS_OF = settings.DEFAULT_AS_OF
L2 = "business_unit_l2"
SCORECARD_COLUMNS = ["tab_order", "tab", "label", "revenue", "bookings",
                     "otd", "quality", "tat", "remake_rate"]
RANGE_COLUMNS = ["tab_order", "tab", "range_name", "start_date", "revenue_end", "ratio_end",
                 "revenue", "bookings", "otd", "quality", "tat", "remake_rate"]


def _revenue_part(t: LabTables, profile: str, floor: dt.date) -> DataFrame:
    daily = (invoices.revenue_daily_ops(t.invoice_lines, floor) if profile == "ops"
             else invoices.revenue_daily_l2_board(t.invoice_lines, floor))
    return daily.select("report_date", L2, "revenue")


def _bookings_part(t: LabTables, floor: dt.date) -> DataFrame:
    return (bookings_ops.bookings_daily_l2(t.line_items, t.products, floor)
            .select("report_date", L2, "bookings"))


def _ratio_part(t: LabTables, profile: str, floor: dt.date) -> DataFrame:
    accounts = t.accounts if profile == "ops" else None
    return (shipments.ratio_daily(t.shipped_cases, accounts, floor)
            .select("report_date", L2, *metrics.COUNT_MEASURES))


def scorecard_parts(t: LabTables, profile: str = "ops", floor: dt.date = FLOOR) -> list[DataFrame]:
    """The daily sources of all six metrics for a profile ('ops' or 'board')."""
    if profile not in ("ops", "board"):
        raise ValueError(f"unknown profile {profile!r}")
    return [_revenue_part(t, profile, floor), _bookings_part(t, floor), _ratio_part(t, profile, floor)]


def scorecard_frame(t: LabTables, start: dt.date, end: dt.date, profile: str = "ops",
                    floor: dt.date = FLOOR) -> DataFrame:
    """All measures and ratios per tab for one period (one row per tabs row)."""
    sums = metrics.period_sums(scorecard_parts(t, profile, floor), t.tabs, start, end)
    return metrics.with_ratios(sums)


# Stored daily tables behind each profile's scorecard, with their measure names.
STORED_SOURCES = {
    "ops": {"revenue_daily_ops": {"revenue": "revenue"},
            "bookings_daily_l2": {"bookings": "bookings"},
            "otd_daily_ops": {"otd_shipped": "shipped_case_count", "on_time": "on_time_case_count"},
            "tat_daily_ops": {"tat_cases": "case_count", "tat_sum": "tat_sum"},
            "remake_daily_ops": {"remake_shipped": "shipped_case_count", "remakes": "remake_case_count",
                                 "lab_fault": "lab_fault_remake_count"}},
    "board": {"revenue_daily_l2_board": {"revenue": "revenue"},
              "bookings_daily_l2": {"bookings": "bookings"},
              "otd_daily_board": {"otd_shipped": "shipped_case_count", "on_time": "on_time_case_count"},
              "tat_daily_board": {"tat_cases": "case_count", "tat_sum": "tat_sum"},
              "remake_daily_board": {"remake_shipped": "shipped_case_count",
                                     "remakes": "remake_case_count",
                                     "lab_fault": "lab_fault_remake_count"}},
}


def served_scorecard(spark: SparkSession, tabs: DataFrame, start: dt.date, end: dt.date,
                     profile: str = "ops", out_dir: str | None = None) -> DataFrame:
    """The scorecard read from the stored daily tables (see
    ``storage.refresh_daily_tables``) instead of the facts: only the period's
    month partitions are read, so the cost follows the period, not the history."""
    sums = metrics.period_sums(stored_parts(spark, profile, start, end, out_dir), tabs, start, end)
    return metrics.with_ratios(sums).select(*SCORECARD_COLUMNS).orderBy("tab_order")


def served_ops_scorecard(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 6, 10),
                         end: dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """The operations scorecard answered from daily tables stored for it.

    The five tables are stored by month over the whole history, in a folder of
    this run; the answer reads only the months the period touches.  For more
    periods over the same copy, call :func:`served_scorecard` on its folder."""
    store = run_location(spark, "served", out_dir)
    refresh_all(spark, root, FLOOR, None, store, names=STORED_SOURCES["ops"])
    return served_scorecard(spark, LabTables(spark, root).tabs, start, end, "ops", store)


def _scorecard(spark, root, start, end, profile, floor, out_dir, name):
    t = LabTables(spark, root)
    card = scorecard_frame(t, start, end, profile, floor).select(*SCORECARD_COLUMNS)
    return store_table(card, name, out_dir, small=True).orderBy("tab_order")


def ops_scorecard(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                  floor: dt.date = FLOOR, out_dir: str | None = None) -> DataFrame:
    """The scorecard a user opens: six metrics for every tab over a period,
    University excluded from the ratios.  Stored as table ``ops_scorecard``."""
    return _scorecard(spark, root, start, end, "ops", floor, out_dir, "ops_scorecard")


def board_scorecard(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                    floor: dt.date = FLOOR, out_dir: str | None = None) -> DataFrame:
    """The same scorecard from the board tables, University included.
    Stored as table ``board_scorecard``."""
    return _scorecard(spark, root, start, end, "board", floor, out_dir, "board_scorecard")


def _kpi(spark, root, parts_of, columns, start, end):
    t = LabTables(spark, root)
    sums = metrics.period_sums(parts_of(t), t.tabs, start, end)
    return metrics.with_ratios(sums).select(*columns).orderBy("tab_order")


def _renamed(df: DataFrame, **names: str) -> DataFrame:
    return df.select("report_date", L2, *[F.col(src).alias(dst) for dst, src in names.items()])


def kpi_revenue(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                floor: dt.date = FLOOR) -> DataFrame:
    """Operations revenue per tab for a period, by invoice date."""
    return _kpi(spark, root, lambda t: [_revenue_part(t, "ops", floor)],
                ["tab_order", "tab", "revenue"], start, end)


def kpi_bookings(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                 floor: dt.date = FLOOR) -> DataFrame:
    """Product-native bookings per tab for a period, by received date."""
    return _kpi(spark, root, lambda t: [_bookings_part(t, floor)],
                ["tab_order", "tab", "bookings"], start, end)


def kpi_otd(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
            floor: dt.date = FLOOR) -> DataFrame:
    """On-time ratio per tab: summed on-time over summed shipped cases."""
    def parts(t):
        daily = shipments.otd_daily(t.shipped_cases, t.accounts, floor)
        return [_renamed(daily, otd_shipped="shipped_case_count", on_time="on_time_case_count")]
    out = _kpi(spark, root, parts, ["tab_order", "tab", "on_time", "otd_shipped", "otd"], start, end)
    return out.withColumnsRenamed({"on_time": "on_time_case_count", "otd_shipped": "shipped_case_count"})


def _remake_parts(floor):
    def parts(t):
        daily = shipments.remake_daily(t.shipped_cases, t.accounts, floor)
        return [_renamed(daily, remake_shipped="shipped_case_count", remakes="remake_case_count",
                         lab_fault="lab_fault_remake_count")]
    return parts


_REMAKE_NAMES = {"lab_fault": "lab_fault_remake_count", "remakes": "remake_case_count",
                 "remake_shipped": "shipped_case_count"}


def kpi_quality(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                floor: dt.date = FLOOR) -> DataFrame:
    """Quality per tab: one minus lab-fault remakes over shipped cases."""
    out = _kpi(spark, root, _remake_parts(floor),
               ["tab_order", "tab", "lab_fault", "remake_shipped", "quality"], start, end)
    return out.withColumnsRenamed(_REMAKE_NAMES)


def kpi_remake_rate(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                    floor: dt.date = FLOOR) -> DataFrame:
    """Remake rate per tab: remade cases over shipped cases."""
    out = _kpi(spark, root, _remake_parts(floor),
               ["tab_order", "tab", "remakes", "remake_shipped", "remake_rate"], start, end)
    return out.withColumnsRenamed(_REMAKE_NAMES)


def kpi_quality_by_remakes(spark: SparkSession, root: str, start: dt.date = START,
                           end: dt.date = END, floor: dt.date = FLOOR) -> DataFrame:
    """The rejected quality measure (over remakes) beside the adopted one (over shipped)."""
    out = _kpi(spark, root, _remake_parts(floor),
               ["tab_order", "tab", "lab_fault", "remakes", "remake_shipped",
                "quality_by_remakes", "quality"], start, end)
    return out.withColumnsRenamed(_REMAKE_NAMES)


def kpi_tat(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
            floor: dt.date = FLOOR) -> DataFrame:
    """Mean turnaround per tab: summed turnaround over summed case counts."""
    def parts(t):
        daily = shipments.tat_daily(t.shipped_cases, t.accounts, floor)
        return [_renamed(daily, tat_sum="tat_sum", tat_cases="case_count")]
    out = _kpi(spark, root, parts, ["tab_order", "tab", "tat_sum", "tat_cases", "tat"], start, end)
    return out.withColumnRenamed("tat_cases", "case_count")


def stored_parts(spark: SparkSession, profile: str, start: dt.date | None, end: dt.date | None,
                 daily_store: str | None, ratios_only: bool = False) -> list[DataFrame]:
    """A profile's daily sources read from the stored daily tables, limited to
    a date range (month partitions pruned, dates pushed into the scan)."""
    return [_renamed(stored_daily_table(spark, name, start, end, daily_store), **names)
            for name, names in STORED_SOURCES[profile].items()
            if not (ratios_only and names.keys() & set(metrics.AMOUNT_MEASURES))]


def _windowed(t: LabTables, as_of: dt.date, ranges, profile: str, floor: dt.date,
              daily_store: str | None = None, ratios_only: bool = False) -> DataFrame:
    windows = periods.scorecard_windows(t.holidays, as_of, ranges)
    if daily_store is None:
        parts = [_ratio_part(t, profile, floor)] if ratios_only else scorecard_parts(t, profile, floor)
    else:
        lo, hi = periods.outer_bounds(windows)
        parts = stored_parts(t.spark, profile, lo, hi, daily_store, ratios_only)
    sums = metrics.period_sums(parts, t.tabs, windows=windows)
    return metrics.with_ratios(sums)


def scorecard_ranges(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                     floor: dt.date = FLOOR) -> DataFrame:
    """Day, week, month, quarter and year to date as of a date; the ratios of
    the long ranges stop at the last business day."""
    t = LabTables(spark, root)
    return (_windowed(t, as_of, settings.RANGE_NAMES, "ops", floor)
            .orderBy("tab_order", "range_order").select(*RANGE_COLUMNS))


def scorecard_prior(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                    floor: dt.date = FLOOR) -> DataFrame:
    """The prior business day and the prior calendar month as of a date."""
    t = LabTables(spark, root)
    return (_windowed(t, as_of, settings.PRIOR_RANGE_NAMES, "ops", floor)
            .orderBy("tab_order", "range_order").select(*RANGE_COLUMNS))


def target_resolve(spark: SparkSession, root: str) -> DataFrame:
    """The cut point in force per tab, range and metric."""
    t = LabTables(spark, root)
    return targets.target_resolve(t.tabs, t.targets)


def target_status(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                  floor: dt.date = FLOOR, range_name: str = "month") -> DataFrame:
    """Each tab's period ratios judged good or bad against the cut points of ``range_name``."""
    t = LabTables(spark, root)
    card = metrics.with_ratios(metrics.period_sums([_ratio_part(t, "ops", floor)], t.tabs, start, end))
    values = targets.judged_long(card, ["tab_order", "tab"]).withColumn("range_name", F.lit(range_name))
    judged = targets.judge(values, targets.target_resolve(t.tabs, t.targets), ["tab", "range_name", "metric"])
    return (judged.orderBy("tab_order", "_metric_order")
            .select("tab_order", "tab", "metric", "value", "cut_point", "cut_source", "status"))


# Range whose targets judge each prior range.
PRIOR_TARGET_RANGE = {"day_prior": "day", "prior_month": "month"}


def scorecard_as_of(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                    floor: dt.date = FLOOR, out_dir: str | None = None,
                    daily_store: str | None = None) -> DataFrame:
    """The dashboard job: every tab, range and ratio metric as of a date with
    cut point and status.  Stored as table ``scorecard_as_of``.

    With ``daily_store`` (the output root of ``storage.refresh_daily_tables``)
    the figures are read from the stored daily tables instead of the facts."""
    t = LabTables(spark, root)
    ranges = settings.RANGE_NAMES + settings.PRIOR_RANGE_NAMES
    card = _windowed(t, as_of, ranges, "ops", floor, daily_store, ratios_only=True)
    target_range = F.coalesce(F.create_map(*[x for k, v in PRIOR_TARGET_RANGE.items()
                                              for x in (F.lit(k), F.lit(v))])[F.col("range_name")],
                              F.col("range_name"))
    values = (targets.judged_long(card, ["tab_order", "tab", "range_name", "range_order"])
              .withColumn("_target_range", target_range))
    resolved = targets.target_resolve(t.tabs, t.targets).withColumnRenamed("range_name", "_target_range")
    judged = targets.judge(values, resolved, ["tab", "_target_range", "metric"])
    out = judged.select("tab_order", "tab", "range_name", "metric", "value", "cut_point",
                        "cut_source", "status", "range_order", "_metric_order")
    stored = store_table(out, "scorecard_as_of", out_dir, small=True)
    return (stored.orderBy("tab_order", "range_order", "_metric_order")
            .drop("range_order", "_metric_order"))


def heatmap_monthly(spark: SparkSession, root: str, first_month: dt.date = FLOOR,
                    last_month: dt.date = AS_OF, floor: dt.date = FLOOR) -> DataFrame:
    """Each ratio metric per tab and calendar month with its status, from the
    operations daily tables over whole months (no business-day cap)."""
    t = LabTables(spark, root)
    lo = first_month.replace(day=1)
    hi_month = last_month.replace(day=1)
    daily = _ratio_part(t, "ops", floor)
    near = daily.where(F.col("report_date") >= F.lit(lo)).where(F.col("report_date") < F.add_months(F.lit(hi_month), 1))
    per_tab = tab_ops.sums_per_tab(near, t.tabs, metrics.COUNT_MEASURES, F.trunc("report_date", "month").alias("report_month"))
    months = F.explode(F.sequence(F.lit(lo), F.lit(hi_month), F.expr("INTERVAL 1 MONTH")))
    frame = t.tabs.select("tab_order", "tab").withColumn("report_month", months)
    card = metrics.with_ratios(frame.join(per_tab, ["tab", "report_month"], "left"))
    values = targets.judged_long(card, ["tab_order", "tab", "report_month"]).withColumn("range_name", F.lit("month"))
    judged = targets.judge(values, targets.target_resolve(t.tabs, t.targets), ["tab", "range_name", "metric"])
    return (judged.orderBy("tab_order", "report_month", "_metric_order")
            .select("tab_order", "tab", "report_month", "metric", "value", "cut_point", "status"))


def heatmap_day_week(spark: SparkSession, root: str, first: dt.date = FLOOR, last: dt.date = AS_OF,
                     floor: dt.date = FLOOR) -> DataFrame:
    """Each ratio metric per tab by day and by Monday week, with its status
    against the targets of that range.  Every day and week has a row, NULL where
    a tab has no data; a week is a ratio of sums over its days in the range."""
    t = LabTables(spark, root)
    buckets = {"day": F.col("report_date"), "week": F.trunc("report_date", "week")}
    both = F.inline(F.array(*[F.struct(F.lit(name).alias("bucket"), start.alias("bucket_start"))
                              for name, start in buckets.items()]))
    near = _ratio_part(t, "ops", floor).where(F.col("report_date").between(F.lit(first), F.lit(last)))
    per_tab = tab_ops.sums_per_tab(near.select("*", both), t.tabs, metrics.COUNT_MEASURES, "bucket", "bucket_start")
    days = t.tabs.select("tab_order", "tab", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("report_date"))
    frame = days.select("tab_order", "tab", both).distinct()
    card = metrics.with_ratios(frame.join(per_tab, ["tab", "bucket", "bucket_start"], "left"))
    values = targets.judged_long(card, ["tab_order", "tab", "bucket", "bucket_start"])
    cuts = targets.target_resolve(t.tabs, t.targets).withColumnRenamed("range_name", "bucket")
    return (targets.judge(values, cuts, ["tab", "bucket", "metric"])
            .orderBy("tab_order", "bucket", "bucket_start", "_metric_order")
            .select("tab_order", "tab", "bucket", "bucket_start", "metric", "value", "cut_point", "status"))


def l1_scorecard(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                 floor: dt.date = FLOOR) -> DataFrame:
    """Revenue, on-time ratio and turnaround per top-level unit from the L1 tables."""
    t = LabTables(spark, root)
    parts = [invoices.revenue_daily_l1(t.invoice_lines, floor),
             shipments.otd_daily_l1(t.shipped_cases, floor),
             shipments.tat_daily_l1(t.shipped_cases, floor)]
    sums = metrics.l1_period(parts, start, end)
    return sums.select("business_unit_l1", "revenue",
                       ratio("on_time_case_count", "shipped_case_count").alias("otd"),
                       ratio("_weighted_tat", "case_count").alias("tat"))


def kpi_tat_l1(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
               floor: dt.date = FLOOR) -> DataFrame:
    """Period turnaround per top-level unit from daily means weighted by case counts."""
    t = LabTables(spark, root)
    sums = metrics.l1_period([shipments.tat_daily_l1(t.shipped_cases, floor)], start, end)
    return sums.select("business_unit_l1", "case_count",
                       ratio("_weighted_tat", "case_count").alias("tat"))


def business_calendar(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 1, 1),
                      end: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Working-day flag and previous business day for every date of a range."""
    return periods.business_calendar(LabTables(spark, root).holidays, start, end)


def tab_assign(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Operations on-time rows tagged with their own tab and with 'all'."""
    t = LabTables(spark, root)
    return tab_ops.tab_assign(shipments.otd_daily(t.shipped_cases, t.accounts, floor), t.tabs)


def tab_named(spark: SparkSession, root: str, tab: str = "implant", floor: dt.date = FLOOR) -> DataFrame:
    """Operations on-time rows of one named tab."""
    t = LabTables(spark, root)
    return tab_ops.tab_named(shipments.otd_daily(t.shipped_cases, t.accounts, floor), t.tabs, tab)


def tab_all(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Board revenue rows of the whole-lab tab, revenue-only units included."""
    return tab_ops.tab_all(invoices.revenue_daily_l2_board(LabTables(spark, root).invoice_lines, floor))


def tab_other(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Board revenue rows of units no named tab owns."""
    t = LabTables(spark, root)
    return tab_ops.tab_other(invoices.revenue_daily_l2_board(t.invoice_lines, floor), t.tabs)


def tab_composition(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                    floor: dt.date = FLOOR) -> DataFrame:
    """Each tab's period revenue split by member unit."""
    t = LabTables(spark, root)
    return (tab_ops.tab_composition(invoices.revenue_daily_ops(t.invoice_lines, floor), t.tabs, start, end)
            .orderBy("tab_order", L2))


def scorecard_trend(spark: SparkSession, root: str, first_week: dt.date = FLOOR,
                    last_week: dt.date = dt.date(2026, 6, 8), floor: dt.date = FLOOR) -> DataFrame:
    """Each tab's operations ratios per Monday-to-Sunday week with the change
    from the week before, for spotting drift inside a month.  Weeks from the
    Monday of ``first_week`` to that of ``last_week``, by default the whole
    history; NULL where a tab has no rows in a week.  The week before the first
    is read too, for the first change."""
    t = LabTables(spark, root)
    lo = first_week - dt.timedelta(days=first_week.weekday())
    hi = last_week - dt.timedelta(days=last_week.weekday())
    daily = _ratio_part(t, "ops", floor)
    before_lo = lo - dt.timedelta(days=7)
    near = daily.where(F.col("report_date").between(F.lit(before_lo), F.lit(hi + dt.timedelta(days=6))))
    per_tab = tab_ops.sums_per_tab(near, t.tabs, metrics.COUNT_MEASURES, F.trunc("report_date", "week").alias("week_start"))
    weeks = F.explode(F.sequence(F.lit(before_lo), F.lit(hi), F.expr("INTERVAL 7 DAYS")))
    frame = t.tabs.select("tab_order", "tab").withColumn("week_start", weeks)
    card = metrics.with_ratios(frame.join(per_tab, ["tab", "week_start"], "left"))
    values = targets.judged_long(card, ["tab_order", "tab", "week_start"])
    before = Window.partitionBy("tab", "metric").orderBy("week_start")
    return (values.withColumn("previous_value", F.lag("value").over(before))
            .withColumn("change", F.col("value") - F.col("previous_value"))
            .where(F.col("week_start") >= F.lit(lo))
            .orderBy("tab_order", "week_start", "_metric_order")
            .select("tab_order", "tab", "week_start", "metric", "value", "previous_value", "change"))
