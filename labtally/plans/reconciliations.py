"""Reconciliation jobs: where two sources of the same figure disagree, and why."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import month_start, non_blank, ratio, trimmed
from labtally.operators import GRAIN, bookings, invoices, metrics, modes, reconcile, shipments, tabs
from labtally.operators.accounts import drop_excluded_accounts
from labtally.plans.scorecards import scorecard_parts
from labtally.sources import LabTables

FLOOR = settings.REPORTING_FLOOR
START = settings.DEFAULT_PERIOD_START
END = settings.DEFAULT_PERIOD_END
L1 = "business_unit_l1"
L2 = "business_unit_l2"


def _in(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return df.where(F.col("report_date").between(F.lit(start), F.lit(end)))


def recon_mode_to_l2(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                     floor: dt.date = FLOOR) -> DataFrame:
    """Mode tables summed over mode against the unit tables, per day and unit."""
    t = LabTables(spark, root)
    health = (_in(modes.health_by_mode(t.shipped_cases, t.cases, floor), start, end)
              .groupBy(*GRAIN).agg(F.sum("shipped_case_count").alias("shipped_case_count"),
                                   F.sum("remake_case_count").alias("remake_case_count")))
    revenue = (_in(modes.revenue_by_mode(t.invoice_lines, t.cases, floor), start, end)
               .groupBy(*GRAIN).agg(F.sum("revenue").alias("revenue")))
    remake = _in(shipments.remake_daily(t.shipped_cases, None, floor), start, end)
    board = _in(invoices.revenue_daily_l2_board(t.invoice_lines, floor), start, end)
    pairs = [(health, remake, ("shipped_case_count", "remake_case_count")), (revenue, board, ("revenue",))]
    return reconcile.reconcile(pairs, GRAIN)


def recon_l2_to_l1(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                   floor: dt.date = FLOOR) -> DataFrame:
    """Mode tables summed over unit and mode against the top-level tables."""
    t = LabTables(spark, root)
    keys = ["report_date", L1]
    health = (_in(modes.health_by_mode(t.shipped_cases, t.cases, floor), start, end)
              .groupBy(*keys).agg(F.sum("shipped_case_count").alias("shipped_case_count"),
                                  F.sum("on_time_case_count").alias("on_time_case_count")))
    revenue = (_in(modes.revenue_by_mode(t.invoice_lines, t.cases, floor), start, end)
               .groupBy(*keys).agg(F.sum("revenue").alias("revenue")))
    booked = (_in(modes.bookings_by_mode(t.invoice_lines, t.cases, floor), start, end)
              .groupBy(*keys).agg(F.sum("bookings").alias("bookings")))
    otd = _in(shipments.otd_daily_l1(t.shipped_cases, floor), start, end)
    pairs = [(health, otd, ("shipped_case_count", "on_time_case_count")),
             (revenue, _in(invoices.revenue_daily_l1(t.invoice_lines, floor), start, end), ("revenue",)),
             (booked, _in(invoices.bookings_daily_l1(t.invoice_lines, floor), start, end), ("bookings",))]
    return reconcile.reconcile(pairs, keys)


def recon_revenue_sources(spark: SparkSession, root: str, start: dt.date = START,
                          end: dt.date = END, floor: dt.date = FLOOR) -> DataFrame:
    """Board against operations revenue per unit: which unit explains the gap."""
    t = LabTables(spark, root)
    board = (_in(invoices.revenue_daily_l2_board(t.invoice_lines, floor), start, end)
             .groupBy(L2).agg(F.sum("revenue").cast("decimal(28,2)").alias("board_revenue")))
    ops = (_in(invoices.revenue_daily_ops(t.invoice_lines, floor), start, end)
           .groupBy(L2).agg(F.sum("revenue").cast("decimal(28,2)").alias("ops_revenue")))
    out = reconcile.compare_totals(board, ops, L2, "board_revenue", "ops_revenue", "board_revenue")
    return out.withColumn("matches", F.col("diff") == F.lit(0))


def recon_attribution(spark: SparkSession, root: str, start: dt.date = START,
                      end: dt.date = END, floor: dt.date = FLOOR) -> DataFrame:
    """Product-native against location-override bookings per unit."""
    t = LabTables(spark, root)
    product = (_in(bookings.bookings_daily_l2(t.line_items, t.products, floor), start, end)
               .groupBy(L2).agg(F.sum("bookings").cast("decimal(28,2)").alias("product_bookings")))
    billed = _in(modes.bookings_by_mode(t.invoice_lines, t.cases, floor), start, end)
    invoice = (billed.where(non_blank(L2)).groupBy(trimmed(L2).alias(L2))
               .agg(F.sum("bookings").cast("decimal(28,2)").alias("invoice_bookings")))
    out = reconcile.compare_totals(invoice, product, L2, "invoice_bookings", "product_bookings",
                                   "product_bookings")
    return out.select(L2, "product_bookings", "invoice_bookings", "diff", "diff_pct")


def recon_parent_rollup(spark: SparkSession, root: str, start: dt.date = START,
                        end: dt.date = END, floor: dt.date = FLOOR) -> DataFrame:
    """Each unit's own on-time ratio against its parent unit's (board table)."""
    t = LabTables(spark, root)
    own = (_in(shipments.otd_daily(t.shipped_cases, None, floor), start, end)
           .groupBy(L1, L2).agg(F.sum("shipped_case_count").alias("own_shipped"),
                                F.sum("on_time_case_count").alias("own_on_time")))
    parent = Window.partitionBy(L1)
    out = (own.withColumn("parent_shipped", F.sum("own_shipped").over(parent))
              .withColumn("parent_on_time", F.sum("own_on_time").over(parent))
              .withColumn("own_otd", ratio("own_on_time", "own_shipped"))
              .withColumn("parent_otd", ratio("parent_on_time", "parent_shipped")))
    return out.withColumn("diff", F.col("own_otd") - F.col("parent_otd"))


VARIANTS = ("all", "sub")


def _sums_per_tab(both: DataFrame, tab_rows: DataFrame, *keys) -> DataFrame:
    """Both variants of ``shipments.daily_all_and_subset`` summed per tab and key.

    They stay in one frame up to the ratios, so the facts are scanned and
    shuffled once.  A measure counts only where its daily table has the key."""
    def present(v: str, m: str):
        rows = {"otd_shipped": "otd_shipped", "on_time": "otd_shipped", "tat_cases": "tat_rows", "tat_sum": "tat_rows"}
        return F.when(F.col(f"{v}_{rows.get(m, 'rows')}") > 0, F.col(f"{v}_{m}")).alias(f"{v}_{m}")
    daily = both.select("report_date", L2, *[present(v, m) for v in VARIANTS for m in metrics.COUNT_MEASURES])
    return tabs.sums_per_tab(daily, tab_rows, [f"{v}_{m}" for v in VARIANTS for m in metrics.COUNT_MEASURES], *keys)


def _ratios(v: str) -> dict:
    """The judged ratios of one variant."""
    c = lambda m: F.col(f"{v}_{m}")
    return {"otd": ratio(c("on_time"), c("otd_shipped")),
            "quality": F.lit(1.0) - ratio(c("lab_fault"), c("remake_shipped")),
            "tat": ratio(c("tat_sum"), c("tat_cases")),
            "remake": ratio(c("remakes"), c("remake_shipped"))}


PROFILE_MEASURES = ("shipped_cases", "otd", "tat", "quality")


def recon_profiles(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
                   floor: dt.date = FLOOR) -> DataFrame:
    """Per tab, what leaving University accounts out does to cases and ratios."""
    t = LabTables(spark, root)
    both = _in(shipments.shipment_daily_both(t.shipped_cases, t.accounts, floor), start, end)
    card = t.tabs.select("tab_order", "tab").join(_sums_per_tab(both, t.tabs), "tab", "left")
    board, ops = ({"shipped_cases": F.col(f"{v}_otd_shipped").cast("double")} | _ratios(v) for v in VARIANTS)
    pairs = [F.struct(F.lit(i).alias("_order"), F.lit(m).alias("measure"), board[m].alias("board_value"),
                      ops[m].alias("ops_value")) for i, m in enumerate(PROFILE_MEASURES)]
    return (card.select("tab_order", "tab", F.inline(F.array(*pairs)))
            .withColumn("diff", F.col("board_value") - F.col("ops_value"))
            .orderBy("tab_order", "_order")
            .select("tab_order", "tab", "measure", "board_value", "ops_value", "diff"))


def recon_tab_partition(spark: SparkSession, root: str, start: dt.date = START,
                        end: dt.date = END, floor: dt.date = FLOOR) -> DataFrame:
    """The nine tabs other than 'all' against 'all', for every summed measure."""
    t = LabTables(spark, root)
    sums = metrics.period_sums(scorecard_parts(t, "ops", floor), t.tabs, start, end)
    pairs = [F.struct(F.lit(i).alias("_order"), F.lit(m).alias("measure"),
                      F.coalesce(F.col(m).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias("v"))
             for i, m in enumerate(metrics.MEASURES)]
    long = sums.select("tab", F.inline(F.array(*pairs)))
    is_all = F.col("tab") == F.lit(settings.ALL_TAB)
    out = long.groupBy("_order", "measure").agg(
        F.sum(F.when(~is_all, F.col("v"))).cast("decimal(38,2)").alias("parts_value"),
        F.sum(F.when(is_all, F.col("v"))).cast("decimal(38,2)").alias("all_value"))
    out = out.withColumn("diff", (F.col("parts_value") - F.col("all_value")).cast("decimal(38,2)"))
    return (out.withColumn("matches", F.col("diff") == F.lit(0)).orderBy("_order")
            .select("measure", "parts_value", "all_value", "diff", "matches"))


CARD_METRICS = {"revenue": "revenue", "bookings": "bookings", "otd": "otd", "quality": "quality", "tat": "tat",
                "remake_rate": "remake_rate", "shipped_cases": "otd_shipped"}


def _monthly_figures(t: LabTables, profile: str, first: dt.date, last: dt.date, floor: dt.date) -> DataFrame:
    """Every scorecard metric of a profile per tab and month, one row each."""
    rows = metrics.stack(scorecard_parts(t, profile, floor)).where(
        (F.col("report_date") >= F.lit(first)) & (F.col("report_date") < F.add_months(F.lit(last), 1)))
    sums = [F.sum(m).alias(m) for m in metrics.MEASURES]
    per_l2 = rows.groupBy(F.trunc("report_date", "month").alias("report_month"), L2).agg(*sums)
    card = metrics.with_ratios(tabs.tab_assign(per_l2, t.tabs).groupBy("tab", "report_month").agg(*sums))
    pairs = [F.struct(F.lit(name).alias("metric"), F.col(column).cast("double").alias("actual"))
             for name, column in CARD_METRICS.items()]
    return card.select(F.lit(profile).alias("profile"), "report_month", "tab", F.inline(F.array(*pairs)))


def recon_expected(spark: SparkSession, root: str, expected: DataFrame | None = None,
                   floor: dt.date = FLOOR) -> DataFrame:
    """Monthly figures against the hand-kept list in ``expected_figures``.

    Each expected value is compared with the scorecard of its own profile:
    ``ops`` leaves University accounts out of the ratios, ``board`` keeps them.
    A figure within the tolerance matches; where no value is expected, only a
    missing figure does.  Entries of unknown tabs have no actual value."""
    t = LabTables(spark, root)
    expected = t.expected_figures if expected is None else expected
    first, last = expected.agg(F.min("report_month"), F.max("report_month")).first()
    first, last = first or floor, last or floor
    actual = _monthly_figures(t, "ops", first, last, floor).union(_monthly_figures(t, "board", first, last, floor))
    diff = F.col("actual") - F.col("expected")
    return (expected.join(actual, ["profile", "report_month", "tab", "metric"], "left")
            .select("profile", "report_month", "tab", "metric", "expected", "actual", "tolerance", diff.alias("diff"),
                    F.when(F.col("expected").isNull(), F.col("actual").isNull())
                    .otherwise(F.coalesce(F.abs(diff) <= F.col("tolerance"), F.lit(False))).alias("within_tolerance"))
            .orderBy("profile", "report_month", "tab", "metric"))


def restated_months(spark: SparkSession, root: str, first_month: dt.date = FLOOR,
                    last_month: dt.date = settings.DEFAULT_AS_OF, floor: dt.date = FLOOR) -> DataFrame:
    """Each tab's operations ratios per month as they stood when the month
    closed (rows that arrived by its last day, UTC) against the figures from
    all rows today, so the effect of late shipment rows is visible.  One row
    per tab, month and judged metric; ``diff`` = current - closed.

    Both variants come from one pass over the facts: the per-case flags are
    taken over all rows and over the rows that had arrived by month close.
    """
    t = LabTables(spark, root)
    lo, hi = first_month.replace(day=1), last_month.replace(day=1)
    rows = (shipments.floor_rows(t.shipped_cases, floor)
            .where((F.col("report_date") >= F.lit(lo)) & (F.col("report_date") < F.add_months(F.lit(hi), 1))))
    rows = drop_excluded_accounts(rows, t.accounts)
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / F.lit(86400)).cast("int"))
    both = shipments.daily_all_and_subset(rows, arrived <= F.last_day("report_date"))

    per_tab = _sums_per_tab(both, t.tabs, month_start("report_date").alias("report_month"))
    closed, current = _ratios("sub"), _ratios("all")
    pairs = [F.struct(F.lit(m).alias("metric"), closed[m].alias("closed_value"),
                      current[m].alias("current_value")) for m in settings.JUDGED_METRICS]
    long = per_tab.select("tab", "report_month", F.inline(F.array(*pairs)))

    months = F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH")))
    order = F.posexplode(F.array(*[F.lit(m) for m in settings.JUDGED_METRICS])).alias("_metric_order", "metric")
    frame = t.tabs.select("tab_order", "tab").withColumn("report_month", months).select("*", order)
    out = frame.join(long, ["tab", "report_month", "metric"], "left")
    return (out.withColumn("diff", F.col("current_value") - F.col("closed_value"))
            .orderBy("tab_order", "report_month", "_metric_order")
            .select("tab_order", "tab", "report_month", "metric", "closed_value", "current_value", "diff"))
