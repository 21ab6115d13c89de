"""Jobs that tell people what to chase: late work, unbilled work, and what moved a ratio."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import as_money, is_true, month_start, non_blank, ratio, trimmed
from labtally.operators import GRAIN, metrics, shipments, tabs, targets
from labtally.operators.accounts import drop_excluded_accounts
from labtally.operators.bookings import product_units
from labtally.operators.periods import business_calendar
from labtally.sources import LabTables
from labtally.sources.store import store_table

FLOOR = settings.REPORTING_FLOOR
AS_OF = settings.DEFAULT_AS_OF
L2 = "business_unit_l2"


def _amount(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0).cast("decimal(18,2)"))


def _with_unit(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their product's unit; NULL where no product with a unit matches."""
    units = product_units(products).groupBy("product_id").agg(F.min("_product_l2").alias(L2))
    return lines.join(units, trimmed(lines["product_number"]) == units["product_id"], "left").drop("product_id")


def case_turnarounds(t: LabTables, floor: dt.date = FLOOR) -> DataFrame:
    """Each case's longest turnaround in ``days`` per day and unit, University accounts left out."""
    tat = F.col("tat_business_days")
    rows = t.shipped_cases.where((F.col("report_date") >= F.lit(floor)) & non_blank(L2) & tat.isNotNull()
                                 & F.col("case_number").isNotNull())
    return (drop_excluded_accounts(rows.select(*GRAIN, "case_number", "account_id", tat), t.accounts)
            .groupBy(*GRAIN, "case_number").agg(F.max(tat).alias("days")))


def turnaround_spread(spark: SparkSession, root: str, floor: dt.date = FLOOR) -> DataFrame:
    """Business days within which half and nine tenths of each tab's cases ship,
    per month, and the share within the tab's monthly target.  The mean hides
    the late cases that these show.

    A case counts once per day and unit, with its longest turnaround, University
    accounts left out.  Percentiles are turnarounds that occur, never between
    two.  They come from counts per turnaround, which stay small at any size."""
    t = LabTables(spark, root)
    counts = tabs.sums_per_tab(case_turnarounds(t, floor).withColumn("cases", F.lit(1)), t.tabs, ["cases"],
                               month_start("report_date").alias("report_month"), "days")
    month = Window.partitionBy("tab", "report_month")
    counts = (counts.withColumn("total", F.sum("cases").over(month))
              .withColumn("up_to", F.sum("cases").over(month.orderBy("days"))))
    cuts = (targets.target_resolve(t.tabs, t.targets).where("range_name = 'month' AND metric = 'tat'")
            .select("tab", "cut_point"))
    spread = (counts.join(cuts, "tab").groupBy("tab", "report_month", "cut_point").agg(
        F.sum("cases").alias("case_count"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col("days"))).alias("p50_days"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("total") * 9, F.col("days"))).alias("p90_days"),
        F.sum(F.when(F.col("days") <= F.col("cut_point"), F.col("cases")).otherwise(0)).alias("within")))
    return (spread.join(t.tabs.select("tab", "tab_order"), "tab").orderBy("tab_order", "report_month")
            .select("tab_order", "tab", "report_month", "case_count", "p50_days", "p90_days", "cut_point",
                    ratio("within", "case_count").alias("within_target")))


# What each judged ratio is a share or mean of.
DENOMINATORS = {"otd": "otd_shipped", "quality": "remake_shipped", "tat": "tat_cases", "remake": "remake_shipped"}


def ratio_change_drivers(spark: SparkSession, root: str, first_month: dt.date = dt.date(2024, 5, 1),
                         last_month: dt.date = AS_OF, floor: dt.date = FLOOR) -> DataFrame:
    """Each month's change in the lab-wide ratios, explained by tab.

    ``rate_effect`` is what the tab's own ratio changed, ``mix_effect`` what its
    changed share of the work did.  Over the nine tabs they add up to the change
    of the whole lab, so a tab that appears or vanishes counts as mix."""
    t = LabTables(spark, root)
    first, last = F.lit(first_month.replace(day=1)), F.lit(last_month.replace(day=1))
    daily = (shipments.ratio_daily(t.shipped_cases, t.accounts, floor)
             .where((F.col("report_date") >= F.add_months(first, -1)) & (F.col("report_date") < F.add_months(last, 1))))
    sums = tabs.sums_per_tab(daily, t.tabs, metrics.COUNT_MEASURES, month_start("report_date").alias("report_month"))
    months = F.explode(F.sequence(F.add_months(first, -1), last, F.expr("INTERVAL 1 MONTH")))
    frame = t.tabs.select("tab").withColumn("report_month", months)
    card = metrics.with_ratios(frame.join(sums, ["tab", "report_month"], "left"))
    long = card.select("tab", "report_month", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(targets.METRIC_VALUE_COLUMN[m]).alias("value"),
                 F.col(DENOMINATORS[m]).alias("cases")) for m in settings.JUDGED_METRICS])))

    lab = Window.partitionBy("metric", "report_month")
    whole = F.col("tab") == F.lit(settings.ALL_TAB)
    long = (long.withColumn("lab_value", F.max(F.when(whole, F.col("value"))).over(lab))
            .withColumn("share", F.coalesce(ratio("cases", F.max(F.when(whole, F.col("cases"))).over(lab)), F.lit(0.0))))
    before = Window.partitionBy("metric", "tab").orderBy("report_month")
    for name in ("value", "share", "lab_value"):
        long = long.withColumn(f"previous_{name}", F.lag(name).over(before))
    now, then = F.col("value"), F.col("previous_value")
    lab_then, share = F.col("previous_lab_value"), F.col("share")
    rate = F.when(now.isNull() | then.isNull(), 0.0).otherwise(share * (now - then))
    mix = (F.when(now.isNull() & then.isNull(), 0.0).when(then.isNull(), share * (now - lab_then))
           .otherwise((share - F.col("previous_share")) * (then - lab_then)))
    known = F.col("lab_value").isNotNull() & lab_then.isNotNull()
    return (long.where(~whole & (F.col("report_month") >= first))
            .select("report_month", "metric", "tab", "value", "previous_value", "share", "previous_share",
                    F.when(known, F.round(rate, 10)).alias("rate_effect"),
                    F.when(known, F.round(mix, 10)).alias("mix_effect")))


def open_cases_as_of(spark: SparkSession, root: str, as_of: dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Every case still in the lab, per tab of its order lines, with its age in
    business days and whether that is past the tab's daily turnaround target.

    A case is open from its earliest received date until a shipment row ships
    it.  ``posted`` tells that shipment rows name the case at all.  Cases without
    lines, and lines without a unit, have tab NULL and the standard target."""
    t = LabTables(spark, root)
    case = trimmed("case_number").alias("case_number")
    named = non_blank("case_number")
    received = t.cases.where(named).groupBy(case).agg(F.min("received_date").alias("received_date"))
    left_lab = is_true("is_shipped_case") & F.coalesce(F.col("report_date") <= F.lit(as_of), F.lit(False))
    seen = t.shipped_cases.where(named).groupBy(case).agg(F.bool_or(left_lab).alias("shipped"))
    open_cases = (received.where(F.col("received_date") <= F.lit(as_of)).join(seen, "case_number", "left")
                  .where(~is_true("shipped"))
                  .select("case_number", "received_date", F.col("shipped").isNotNull().alias("posted")))
    # Few next to all cases, so that only their own order lines go any further.
    open_cases = store_table(open_cases, "open_cases", out_dir)

    lines = (t.line_items.where(named).select("line_item_id", case, "product_number", _amount("price_net").alias("price"))
             .join(open_cases.select("case_number"), "case_number", "left_semi").dropDuplicates(["line_item_id"]).drop("line_item_id"))
    per_unit = _with_unit(lines, t.products).groupBy("case_number", L2).agg(F.sum("price").alias("price"))
    units = product_units(t.products).select(F.col("_product_l2").alias(L2)).distinct()
    own_tab = tabs.tab_assign(units, t.tabs).where(F.col("tab") != F.lit(settings.ALL_TAB)).select(L2, "tab")
    booked = per_unit.join(own_tab, L2, "left").groupBy("case_number", "tab").agg(F.sum("price").alias("price"))

    # Business days after each date: one row per day since the first case.
    first = t.cases.agg(F.min("received_date")).first()[0] or as_of
    later = Window.orderBy(F.desc("calendar_date")).rowsBetween(Window.unboundedPreceding, -1)
    ages = business_calendar(t.holidays, min(first, as_of), as_of).select(
        F.col("calendar_date").alias("received_date"),
        F.coalesce(F.count_if("is_business_day").over(later), F.lit(0)).cast("int").alias("age_days"))
    cuts = (targets.target_resolve(t.tabs, t.targets).where("range_name = 'day' AND metric = 'tat'")
            .select("tab", "cut_point"))
    cut_point = F.coalesce(F.col("cut_point"), F.lit(settings.STANDARD_CUT_POINTS["tat"]))
    return (open_cases.join(booked, "case_number", "left").join(ages, "received_date").join(cuts, "tab", "left")
            .select("case_number", "tab", "received_date", as_money(_amount("price")).alias("booked"), "posted",
                    "age_days", cut_point.alias("cut_point"), (F.col("age_days") > cut_point).alias("overdue")))


def order_to_invoice(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Order lines against the invoice lines that bill them, per month and unit:
    billed in full, for less, for more, not at all, or invoiced without an order.

    The order lines never billed are stored, one row each, as table
    ``unbilled_order_lines``.  Repeated rows are copies and count once."""
    t = LabTables(spark, root)
    unit = F.when(non_blank(L2), trimmed(L2)).alias(L2)
    month = month_start("received_date").alias("report_month")
    # Invoice lines without an order id are many: they collapse to a row per month and unit.
    invoiced = store_table(t.invoice_lines.dropDuplicates(["line_id"]).groupBy("line_item_id", month, unit).agg(
        F.count("*").alias("line_count"), F.sum(_amount("line_revenue")).alias("billed")), "invoiced_order_lines", out_dir)
    per_order = (invoiced.where(F.col("line_item_id").isNotNull()).groupBy("line_item_id")
                 .agg(F.sum("billed").alias("billed")))
    orders = t.line_items.dropDuplicates(["line_item_id"]).withColumn("booked", _amount("price_net"))
    billed, booked = F.col("billed"), F.col("booked")
    status = (F.when(billed.isNull(), "unbilled").when(billed == booked, "equal")
              .when(billed < booked, "under").otherwise("over"))
    followed = store_table(_with_unit(orders.join(per_order, "line_item_id", "left"), t.products)
                           .select("line_item_id", "case_number", "product_number", "received_date", L2, "booked",
                                   status.alias("status"), _amount("billed").alias("billed")), "followed_order_lines", out_dir)
    store_table(followed.where("status = 'unbilled'").drop("status", "billed"), "unbilled_order_lines", out_dir)
    ordered = followed.select(month, L2, "status", F.lit(1).alias("line_count"), "booked", "billed")
    no_order = (invoiced.join(followed.select("line_item_id"), "line_item_id", "left_anti")
                .select("report_month", L2, F.lit("no_order").alias("status"), "line_count",
                        F.lit(0).cast("decimal(18,2)").alias("booked"), "billed"))
    return (ordered.unionByName(no_order).groupBy("report_month", L2, "status")
            .agg(F.sum("line_count").alias("line_count"), as_money(F.sum("booked")).alias("booked"),
                 as_money(F.sum("billed")).alias("billed")))
