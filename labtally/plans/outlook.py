"""Jobs that look ahead: the order book, and how many open cases will ship when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import month_start, ratio, trimmed
from labtally.operators import tabs
from labtally.operators.bookings import product_units
from labtally.operators.periods import business_calendar
from labtally.plans.follow_up import case_turnarounds, open_cases_as_of
from labtally.sources import LabTables

FLOOR = settings.REPORTING_FLOOR
AS_OF = settings.DEFAULT_AS_OF
L2 = "business_unit_l2"


def order_book_monthly(spark: SparkSession, root: str, first: dt.date = FLOOR, last: dt.date = AS_OF) -> DataFrame:
    """The order book of each tab rolled forward from month to month.

    An order line is in the book from its received date until it is first
    invoiced.  ``opening`` plus ``booked`` less ``invoiced`` is ``closing``;
    ``carried`` is the part of it that was there at the start, and so got stuck.
    Repeated rows of a line count once, and a NULL price as 0."""
    t = LabTables(spark, root)
    billed = (t.invoice_lines.where(F.col("line_item_id").isNotNull()).groupBy("line_item_id")
              .agg(month_start(F.min("report_date")).alias("billed")))
    units = product_units(t.products)
    lines = t.line_items.where(F.col("received_date").isNotNull()).dropDuplicates(["line_item_id"])
    lines = lines.join(units, trimmed(lines["product_number"]) == units["product_id"]).join(billed, "line_item_id", "left")
    entered = month_start("received_date")
    # From here on the calendar bounds the rows.
    moves = (lines.groupBy(F.col("_product_l2").alias(L2), entered.alias("entered"), F.when(F.col("billed").isNotNull(), F.greatest("billed", entered)).alias("left"))
             .agg(F.sum(F.coalesce("price_net", F.lit(0))).alias("value")))
    months = t.tabs.select("tab", F.explode(F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))).alias("report_month"))
    month, came, gone = F.col("report_month"), F.col("entered"), F.col("left")

    def value(test) -> Column:
        return F.coalesce(F.sum(F.when(test, F.col("value"))), F.lit(0)).cast("decimal(28,2)")

    book = months.join(tabs.tab_assign(moves, t.tabs).drop("tab_order"), "tab", "left").groupBy("tab", "report_month").agg(
        value((came < month) & (gone.isNull() | (gone >= month))).alias("opening"), value(came == month).alias("booked"),
        value(gone == month).alias("invoiced"), value((came < month) & (gone.isNull() | (gone > month))).alias("carried"))
    closing = (F.col("opening") + F.col("booked") - F.col("invoiced")).cast("decimal(28,2)")
    return book.select("tab", "report_month", "opening", "booked", "invoiced", closing.alias("closing"), "carried")


def shipment_forecast(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = 10, floor: dt.date = FLOOR,
                      out_dir: str | None = None) -> DataFrame:
    """How many of each tab's open cases will ship on each of the next business days.

    Of past cases that took longer than an open one's age, the share that
    shipped after exactly so many more days is its chance for that day.  A case
    older than any that ever shipped is stuck and counts in ``stuck_count`` only."""
    t = LabTables(spark, root)
    waiting = (open_cases_as_of(spark, root, as_of, out_dir).where(F.col("tab").isNotNull())
               .groupBy("tab", F.col("age_days").alias("age")).agg(F.count("*").alias("open_count")))
    took = tabs.sums_per_tab(case_turnarounds(t, floor).withColumn("cases", F.lit(1)), t.tabs, ["cases"], "days")
    # One row per tab and number of days: small at any size.
    history = waiting.join(took, "tab", "left")
    slower = history.groupBy("tab", "age", "open_count").agg(F.coalesce(F.sum(F.when(F.col("days") > F.col("age"), F.col("cases"))), F.lit(0)).alias("slower"))
    counts = slower.groupBy("tab").agg(F.sum("open_count").alias("open_count"),
                                       F.coalesce(F.sum(F.when(F.col("slower") == 0, F.col("open_count"))), F.lit(0)).alias("stuck_count"))
    ahead = F.col("days") - F.col("age")
    expected = (slower.join(took, "tab").where(ahead.between(1, days)).groupBy("tab", ahead.alias("ahead"))
                .agg(F.sum(F.col("open_count") * ratio("cases", "slower")).alias("expected_cases")))
    # Closures never take up more than half of the days.
    coming = business_calendar(t.holidays, as_of + dt.timedelta(days=1), as_of + dt.timedelta(days=14 + 3 * days)).where("is_business_day")
    coming = coming.select(F.col("calendar_date").alias("ship_date"), F.row_number().over(Window.orderBy("calendar_date")).alias("ahead")).where(F.col("ahead") <= days)
    frame = t.tabs.where(F.col("tab") != F.lit(settings.ALL_TAB)).select("tab").join(coming)
    return (frame.join(expected, ["tab", "ahead"], "left").join(counts, "tab", "left")
            .select("tab", "ship_date", F.coalesce("expected_cases", F.lit(0.0)).alias("expected_cases"),
                    F.coalesce("open_count", F.lit(0)).alias("open_count"), F.coalesce("stuck_count", F.lit(0)).alias("stuck_count")))
