"""How complete recent months are, and where they will end.

Rows keep arriving for weeks after a month has closed.  How much of older
months had arrived at the same age tells how much of a young month is there.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import non_blank, ratio
from labtally.operators.bookings import booked_lines
from labtally.operators.tabs import tab_assign
from labtally.plans.storage import month_end
from labtally.sources import LabTables
from labtally.sources.store import store_table

L2 = "business_unit_l2"
SETTLED_DAYS = 180


def past_month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every month end from ``first`` up to ``last``, and ``last`` itself."""
    days, day = [], month_end(first)
    while day < last:
        days.append(day)
        day = month_end(day + dt.timedelta(days=1))
    return [*days, last]


def arrival_curves(t: LabTables, floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Revenue and bookings per tab and month, by the day on which they arrived.  The calendar bounds the rows."""
    revenue = (t.invoice_lines.where((F.col("report_date") >= F.lit(floor)) & non_blank(L2))
               .select(F.lit("revenue").alias("metric"), L2, "report_date", F.to_date("loaded_at").alias("arrived_on"), F.col("line_revenue").alias("amount")))
    booked = booked_lines(t.line_items.withColumn("arrived_on", F.to_date("created_at")), t.products, floor, keep=("arrived_on",))
    booked = booked.select(F.lit("bookings").alias("metric"), L2, "report_date", "arrived_on", F.col("bookings").alias("amount"))
    keys = ["metric", F.last_day("report_date").alias("month_end"), "arrived_on"]
    per_unit = revenue.union(booked).groupBy(L2, *keys).agg(F.sum("amount").alias("amount"))
    return tab_assign(per_unit, t.tabs).groupBy("metric", "tab", "month_end", "arrived_on").agg(F.sum("amount").cast("decimal(28,2)").alias("amount"))


def month_completion(spark: SparkSession, root: str, first_as_of: dt.date = dt.date(2025, 4, 30), as_of: dt.date = settings.DEFAULT_AS_OF,
                     floor: dt.date = settings.REPORTING_FLOOR, out_dir: str | None = None) -> DataFrame:
    """What had arrived of each tab's revenue and bookings of the last months, and where they were going to end.

    One answer for ``as_of`` and, to test the method, one for each month end
    before it from ``first_as_of`` on, beside the ``latest`` figure.
    ``completeness`` is the share that months settled by then (they had ended
    SETTLED_DAYS before) had reached at the same age."""
    t = LabTables(spark, root)
    curves = store_table(arrival_curves(t, floor), "arrival_curves", out_dir, small=True)
    days = past_month_ends(first_as_of, as_of)
    ends = past_month_ends(floor, month_end(as_of))
    young = [(day, end, (day - end).days) for day in days for end in ends if 0 <= (day - end).days < SETTLED_DAYS]
    asked = spark.createDataFrame(young, "as_of date, month_end date, age int")

    settled = curves.where(F.col("tab") == F.lit(settings.ALL_TAB)).join(
        F.broadcast(asked.select("as_of", "age").distinct()), F.date_add("month_end", SETTLED_DAYS) <= F.col("as_of"))
    then = F.when(F.col("arrived_on") <= F.date_add("month_end", F.col("age")), F.col("amount"))
    by_now = F.when(F.col("arrived_on") <= F.col("as_of"), F.col("amount"))
    shares = settled.groupBy("metric", "as_of", "age").agg(F.sum(then).alias("then"), F.sum(by_now).alias("by_now"))
    shares = shares.select("metric", "as_of", "age", ratio("then", "by_now").alias("completeness"))

    amounts = curves.join(F.broadcast(asked), "month_end").groupBy("metric", "tab", "as_of", "month_end").agg(
        F.sum(by_now).cast("decimal(28,2)").alias("arrived"), F.sum("amount").cast("decimal(28,2)").alias("latest"))
    metrics = reduce(DataFrame.union, [t.tabs.select("tab", F.lit(name).alias("metric")) for name in ("revenue", "bookings")])
    return (asked.join(metrics).join(amounts, ["metric", "tab", "as_of", "month_end"], "left").join(shares, ["metric", "as_of", "age"], "left")
            .select("as_of", "metric", "tab", F.trunc("month_end", "month").alias("report_month"), "arrived", "completeness",
                    ratio("arrived", "completeness").alias("expected_final"), "latest"))
