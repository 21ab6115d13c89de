"""How each dental practice is served and what it orders, against the year before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import non_blank, ratio, trimmed
from labtally.operators import GRAIN
from labtally.operators.accounts import join_accounts
from labtally.operators.shipments import CASE, shipment_daily
from labtally.sources import LabTables

L2 = "business_unit_l2"
MEASURES = ("revenue", "otd_shipped", "on_time", "remake_shipped", "remakes")


def _year_before(day: dt.date) -> dt.date:
    """The same day a year earlier; 28 February for a leap day."""
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def practice_review(spark: SparkSession, root: str, as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Revenue, on-time delivery and remakes of every practice over the year up to ``as_of`` and the year before.

    Shipments belong to the practice of their account, invoice lines to that of
    their case.  What leads to no practice forms one row without a number, so
    revenue adds up to the lab's.  A practice without any row has none here."""
    t = LabTables(spark, root)
    turn = _year_before(as_of)
    first = _year_before(turn) + dt.timedelta(days=1)
    number = trimmed("account_number")
    names = t.accounts.where(number.isNotNull()).groupBy(number.alias("practice")).agg(
        F.min_by("account_name", F.struct(-F.unix_micros("created_at"), "account_name")).alias("account_name"))
    known = names.select("practice")
    period = (F.col("report_date") > F.lit(turn)).alias("is_current")

    def recent(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("report_date").between(F.lit(first), F.lit(as_of)) & non_blank(L2))

    # One account may hold much of the work: its rows are dealt to parts for the join, then combined per case.
    shipped = join_accounts(recent(t.shipped_cases), known, "practice")
    daily = shipment_daily(shipped, floor=first, by=("practice",))
    served = daily.groupBy("practice", period).agg(*[F.sum(F.when(F.col("otd_shipped") > 0, F.col(name)) if name in ("otd_shipped", "on_time") else F.col(name))
                                                     .alias(name) for name in MEASURES[1:]])

    owner = F.min(F.struct("created_at", number.alias("number")))["number"]
    owners = t.cases.where(non_blank(CASE)).groupBy(trimmed(CASE).alias("_case")).agg(owner.alias("practice"))
    # Lines are summed per case before they meet the case master.
    billed = recent(t.invoice_lines).groupBy(trimmed(CASE).alias("_case"), period).agg(F.sum("line_revenue").alias("revenue"))
    billed = billed.join(owners, "_case", "left").groupBy("practice", "is_current").agg(F.sum("revenue").alias("revenue"))
    billed = billed.join(known.withColumnRenamed("practice", "_known"), F.col("practice") == F.col("_known"), "left")
    billed = billed.groupBy(F.col("_known").alias("practice"), "is_current").agg(F.sum("revenue").alias("revenue"))

    both = served.unionByName(billed, allowMissingColumns=True)

    def of(name: str, current: bool) -> Column:
        return F.sum(F.when(F.col("is_current") == F.lit(current), F.col(name))).alias(name if current else f"previous_{name}")

    sums = both.groupBy("practice").agg(*[of(name, current) for name in MEASURES for current in (True, False)])
    figures = []
    for name, value in {"revenue": lambda x: F.col(f"{x}revenue").cast("decimal(28,2)"), "shipped_case_count": lambda x: F.col(f"{x}otd_shipped"),
                        "otd": lambda x: ratio(f"{x}on_time", f"{x}otd_shipped"),
                        "remake_rate": lambda x: ratio(f"{x}remakes", f"{x}remake_shipped")}.items():
        figures += [value(x).alias(f"{x}{name}") for x in ("", "previous_")]
    return sums.join(names, "practice", "left").select(F.col("practice").alias("account_number"), "account_name", *figures)
