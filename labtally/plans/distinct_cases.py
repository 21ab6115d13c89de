"""True distinct cases of any period, from bitmaps stored per day.

Daily case counts add a case again for every further day and unit, and distinct
counts of days cannot be merged.  So cases are numbered in the order in which
they first ship, and each day and unit keeps one bit a case.  A period's cases
are the days' bits laid over each other, without a look at the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import is_true, non_blank, ratio, trimmed
from labtally.operators import GRAIN
from labtally.operators.accounts import drop_excluded_accounts
from labtally.operators.shipments import CASE
from labtally.operators.tabs import tab_assign
from labtally.sources import LabTables
from labtally.sources.store import store_table

L2 = "business_unit_l2"
PERIOD = ("range_name", "start_date")


def case_bitmaps(cases: DataFrame, out_dir: str | None = None) -> DataFrame:
    """``report_date``, unit and ``bucket`` with the bits of its ``cases`` and of those ``on_time``.

    ``cases`` has a row per day, unit and case.  Cases that first ship together
    get numbers close together, so a day's bits fill few buckets."""
    first = cases.groupBy("case").agg(F.min("report_date").alias("first"))
    # Stored, since a task that runs again must find the same numbers.
    numbers = store_table(first.repartitionByRange("first", "case").sortWithinPartitions("first", "case")
                          .select("case", F.monotonically_increasing_id().alias("number")), "case_numbers", out_dir)
    bit = F.bitmap_bit_position("number")
    return (cases.join(numbers, "case").groupBy("report_date", L2, F.bitmap_bucket_number("number").alias("bucket"))
            .agg(F.bitmap_construct_agg(bit).alias("cases"), F.bitmap_construct_agg(F.when(F.col("on_time"), bit)).alias("on_time")))


def _periods(day: str, floor: dt.date) -> Column:
    """The calendar month, quarter and year of a day, and all of history."""
    starts = {"month": F.trunc(day, "month"), "quarter": F.trunc(day, "quarter"), "year": F.trunc(day, "year"), "history": F.lit(floor)}
    return F.inline(F.array(*[F.struct(F.lit(name).alias("range_name"), start.cast("date").alias("start_date")) for name, start in starts.items()]))


def distinct_cases(spark: SparkSession, root: str, floor: dt.date = settings.REPORTING_FLOOR, out_dir: str | None = None) -> DataFrame:
    """Distinct shipped cases per tab and calendar period beside the summed daily counts, and the on-time ratio of both.

    University accounts are left out.  Case numbers count as the same up to
    padding.  The day bitmaps are stored as table ``case_bitmaps``."""
    t = LabTables(spark, root)
    rows = t.shipped_cases.where((F.col("report_date") >= F.lit(floor)) & non_blank(L2) & (F.col("is_shipped_case") == F.lit(True)) & non_blank(CASE))
    rows = drop_excluded_accounts(rows.select(*GRAIN, CASE, "account_id", "is_on_time_delivery"), t.accounts)
    counted = rows.groupBy(*GRAIN, CASE).agg(F.bool_or(is_true("is_on_time_delivery")).alias("on_time")).persist()
    try:
        cases = counted.groupBy("report_date", L2, trimmed(CASE).alias("case")).agg(F.bool_or("on_time").alias("on_time"))
        days = store_table(case_bitmaps(cases, out_dir), "case_bitmaps", out_dir)
        laid = [F.bitmap_or_agg(name).alias(name) for name in ("cases", "on_time")]
        months = days.groupBy(L2, "bucket", F.trunc("report_date", "month").alias("month")).agg(*laid)
        periods = months.select(L2, "bucket", "cases", "on_time", _periods("month", floor)).groupBy(L2, "bucket", *PERIOD).agg(*laid)
        true = (tab_assign(periods, t.tabs).groupBy("tab", *PERIOD, "bucket").agg(*laid)
                .groupBy("tab", *PERIOD).agg(F.sum(F.bitmap_count("cases")).alias("case_count"), F.sum(F.bitmap_count("on_time")).alias("on_time_case_count")))
        daily = counted.groupBy("report_date", L2).agg(F.count("*").alias("summed"), F.count_if("on_time").alias("summed_on_time"))
        sums = [F.sum(name).alias(name) for name in ("summed", "summed_on_time")]
        summed = tab_assign(daily.select(L2, "summed", "summed_on_time", _periods("report_date", floor)).groupBy(L2, *PERIOD).agg(*sums), t.tabs)
        both = true.join(summed.groupBy("tab", *PERIOD).agg(*sums), ["tab", *PERIOD])
        return store_table(both.select("tab", *PERIOD, "case_count", "on_time_case_count", ratio("on_time_case_count", "case_count").alias("otd"),
                                       F.col("summed").alias("summed_case_count"), ratio("summed_on_time", "summed").alias("summed_otd")),
                           "distinct_cases", out_dir, small=True)
    finally:
        counted.unpersist()
