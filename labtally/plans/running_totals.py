"""Scorecards of any number of periods from one small table of running totals.

For every tab and day the table holds what each measure has added up to since
the reporting floor.  A period's figures are the difference of two of its rows,
so a thousand periods cost one join and no look at the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally import settings
from labtally.operators import metrics
from labtally.operators.tabs import tab_assign
from labtally.plans.scorecards import scorecard_parts
from labtally.sources import LabTables
from labtally.sources.store import store_table

L2 = "business_unit_l2"
# An amount without any value is unknown, not 0, so the number of values runs along.
KNOWN = {name: f"{name}_values" for name in metrics.AMOUNT_MEASURES}


def running_totals(parts: list[DataFrame], tabs: DataFrame, floor: dt.date, last: dt.date) -> DataFrame:
    """``tab``, ``day`` and every measure summed from ``floor`` up to that day, for each day to ``last``.

    ``parts`` are daily sources as in ``metrics.period_sums``.  The calendar bounds the rows of a tab."""
    rows = metrics.stack(parts).where(F.col("report_date").between(F.lit(floor), F.lit(last)))
    sums = [F.sum(name).alias(name) for name in metrics.MEASURES]
    per_unit = rows.groupBy("report_date", L2).agg(*sums, *[F.count(name).alias(values) for name, values in KNOWN.items()])
    measures = [*metrics.MEASURES, *KNOWN.values()]
    per_tab = tab_assign(per_unit, tabs).groupBy("tab", F.col("report_date").alias("day")).agg(*[F.sum(name).alias(name) for name in measures])
    days = tabs.select("tab", F.explode(F.sequence(F.lit(floor), F.lit(last))).alias("day"))
    so_far = Window.partitionBy("tab").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kind = {name: "decimal(28,2)" if name in metrics.AMOUNT_MEASURES else "bigint" for name in measures}
    return days.join(per_tab, ["tab", "day"], "left").select(
        "tab", "day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(kind[name]).alias(name) for name in measures])


def period_scorecards(totals: DataFrame, tabs: DataFrame, periods: DataFrame) -> DataFrame:
    """All six metrics of every tab for each row of ``periods``, which has ``start_date`` and ``end_date``, both included.

    Days outside the table hold nothing, so a period may reach beyond it."""
    measures = [name for name in totals.columns if name not in ("tab", "day")]
    bounds = totals.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    asked = periods.join(F.broadcast(bounds)).withColumn("_until", F.least("end_date", "_last")).withColumn("_before", F.date_sub("start_date", 1))
    asked = asked.withColumn("_before", F.when(F.col("_before") >= F.col("_first"), F.least("_before", "_until")))
    until = totals.select("tab", F.col("day").alias("_until"), *[F.col(name).alias(f"_{name}") for name in measures])
    before = totals.select("tab", F.col("day").alias("_before"), *[F.col(name).alias(f"__{name}") for name in measures])
    frame = tabs.select("tab_order", "tab", "label").join(asked)
    sums = frame.join(until, ["tab", "_until"], "left").join(before, ["tab", "_before"], "left")
    sums = sums.withColumns({name: F.col(f"_{name}") - F.coalesce(F.col(f"__{name}"), F.lit(0)) for name in measures})
    sums = sums.withColumns({name: F.when(F.col(values) > 0, F.col(name)).cast("decimal(28,2)") for name, values in KNOWN.items()})
    return metrics.with_ratios(sums).select(*periods.columns, "tab_order", "tab", "revenue", "bookings", "otd", "quality", "tat", "remake_rate")


def rolling_scorecard(spark: SparkSession, root: str, days: int = 28, floor: dt.date = settings.REPORTING_FLOOR,
                      as_of: dt.date = settings.DEFAULT_AS_OF, profile: str = "ops", out_dir: str | None = None) -> DataFrame:
    """Every tab's scorecard over the last ``days`` days, for each day up to ``as_of``: a trend that weekdays and month ends don't disturb.

    The running totals are stored as table ``running_totals``."""
    t = LabTables(spark, root)
    totals = store_table(running_totals(scorecard_parts(t, profile, floor), t.tabs, floor, as_of), "running_totals", out_dir, small=True)
    ends = totals.select(F.col("day").alias("end_date")).distinct().where(F.col("end_date") >= F.lit(floor + dt.timedelta(days=days - 1)))
    return period_scorecards(totals, t.tabs, ends.select(F.date_sub("end_date", days - 1).alias("start_date"), "end_date"))
