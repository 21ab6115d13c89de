"""Business calendar and the reporting windows of the scorecard.

Working days are Monday to Friday less lab closures.  ``yest`` is the last
business day strictly before the dashboard's date.  Windows carry two end
dates: revenue and bookings run to the dashboard's date, while the ratios of
long ranges stop at ``yest`` so a half-finished day does not move them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


# How far before the first date the calendar looks for a previous business day
# when no closure lies that early; a week always holds a working day.
_LOOKBACK_DAYS = 7


def business_calendar(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date from ``start`` to ``end``: ``is_business_day`` and
    ``last_business_day`` (latest business day strictly before the date).

    The series starts a week before ``start`` or before the earliest closure,
    whichever is earlier, so the first dates find their previous business day
    even across closures.  Its length is set by the parameters, not the data.
    """
    closures = holidays.select(F.col("holiday_date").alias("_closed")).distinct()
    first = (holidays.agg(F.min("holiday_date").alias("_first"))
             .select(F.date_sub(F.least(F.lit(start), F.coalesce(F.col("_first"), F.lit(start))),
                                _LOOKBACK_DAYS).alias("_from")))
    days = first.select(F.explode(F.sequence(F.col("_from"), F.lit(end))).alias("calendar_date"))
    weekday = ~F.dayofweek("calendar_date").isin(1, 7)
    flagged = (days.join(closures, days["calendar_date"] == closures["_closed"], "left")
               .select("calendar_date", (weekday & F.col("_closed").isNull()).alias("is_business_day")))
    before = Window.orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("is_business_day"), F.col("calendar_date"))).over(before)
    return (flagged.withColumn("last_business_day", last)
            .where(F.col("calendar_date").between(F.lit(start), F.lit(end))))


def _window(name: str, order: int, start: Column, revenue_end: Column, ratio_end: Column) -> Column:
    return F.struct(F.lit(name).alias("range_name"), F.lit(order).alias("range_order"),
                    start.alias("start_date"), revenue_end.alias("revenue_end"),
                    ratio_end.alias("ratio_end"))


def scorecard_windows(holidays: DataFrame, as_of: dt.date, ranges) -> list[Row]:
    """Windows of the requested ranges as of ``as_of``: a handful of rows, computed once.

    * day: as_of; week: from its Monday; month, quarter, year: from their first
      day.  Revenue ends at as_of; ratios end at as_of for day and week and at
      ``yest`` for the longer ranges (an empty window when yest < start).
    * day_prior: the single day ``yest`` for every metric.
    * prior_month: the whole previous calendar month for every metric.
    """
    a = F.col("_as_of")
    y = F.col("_yest")
    month = F.trunc(a, "month")
    prior = F.add_months(month, -1)
    specs = {
        "day": (a, a, a),
        "week": (F.trunc(a, "week"), a, a),
        "month": (month, a, y),
        "quarter": (F.trunc(a, "quarter"), a, y),
        "year": (F.trunc(a, "year"), a, y),
        "day_prior": (y, y, y),
        "prior_month": (prior, F.last_day(prior), F.last_day(prior)),
    }
    base = (business_calendar(holidays, as_of, as_of)
            .select(F.col("calendar_date").alias("_as_of"), F.col("last_business_day").alias("_yest")))
    structs = [_window(name, i, *specs[name]) for i, name in enumerate(ranges)]
    return base.select(F.inline(F.array(*structs))).collect()


def window_literals(windows: list[Row]) -> Column:
    """The windows as one array of structs."""
    return F.array(*[_window(w["range_name"], w["range_order"], *[F.lit(w[c]) for c in ("start_date", "revenue_end", "ratio_end")])
                     for w in windows])


def outer_bounds(windows: list[Row]) -> tuple[dt.date, dt.date]:
    """Earliest start and latest end of the windows, for a plain date filter
    that reaches the Parquet scan of the facts."""
    return (min(w["start_date"] for w in windows), max(max(w["revenue_end"], w["ratio_end"]) for w in windows))
