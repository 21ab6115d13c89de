"""Scorecards of many periods from running totals equal those summed from the daily tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from labtally.operators import metrics
from labtally.plans import running_totals, scorecards
from labtally.sources import LabTables

FLOOR, LAST = dt.date(2024, 4, 1), dt.date(2026, 6, 9)


@pytest.fixture(scope="module")
def lab(spark, odd, tmp_path_factory):
    tables = LabTables(spark, odd)
    path = f"{tmp_path_factory.mktemp('totals')}/totals"
    running_totals.running_totals(scorecards.scorecard_parts(tables), tables.tabs, FLOOR, LAST).write.parquet(path)
    return tables, spark.read.parquet(path)


def test_a_thousand_random_periods(spark, lab):
    tables, totals = lab
    draw = random.Random(3)
    periods = set()
    while len(periods) < 1_000:
        start = FLOOR + dt.timedelta(days=draw.randrange(-20, 800))
        periods.add((start, start + dt.timedelta(days=draw.choice([0, 6, 30, 90, 364]))))
    found = running_totals.period_scorecards(totals, tables.tabs, spark.createDataFrame(sorted(periods), "start_date date, end_date date")).collect()
    assert len(found) == 10_000

    parts = metrics.stack(scorecards.scorecard_parts(tables))
    per_day: dict[tuple, list] = {}
    for row in running_totals.tab_assign(parts, tables.tabs).collect():
        per_day.setdefault((row["tab"], row["report_date"]), []).append(row)
    for row in found:
        days = (row["start_date"] + dt.timedelta(days=i) for i in range((row["end_date"] - row["start_date"]).days + 1))
        rows = [x for day in days if day <= LAST for x in per_day.get((row["tab"], day), ())]
        sums = {name: sum(values) if (values := [x[name] for x in rows if x[name] is not None]) else None for name in metrics.MEASURES}
        over = lambda a, b: sums[a] / sums[b] if sums[b] else None
        fault = over("lab_fault", "remake_shipped")
        assert tuple(row)[4:] == (sums["revenue"], sums["bookings"], over("on_time", "otd_shipped"), None if fault is None else 1 - fault,
                                  over("tat_sum", "tat_cases"), over("remakes", "remake_shipped"))


def test_equals_the_scorecard_and_reaches_beyond_the_table(spark, lab):
    tables, totals = lab
    asked = [(dt.date(2026, 5, 1), dt.date(2026, 5, 31)), (dt.date(2020, 1, 1), dt.date(2030, 1, 1)), (dt.date(2030, 1, 1), dt.date(2030, 2, 1))]
    found = running_totals.period_scorecards(totals, tables.tabs, spark.createDataFrame(asked, "start_date date, end_date date"))
    for start, end in asked[:2]:
        want = scorecards.scorecard_frame(tables, start, min(end, LAST)).select("tab", "revenue", "bookings", "otd", "quality", "tat", "remake_rate")
        got = found.where(found["start_date"] == start).select(want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {tuple(row)[4:] for row in found.where("start_date = '2030-01-01'").collect()} == {(None,) * 6}
