"""Per-tab figures, scorecards, ranges, targets and the calendar against their
plain-SQL statements, on regular and dirty data."""

from __future__ import annotations

import datetime as dt

import pytest

from labtally.plans import scorecards

QUERIES = ["kpi_revenue", "kpi_bookings", "kpi_otd", "kpi_tat", "kpi_quality", "kpi_remake_rate",
           "kpi_quality_by_remakes", "ops_scorecard", "board_scorecard", "tab_assign", "tab_named",
           "tab_all", "tab_other", "tab_composition", "target_resolve", "target_status",
           "business_calendar", "kpi_tat_l1", "l1_scorecard", "scorecard_ranges",
           "scorecard_prior", "scorecard_as_of", "heatmap_monthly", "heatmap_day_week", "scorecard_trend"]


def test_first_week_of_the_trend_has_its_change(spark, sf001):
    from labtally.plans import scorecards
    whole = scorecards.scorecard_trend(spark, sf001).where("week_start = DATE'2026-01-05'")
    part = scorecards.scorecard_trend(spark, sf001, first_week=dt.date(2026, 1, 7)).where("week_start = DATE'2026-01-05'")
    rows = part.collect()
    assert rows == whole.collect()
    assert any(r["change"] is not None for r in rows)
