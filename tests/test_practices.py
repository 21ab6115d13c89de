"""The yearly review of practices: against plain SQL, and on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labtally.plans import query_sql, scorecards
from labtally.plans.practices import practice_review
from tests.compare import assert_same
from tests.lab_rows import CB, T0, money, ship, write_lab


@pytest.mark.parametrize("dirty", [True, False])
def test_matches_sql(spark, request, dirty):
    root, duck = (request.getfixturevalue(x) for x in (("odd", "duck_odd") if dirty else ("sf001", "duck_sf001")))
    assert_same(practice_review(spark, root), duck, query_sql("practice_review"))


def test_revenue_adds_up_to_the_lab(spark, odd):
    card = scorecards.kpi_revenue(spark, odd, dt.date(2025, 6, 10), dt.date(2026, 6, 9)).where("tab = 'all'").first()
    assert practice_review(spark, odd).agg(F.sum("revenue")).first()[0] == card["revenue"]


def test_work_finds_its_practice_or_the_row_without_one(spark, tmp_path):
    # Made up: padded keys, a renamed practice, a case with two owners, and work of nobody.
    now, then = dt.date(2026, 6, 9), dt.date(2025, 6, 9)
    accounts = [("A1", "Old name", None, T0), (" A1", "New name", None, T0 + dt.timedelta(days=1)), ("A2", "Quiet", None, T0)]
    cases = [("C1", "A1 ", None, now, T0), ("C1", "A2", None, now, T0 + dt.timedelta(days=1)), ("C9", "A9", None, now, T0)]
    shipped = [ship(now, *CB, "C1", "A1", True, True, None, False, None), ship(now, *CB, "C2", " A1", True, False, None, True, None),
               ship(then, *CB, "C3", "A1", True, True, None, False, None), ship(now, *CB, "C1", "A7", True, True, None, False, None)]
    lines = [(i, "I", None, day, day, *CB, case, money(amount), 1, T0) for i, day, case, amount in
             [(1, now, " C1", 10), (2, then, "C1", 4), (3, now, "C9", 3), (4, now, None, 2), (5, dt.date(2024, 6, 9), "C1", 99)]]
    root = write_lab(spark, str(tmp_path), accounts=accounts, cases=cases, shipped_cases=shipped, invoice_lines=lines)
    found = {row["account_number"]: tuple(row)[1:] for row in practice_review(spark, root).collect()}
    assert found == {"A1": ("New name", money(10), money(4), 2, 1, 0.5, 1.0, 0.5, 0.0),
                     None: (None, money(5), None, 1, None, 1.0, None, 0.0, None)}
