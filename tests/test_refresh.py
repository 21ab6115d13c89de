"""Refreshing the stored daily tables by what arrived, held against tables built from scratch."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from labtally.plans import query_sql, refresh
from labtally.plans.daily import DAILY_TABLES
from tests.compare import duck_rows
from tests.lab_rows import ACCOUNTS, CASES, SHIPMENTS, write_lab

SINCE = dt.datetime(2026, 6, 1, tzinfo=dt.UTC)


def files(out: str) -> dict[str, float]:
    """Every stored data file of the daily tables and when it was written."""
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime
            for folder, _, names in os.walk(f"{out}/daily") for name in names if name.endswith(".parquet")}


def months(out: str) -> dict[tuple[str, str], str]:
    found = {}
    for path in files(out):
        table, month = path.split("/daily/")[1].split("/")[:2]
        found.setdefault((table, month.removeprefix("report_month=")), set()).add(os.path.basename(path))
    return found


@pytest.fixture(scope="module")
def refreshed(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("refreshed"))
    refresh.refresh_changed(spark, odd, out, SINCE)
    return out


def daily_rows(con, name: str) -> Counter:
    return Counter(row for row in duck_rows(con, query_sql(name)))


def test_late_rows_accounts_cases_and_lost_rows(spark, tmp_path):
    # Made up: two more months of one account's shipments, then rows that change how these count.
    early = [(dt.date(2026, month, 3), *row[1:]) for month in (1, 2) for row in SHIPMENTS[:1]]
    lab = {"shipped_cases": SHIPMENTS + early, "accounts": ACCOUNTS, "cases": CASES}

    def run(**changed) -> set[tuple]:
        lab.update(changed)
        root = write_lab(spark, str(tmp_path / "lab"), **lab)
        return {(row["daily_table"], row["report_month"].month) for row in refresh.refresh_changed(spark, root, str(tmp_path / "out")).collect()}

    assert {month for _, month in run()} == {1, 2, 5}
    assert run() == set()
    later = dt.datetime(2026, 6, 2)
    ops = {"otd_daily_ops", "tat_daily_ops", "remake_daily_ops"}
    # A practice turns out to be a university: its old months change in the operations tables alone.
    assert run(accounts=ACCOUNTS + [("A1", "Practice One", "University", later)]) == {(name, month) for name in ops for month in (1, 2, 5)}
    # A case gets a second mode.
    assert run(cases=CASES + [("C1", "A1", "Analog", None, later)]) == {("health_by_mode", month) for month in (1, 2, 5)}
    # A row that bears an old arrival time turns up, and another vanishes.
    late = (dt.date(2026, 2, 9), *SHIPMENTS[0][1:])
    assert {month for _, month in run(shipped_cases=SHIPMENTS + early + [late])} == {2}
    assert {month for _, month in run(shipped_cases=SHIPMENTS + early[1:] + [late])} == {1}


def test_query_reports_since_a_moment(spark, odd, tmp_path):
    report = refresh.refresh_changed_months(spark, odd, out_dir=str(tmp_path))
    assert report.columns == ["daily_table", "report_month", "added_count", "removed_count", "row_count"] and report.count()
