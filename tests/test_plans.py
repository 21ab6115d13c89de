"""Physical plans: filters reach the scan, only needed columns are read, and
nothing runs in Python."""

from __future__ import annotations

import datetime as dt
import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from labtally.plans import daily, data_quality, reconciliations, scorecards
from labtally.sources import LabTables


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scans(text: str, table: str) -> list[str]:
    """The formatted details of each Parquet scan of ``table``."""
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


def test_period_filter_reaches_the_facts_scan(spark, sf001):
    df = daily.otd_daily_ops(spark, sf001).where(F.col("report_date").between("2026-05-01", "2026-05-31"))
    (scan,) = scans(plan_text(df), "shipped_cases")
    assert "LessThanOrEqual(report_date,2026-05-31)" in scan
    assert "GreaterThanOrEqual(report_date,2026-05-01)" in scan
    assert "EqualTo(is_shipped_case,true)" in scan


def test_only_needed_columns_are_read(spark, sf001):
    (scan,) = scans(plan_text(daily.otd_daily_ops(spark, sf001)), "shipped_cases")
    read = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert "loaded_at" not in read and "tat_business_days" not in read and "remake_fault" not in read


def test_scorecard_period_reaches_every_facts_scan(spark, sf001):
    card = scorecards.scorecard_frame(LabTables(spark, sf001), dt.date(2026, 5, 1), dt.date(2026, 5, 31))
    text = plan_text(card)
    for table in ("shipped_cases", "invoice_lines", "line_items"):
        for scan in scans(text, table):
            assert "LessThanOrEqual(" in scan and "2026-05-31" in scan, table


def test_distinct_counts_do_not_expand_rows(spark, sf001):
    for build in (daily.otd_daily_ops, daily.tat_daily_ops, daily.remake_daily_ops,
                  daily.health_by_mode, daily.revenue_daily_ops):
        assert "Expand" not in plan_text(build(spark, sf001)), build.__name__


@pytest.mark.parametrize("build", [
    daily.health_by_mode, daily.bookings_daily_l2, scorecards.kpi_otd, scorecards.heatmap_monthly,
    scorecards.scorecard_ranges, reconciliations.recon_l2_to_l1, data_quality.dq_unmatched_modes,
    data_quality.bu_taxonomy,
], ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, sf001, build):
    text = plan_text(build(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("build,count", [
    (reconciliations.recon_profiles, 1), (reconciliations.restated_months, 1), (reconciliations.recon_mode_to_l2, 2),
    (reconciliations.recon_l2_to_l1, 2), (data_quality.dq_revenue_only_units, 1), (data_quality.dq_tat_grain, 1),
], ids=lambda x: getattr(x, "__name__", None))
def test_one_facts_scan_per_compared_table(spark, sf001, build, count):
    text = plan_text(build(spark, sf001))
    assert len(scans(text, "shipped_cases")) == count
    assert "Expand" not in text
