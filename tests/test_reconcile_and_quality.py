"""Reconciliation and data-quality jobs against their plain-SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest

from labtally.plans import data_quality, reconciliations

QUERIES = [
    (reconciliations, "recon_mode_to_l2"), (reconciliations, "recon_l2_to_l1"),
    (reconciliations, "recon_revenue_sources"), (reconciliations, "recon_attribution"),
    (reconciliations, "recon_parent_rollup"), (reconciliations, "recon_profiles"),
    (reconciliations, "recon_tab_partition"), (reconciliations, "restated_months"),
    (data_quality, "dq_duplicate_rows"), (data_quality, "dq_unmatched_products"),
    (data_quality, "dq_unmatched_modes"), (data_quality, "dq_university_accounts"),
    (data_quality, "late_rows_by_month"), (data_quality, "dq_case_fanout"),
    (data_quality, "dq_tat_grain"), (data_quality, "dq_fault_share"),
    (data_quality, "dq_revenue_only_units"), (data_quality, "bu_taxonomy"),
]


def test_tabs_partition_the_whole_lab(spark, odd):
    rows = reconciliations.recon_tab_partition(spark, odd).collect()
    assert len(rows) == 9 and all(r["matches"] for r in rows)


def test_profiles_only_remove_cases(spark, odd):
    rows = reconciliations.recon_profiles(spark, odd).where("measure = 'shipped_cases'").collect()
    assert len(rows) == 10
    assert all(r["diff"] is None or r["diff"] >= 0 for r in rows)


def test_expected_figures_are_compared_with_their_own_profile(spark, odd):
    from labtally.plans import scorecards
    from labtally.sources import LabTables
    t, may = LabTables(spark, odd), (dt.date(2026, 5, 1), dt.date(2026, 5, 31))
    cases = {p: scorecards.scorecard_frame(t, *may, p).where("tab = 'all'").first()["otd_shipped"] for p in ("ops", "board")}
    assert cases["ops"] < cases["board"]
    # Made-up list: each profile's own figure, then the two swapped, a retired tab and a value not expected.
    rows = [("ops", may[0], "all", "shipped_cases", float(cases["ops"]), 0.0),
            ("board", may[0], "all", "shipped_cases", float(cases["board"]), 0.0),
            ("ops", may[0], "retired", "otd", 0.9, 0.1), ("ops", may[0], "all", "otd", None, 0.1)]
    kind = t.expected_figures.schema
    got = reconciliations.recon_expected(spark, odd, spark.createDataFrame(rows, kind)).collect()
    assert {(r["profile"], r["tab"], r["metric"]): r["within_tolerance"] for r in got} == {
        ("ops", "all", "shipped_cases"): True, ("board", "all", "shipped_cases"): True,
        ("ops", "retired", "otd"): False, ("ops", "all", "otd"): False}
    swapped = [(("board" if r[0] == "ops" else "ops"), *r[1:]) for r in rows[:2]]
    got = reconciliations.recon_expected(spark, odd, spark.createDataFrame(swapped, kind)).collect()
    assert len(got) == 2 and not any(r["within_tolerance"] for r in got)


def test_kept_list_is_reported_row_by_row(spark, sf001):
    out = reconciliations.recon_expected(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/expected_figures.parquet").count()
