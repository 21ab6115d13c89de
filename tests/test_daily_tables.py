"""Each daily table equals its plain-SQL statement, on regular and dirty data."""

from __future__ import annotations

import pytest

from labtally.plans import daily

DAILY = ["otd_daily_ops", "tat_daily_ops", "remake_daily_ops", "revenue_daily_ops",
         "bookings_daily_l2", "otd_daily_board", "tat_daily_board", "remake_daily_board",
         "revenue_daily_l2_board", "health_by_mode", "bu_health_daily", "revenue_by_mode", "bookings_by_mode",
         "revenue_daily_l1", "otd_daily_l1", "tat_daily_l1", "bookings_daily_l1", "ops_ratio_daily"]


def test_combined_pass_equals_single_tables(spark, odd):
    both = daily.ops_ratio_daily(spark, odd)
    keys = ["report_date", "business_unit_l1", "business_unit_l2"]
    otd = daily.otd_daily_ops(spark, odd)
    from_both = (both.where("otd_shipped IS NOT NULL")
                 .selectExpr(*keys, "otd_shipped AS shipped_case_count",
                             "on_time AS on_time_case_count"))
    assert sorted(map(tuple, from_both.collect()), key=str) == sorted(map(tuple, otd.collect()), key=str)
    tat = daily.tat_daily_ops(spark, odd)
    from_both = (both.where("tat_sum IS NOT NULL OR tat_cases IS NOT NULL")
                 .selectExpr(*keys, "tat_cases AS case_count", "tat_sum"))
    assert sorted(map(tuple, from_both.collect()), key=str) == sorted(map(tuple, tat.collect()), key=str)


@pytest.mark.parametrize("name", sorted(daily.DAILY_TABLES))
def test_declared_schema_of_stored_tables(spark, sf0001, name):
    built = daily.DAILY_TABLES[name](spark, sf0001).schema
    declared = spark.createDataFrame([], daily.DAILY_SCHEMAS[name]).schema
    assert [(f.name, f.dataType) for f in built.fields] == [(f.name, f.dataType) for f in declared.fields]


@pytest.mark.parametrize("root", ["odd", "sf0001"])
def test_one_pass_for_both_profiles_equals_separate_passes(spark, root, request):
    from labtally.operators import shipments
    from labtally.sources import LabTables
    t = LabTables(spark, request.getfixturevalue(root))
    ops, board = shipments.shipment_daily_profiles(t.shipped_cases, t.accounts)
    for got, accounts in ((ops, t.accounts), (board, None)):
        want = shipments.shipment_daily(t.shipped_cases, accounts)
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
