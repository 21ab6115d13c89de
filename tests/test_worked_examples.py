"""Hand-worked results on small made-up tables and on ready-made daily rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labtally.operators import metrics, periods, reconcile, targets
from labtally.plans import daily, reconciliations, scorecards
from tests.lab_rows import ACCOUNTS, CASES, D, E, SHIPMENTS, T0, money, write_lab


@pytest.fixture(scope="module")
def lab(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lab"))
    products = [("P1", "Crown one", "Restorative", " Crown & Bridge ", "Digital", True),
                ("P2", "Alloy two", "Other", "Alloy", "Analog", True),
                ("P3", "Blank three", "Other", " ", "Analog", True),
                ("P4 ", "Model four", "Other", "Model", "Analog", True)]
    lines = [(1, "C1", 1, D, " P1 ", 1, money(100), T0), (2, "C1", 2, D, "P1", 1, money(-20), T0),
             (3, "C1", 3, D, "P2", 1, None, T0), (4, "C1", 4, D, "P3", 1, money(7), T0),
             (5, "C1", 5, D, "P4", 1, money(9), T0), (6, "C1", 6, D, "P9", 1, money(11), T0),
             (7, "C1", 7, None, "P1", 1, money(13), T0)]
    invoices = [(1, "I1", None, D, E, "Restorative", "Crown & Bridge", "C1", money(100), 1, T0),
                (2, "I1", None, D, E, "Restorative", "Crown & Bridge", "C2", money(50), 1, T0),
                (3, "I2", None, D, None, "Other", "Alloy", "C9", money(30), 1, T0),
                (4, "I3", None, None, E, "Other", "Model", "C9", None, 1, T0)]
    return write_lab(spark, root, shipped_cases=SHIPMENTS, accounts=ACCOUNTS, cases=CASES,
                     products=products, line_items=lines, invoice_lines=invoices)


def by_unit(df, *cols):
    return {r["business_unit_l2"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_operations_on_time(spark, lab):
    got = by_unit(daily.otd_daily_ops(spark, lab), "shipped_case_count", "on_time_case_count")
    assert got == {"Crown & Bridge": (3, 2), "Nightguard": (1, 0)}


def test_operations_turnaround(spark, lab):
    got = by_unit(daily.tat_daily_ops(spark, lab), "case_count", "tat_sum")
    assert got == {"Crown & Bridge": (3, 12), "Nightguard": (1, 8)}


def test_operations_remakes(spark, lab):
    got = by_unit(daily.remake_daily_ops(spark, lab), "shipped_case_count", "remake_case_count",
                  "lab_fault_remake_count")
    assert got == {"Crown & Bridge": (5, 3, 2), "Nightguard": (1, 0, 0)}


def test_all_tab_ratios_and_status(spark, lab):
    card = {r["tab"]: r for r in scorecards.ops_scorecard(spark, lab).collect()}
    assert card["all"]["otd"] == pytest.approx(2 / 4)
    assert card["all"]["tat"] == pytest.approx(5.0)
    assert card["all"]["quality"] == pytest.approx(1 - 2 / 6)
    assert card["all"]["remake_rate"] == pytest.approx(3 / 6)
    assert card["implant"]["otd"] is None and card["implant"]["revenue"] is None
    status = {(r["tab"], r["metric"]): r["status"] for r in scorecards.target_status(spark, lab).collect()}
    assert status[("all", "tat")] == "good"          # exactly on the cut point
    assert status[("implant", "otd")] is None


def test_health_by_mode(spark, lab):
    rows = {(r["business_unit_l2"], r["analog_digital"]):
            (r["shipped_case_count"], r["on_time_case_count"], r["remake_case_count"],
             r["lab_fault_remake_count"], r["avg_tat_business_days"])
            for r in daily.health_by_mode(spark, lab).collect()}
    assert rows.keys() == {("Crown & Bridge", "Digital"), ("Crown & Bridge", "Analog"),
                           ("Crown & Bridge", None), ("", None), ("Nightguard", "Analog")}
    assert rows[("Crown & Bridge", "Digital")][:4] == (3, 2, 1, 1)
    assert rows[("Crown & Bridge", "Digital")][4] == pytest.approx(28 / 3)
    assert rows[("Crown & Bridge", "Analog")] == (1, 0, 1, 1, 5.0)
    assert rows[("Crown & Bridge", None)] == (3, 3, 2, 0, 4.0)
    assert rows[("", None)] == (1, 1, 0, 0, 1.0)
    assert rows[("Nightguard", "Analog")] == (1, 0, 0, 0, 4.0)


def test_product_bookings(spark, lab):
    got = by_unit(daily.bookings_daily_l2(spark, lab), "bookings")
    assert got == {"Crown & Bridge": (money(80),), "Alloy": (money(0),)}


def test_revenue_and_bookings_by_mode_keep_fan_out(spark, lab):
    rev = {(r["report_date"], r["business_unit_l2"], r["analog_digital"]): r["revenue"]
           for r in daily.revenue_by_mode(spark, lab).collect()}
    assert rev == {(D, "Crown & Bridge", "Digital"): money(150), (D, "Crown & Bridge", "Analog"): money(50),
                   (D, "Alloy", None): money(30)}
    book = {(r["report_date"], r["business_unit_l2"], r["analog_digital"]): r["bookings"]
            for r in daily.bookings_by_mode(spark, lab).collect()}
    assert book == {(E, "Crown & Bridge", "Digital"): money(150), (E, "Crown & Bridge", "Analog"): money(50),
                    (E, "Model", None): None}


def ready_daily(spark, rows):
    schema = ("report_date date, business_unit_l2 string, remake_shipped bigint, remakes bigint, "
              "lab_fault bigint")
    return spark.createDataFrame(rows, schema)


def test_quality_over_shipped_and_over_remakes(spark, lab):
    tabs = spark.read.parquet(f"{lab}/tabs.parquet")
    part = ready_daily(spark, [(D, "Full Arch", 766, 56, 53)])
    card = metrics.with_ratios(metrics.period_sums([part], tabs, D, D))
    row = card.where("tab = 'full-arch'").first()
    assert round(row["quality"], 3) == 0.931
    assert round(row["quality_by_remakes"], 3) == 0.054


def test_named_tabs_and_other_partition_all(spark, lab):
    tabs = spark.read.parquet(f"{lab}/tabs.parquet")
    figures = [("Crown & Bridge", 518443), ("Implant", 379568), ("Full Arch", 628088),
               ("High Esthetics", 697000), ("Printed Product", 381730), ("Analog Denture", 145500),
               ("Hardware", 9696), ("Samples", 203400), ("Nightguard", 190788)]
    part = spark.createDataFrame([(D, l2, money(v)) for l2, v in figures],
                                 "report_date date, business_unit_l2 string, revenue decimal(18,2)")
    sums = {r["tab"]: r["revenue"] for r in metrics.period_sums([part], tabs, D, D).collect()}
    assert sums["all"] == money(3154213)
    assert sums["other"] == money(190788)


def test_revenue_gap_of_one_unit(spark):
    board = spark.createDataFrame([("High Esthetics", money(696999.98))],
                                  "business_unit_l2 string, board_revenue decimal(28,2)")
    ops = spark.createDataFrame([("High Esthetics", money(681101.82))],
                                "business_unit_l2 string, ops_revenue decimal(28,2)")
    row = reconcile.compare_totals(board, ops, "business_unit_l2", "board_revenue", "ops_revenue",
                                   "board_revenue").first()
    assert row["diff"] == money(15898.16)


def test_reconcile_pairs_null_keys_and_keeps_one_sided_keys(spark):
    left = spark.createDataFrame([(None, 5), ("A", 2)], "k string, v bigint")
    right = spark.createDataFrame([(None, 5), ("B", 1)], "k string, v bigint")
    rows = {r["k"]: (r["left_value"], r["right_value"], r["matches"])
            for r in reconcile.reconcile([(left, right, ("v",))], ["k"]).collect()}
    assert rows[None][2] is True
    assert rows["A"][1] is None and rows["A"][2] is False
    assert rows["B"][0] is None


def test_target_against_own_cut_point_and_standard(spark, lab):
    tabs = spark.read.parquet(f"{lab}/tabs.parquet")
    own = spark.createDataFrame([("full-arch", "month", "tat", 15.0)],
                                "tab string, range_name string, metric string, target double")
    none = spark.createDataFrame([], "tab string, range_name string, metric string, target double")
    values = spark.createDataFrame([("full-arch", "month", "tat", 12.0)],
                                   "tab string, range_name string, metric string, value double")
    keys = ["tab", "range_name", "metric"]
    with_target = targets.judge(values, targets.target_resolve(tabs, own), keys).first()
    standard = targets.judge(values, targets.target_resolve(tabs, none), keys).first()
    assert (with_target["cut_point"], with_target["cut_source"], with_target["status"]) == (15.0, "target", "good")
    assert (standard["cut_point"], standard["cut_source"], standard["status"]) == (5.0, "standard", "bad")


@pytest.mark.parametrize("as_of,range_name,start,ratio_end", [
    (dt.date(2026, 6, 9), "day", dt.date(2026, 6, 9), dt.date(2026, 6, 9)),
    (dt.date(2026, 6, 9), "week", dt.date(2026, 6, 8), dt.date(2026, 6, 9)),
    (dt.date(2026, 6, 9), "month", dt.date(2026, 6, 1), dt.date(2026, 6, 8)),
    (dt.date(2026, 6, 9), "quarter", dt.date(2026, 4, 1), dt.date(2026, 6, 8)),
    (dt.date(2026, 6, 9), "year", dt.date(2026, 1, 1), dt.date(2026, 6, 8)),
    (dt.date(2026, 6, 8), "month", dt.date(2026, 6, 1), dt.date(2026, 6, 5)),
    (dt.date(2026, 6, 1), "month", dt.date(2026, 6, 1), dt.date(2026, 5, 29)),
])
def test_windows(spark, lab, as_of, range_name, start, ratio_end):
    holidays = spark.read.parquet(f"{lab}/holidays.parquet")
    w = periods.scorecard_windows(holidays, as_of, [range_name])[0]
    assert (w["start_date"], w["revenue_end"], w["ratio_end"]) == (start, as_of, ratio_end)


def test_empty_ratio_window_gives_null_ratios_but_revenue(spark, tmp_path):
    june_first = dt.date(2026, 6, 1)
    invoices = [(1, "I1", None, june_first, june_first, "Restorative", "Crown & Bridge", "C1", money(10), 1, T0)]
    shipments = [(june_first,) + s[1:] for s in SHIPMENTS[:3]]
    root = write_lab(spark, str(tmp_path), shipped_cases=shipments, accounts=ACCOUNTS, invoice_lines=invoices)
    row = (scorecards.scorecard_ranges(spark, root, as_of=june_first)
           .where("tab = 'crown-bridge' AND range_name = 'month'").first())
    assert row["revenue"] == money(10)
    assert row["otd"] is None and row["tat"] is None and row["quality"] is None


def test_holidays_move_the_last_business_day(spark, tmp_path):
    root = write_lab(spark, str(tmp_path), holidays=[(dt.date(2026, 6, 8), "Closure"),
                                                     (dt.date(2026, 6, 8), "Closure")])
    holidays = spark.read.parquet(f"{root}/holidays.parquet")
    cal = {r["calendar_date"]: r for r in periods.business_calendar(
        holidays, dt.date(2026, 6, 8), dt.date(2026, 6, 9)).collect()}
    assert cal[dt.date(2026, 6, 8)]["is_business_day"] is False
    assert cal[dt.date(2026, 6, 9)]["last_business_day"] == dt.date(2026, 6, 5)


def test_profiles_differ_by_university_cases(spark, lab):
    rows = {(r["tab"], r["measure"]): r for r in reconciliations.recon_profiles(spark, lab).collect()}
    assert rows[("all", "shipped_cases")]["diff"] == 1.0       # C3 is a University case
    assert rows[("implant", "otd")]["diff"] is None


def test_repeated_rows_change_no_case_count(spark, lab, tmp_path):
    doubled = write_lab(spark, str(tmp_path), shipped_cases=SHIPMENTS + SHIPMENTS, accounts=ACCOUNTS + ACCOUNTS)
    for name in ("otd_daily_ops", "remake_daily_ops"):
        a = getattr(daily, name)(spark, lab)
        b = getattr(daily, name)(spark, doubled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    tat = by_unit(daily.tat_daily_ops(spark, doubled), "case_count", "tat_sum")
    assert tat == {"Crown & Bridge": (3, 24), "Nightguard": (1, 16)}   # every row adds to the sum
