"""Random dirty rows: the daily tables equal a brute-force reading of their rules,
and the tabs always partition the whole lab."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labtally.operators import metrics, shipments
from labtally.sources.schemas import ACCOUNTS, SHIPPED_CASES
from tests.lab_rows import STANDARD_TABS, T0

FLOOR = dt.date(2024, 4, 1)
dates = st.sampled_from([None, dt.date(2024, 3, 31), dt.date(2024, 4, 1), dt.date(2026, 5, 4)])
units = st.sampled_from([None, "", " ", "Implant", "Implant ", " implant", "Crown & Bridge", "Alloy"])
l1s = st.sampled_from([None, "", "Restorative", " Restorative"])
cases = st.sampled_from([None, "", " ", "C1", " C1", "C2", "c2"])
accounts_ids = st.sampled_from([None, "A1", " A1", "A2", "A3 ", "A9"])
flags = st.sampled_from([None, True, False])
faults = st.sampled_from([None, "", "Lab Fault", "LAB FAULT ", "Mislabeled impression", "Doctor", "lab error"])
tat = st.one_of(st.none(), st.integers(min_value=0, max_value=30))
row = st.tuples(dates, l1s, units, cases, accounts_ids, flags, flags, tat, flags, faults)
segments = st.sampled_from([None, "", "University", " UNIVERSITY ", "university ", "Universitaet Klinik", "DSO"])
account_rows = st.lists(st.tuples(st.sampled_from(["A1", "A2", "A2 ", "A3", None]), segments), max_size=5)


def nb(s):
    return s is not None and s.strip(" ") != ""


def excluded_keys(accounts):
    return {a.strip(" ") for a, seg in accounts
            if a is not None and seg is not None and seg.strip(" ").lower() == "university"}


def kept(rows, accounts, ops):
    out = []
    univ = excluded_keys(accounts) if ops else set()
    for r in rows:
        d, l1, l2, case, acct = r[:5]
        if d is None or d < FLOOR or not nb(l2):
            continue
        if acct is not None and acct.strip(" ") in univ:
            continue
        out.append(r)
    return out


def brute_otd(rows, accounts, ops):
    groups = defaultdict(lambda: [set(), set()])
    for d, l1, l2, case, acct, shipped, on_time, *_ in kept(rows, accounts, ops):
        if shipped is True and nb(case):
            groups[(d, l1, l2)][0].add(case)
            if on_time is True:
                groups[(d, l1, l2)][1].add(case)
    return {k: (len(a), len(b)) for k, (a, b) in groups.items()}


def brute_tat(rows, accounts, ops):
    groups = defaultdict(lambda: [set(), 0])
    for d, l1, l2, case, acct, shipped, on_time, t, *_ in kept(rows, accounts, ops):
        if t is not None:
            g = groups[(d, l1, l2)]
            if case is not None:
                g[0].add(case)
            g[1] += t
    return {k: (len(a), s) for k, (a, s) in groups.items()}


def brute_remake(rows, accounts, ops):
    groups = defaultdict(lambda: [set(), set(), set()])
    for d, l1, l2, case, acct, shipped, on_time, t, remake, fault in kept(rows, accounts, ops):
        g = groups[(d, l1, l2)]
        if case is None:
            continue
        g[0].add(case)
        if remake is True:
            g[1].add(case)
            if fault is not None and "lab" in fault.lower():
                g[2].add(case)
    return {k: tuple(len(x) for x in v) for k, v in groups.items()}


def as_map(df, *cols):
    return {(r["report_date"], r["business_unit_l1"], r["business_unit_l2"]): tuple(r[c] for c in cols)
            for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, max_size=25), accounts=account_rows)
def test_daily_tables_equal_brute_force(spark, rows, accounts):
    shipped = spark.createDataFrame([r + (T0,) for r in rows], SHIPPED_CASES)
    acct = spark.createDataFrame([(a, "name", s, T0) for a, s in accounts], ACCOUNTS)
    one_pass = dict(zip((True, False), shipments.shipment_daily_profiles(shipped, acct)))
    for ops in (True, False):
        a = acct if ops else None
        assert as_map(shipments.otd_columns(one_pass[ops]), "shipped_case_count", "on_time_case_count") \
            == brute_otd(rows, accounts, ops)
        assert as_map(shipments.remake_columns(one_pass[ops]), "shipped_case_count", "remake_case_count",
                      "lab_fault_remake_count") == brute_remake(rows, accounts, ops)
        assert as_map(shipments.tat_columns(one_pass[ops]), "case_count", "tat_sum") == brute_tat(rows, accounts, ops)
        assert as_map(shipments.otd_daily(shipped, a), "shipped_case_count", "on_time_case_count") \
            == brute_otd(rows, accounts, ops)
        assert as_map(shipments.tat_daily(shipped, a), "case_count", "tat_sum") == brute_tat(rows, accounts, ops)
        assert as_map(shipments.remake_daily(shipped, a), "shipped_case_count", "remake_case_count",
                      "lab_fault_remake_count") == brute_remake(rows, accounts, ops)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(parts=st.lists(st.tuples(units, st.integers(min_value=-50, max_value=500)), max_size=20))
def test_tabs_partition_the_whole_lab(spark, parts):
    tabs = spark.createDataFrame(STANDARD_TABS, "tab_order int, tab string, label string, business_unit_l2 string")
    daily = spark.createDataFrame([(dt.date(2026, 5, 4), l2, n, n) for l2, n in parts],
                                  "report_date date, business_unit_l2 string, otd_shipped bigint, on_time bigint")
    sums = {r["tab"]: r["otd_shipped"] or 0 for r in
            metrics.period_sums([daily], tabs, dt.date(2026, 5, 1), dt.date(2026, 5, 31)).collect()}
    assert len(sums) == 10
    assert sum(v for k, v in sums.items() if k != "all") == sums["all"]
    assert sums["all"] == sum(n for l2, n in parts if l2 not in (None, ""))
