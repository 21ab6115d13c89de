"""The order book and the shipment forecast: against plain SQL, and the laws they keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labtally.plans import outlook, query_sql
from tests.compare import assert_same
from tests.lab_rows import T0, money, write_lab

QUERIES = ["order_book_monthly", "shipment_forecast"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dirty", [True, False])
def test_matches_sql(spark, request, name, dirty):
    root, duck = (request.getfixturevalue(x) for x in (("odd", "duck_odd") if dirty else ("sf001", "duck_sf001")))
    assert_same(getattr(outlook, name)(spark, root), duck, query_sql(name))


def test_a_line_stays_in_the_book_until_its_first_invoice(spark, tmp_path):
    # Made up: billed two months later, billed before it was received, never billed.
    day = lambda month, number: dt.date(2026, month, number)
    lines = [(i, "C", 1, received, "P1 ", 1, money(price), T0) for i, received, price in
             [(1, day(1, 9), 100), (1, day(1, 9), 100), (2, day(2, 3), 20), (3, day(2, 4), 7), (4, None, 50)]]
    bills = [(n, "I", item, billed, None, "L", "U", "C", money(1), 1, T0) for n, item, billed in
             [(1, 1, day(3, 2)), (2, 1, day(4, 1)), (3, 2, day(1, 1)), (4, 3, None), (5, None, day(2, 2))]]
    products = [("P1", "Crown", "Restorative", " Crown & Bridge", "Digital", True)]
    root = write_lab(spark, str(tmp_path), line_items=lines, invoice_lines=bills, products=products)
    found = outlook.order_book_monthly(spark, root, day(1, 1), day(4, 1)).where("tab = 'crown-bridge'").orderBy("report_month").collect()
    assert [tuple(map(int, row[2:])) for row in found] == [(0, 100, 0, 100, 0), (100, 27, 20, 107, 100), (107, 0, 100, 7, 7), (7, 0, 0, 7, 7)]


def test_no_more_cases_are_expected_than_can_ship(spark, odd):
    found = outlook.shipment_forecast(spark, odd).groupBy("tab").agg(F.sum("expected_cases").alias("n"), F.first("open_count") - F.first("stuck_count"))
    assert all(row[1] <= row[2] + 1e-9 for row in found.collect())
