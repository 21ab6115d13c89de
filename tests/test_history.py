"""Distinct cases, late months and odd fault shares: against plain SQL, and on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labtally.operators.quality import share_outliers
from labtally.plans import data_quality
from labtally.plans.distinct_cases import case_bitmaps, distinct_cases
from labtally.plans.month_completion import month_completion
from tests.lab_rows import ACCOUNTS, CB, money, ship, write_lab

QUERIES = {"distinct_cases": distinct_cases, "month_completion": month_completion, "fault_share_outliers": data_quality.fault_share_outliers}


def test_a_case_on_two_days_and_in_two_units_counts_once(spark, tmp_path):
    full, other = ("Restorative", "Full Arch"), ("Removable", "Nightguard")
    rows = [ship(dt.date(2026, month, day), *unit, case, "A1", True, on_time, None, False, None) for month, day, unit, case, on_time in [
        (1, 5, CB, "C1", False), (1, 6, CB, " C1", True), (1, 6, full, "C1", False), (2, 2, other, "C1 ", False), (2, 2, other, "C2", False)]]
    found = {(row["tab"], row["range_name"], row["start_date"].month): tuple(row)[3:] for row in
             distinct_cases(spark, write_lab(spark, str(tmp_path), shipped_cases=rows, accounts=ACCOUNTS)).collect()}
    assert found["all", "month", 1] == (1, 1, 1.0, 3, 1 / 3)
    assert found["all", "quarter", 1] == (2, 1, 0.5, 5, 0.2) == found["all", "history", 4]
    assert found["crown-bridge", "month", 1] == (1, 1, 1.0, 2, 0.5)
    assert found["other", "month", 2] == (2, 0, 0.0, 2, 0.0)


def test_bitmaps_of_many_cases_span_buckets(spark):
    cases = spark.range(70_000).select(F.expr("date_add(DATE'2026-01-01', cast(id % 3 as int))").alias("report_date"), F.lit("A").alias("business_unit_l2"),
                                       F.col("id").cast("string").alias("case"), (F.col("id") % 2 == 0).alias("on_time"))
    days = case_bitmaps(cases)
    laid = days.groupBy("bucket").agg(F.bitmap_or_agg("cases").alias("cases"), F.bitmap_or_agg("on_time").alias("on_time"))
    assert tuple(laid.agg(F.sum(F.bitmap_count("cases")), F.sum(F.bitmap_count("on_time"))).first()) == (70_000, 35_000)


def test_completion_of_a_steady_stream(spark, tmp_path):
    # Made up: of every month, half the revenue is there at its end and the rest a hundred days later.
    lines = []
    for i in range(24):
        end = dt.date(2024 + (i + 4) // 12, (i + 4) % 12 + 1, 1) - dt.timedelta(days=1)
        for late in (0, 100):
            arrived = dt.datetime.combine(end, dt.time(12)) + dt.timedelta(days=late)
            lines.append((i, "I", None, end, end, *CB, "C", money(50), 1, arrived))
    root = write_lab(spark, str(tmp_path), invoice_lines=lines)
    found = month_completion(spark, root, dt.date(2026, 2, 28), dt.date(2026, 3, 31)).where("metric = 'revenue' AND tab = 'crown-bridge'")
    rows = {(row["as_of"].month, row["report_month"].month): tuple(row)[4:] for row in found.collect()}
    assert len(rows) == 12
    assert rows[3, 3] == rows[2, 2] == (money(50), 0.5, 100.0, money(100))
    assert rows[3, 10] == (money(100), 1.0, 100.0, money(100))


def test_only_the_odd_large_unit_is_flagged(spark):
    day = dt.date(2026, 5, 4)
    steady = [(day, "L", f"unit {i}", 0, 400, 200 + (i % 5 - 2) * 10) for i in range(20)]
    rows = steady + [(day, "L", "odd", 0, 400, 330), (day, "L", "small", 0, 4, 4), (day, "L", "none", 0, 0, 0)]
    frame = spark.createDataFrame(rows, "report_date date, business_unit_l1 string, business_unit_l2 string, shipped_case_count long, "
                                        "remake_case_count long, lab_fault_remake_count long")
    found = share_outliers(frame).collect()
    assert len(found) == 22 and [row["business_unit_l2"] for row in found if row["is_odd"]] == ["odd"]
    same = share_outliers(frame.withColumn("lab_fault_remake_count", F.col("remake_case_count"))).first()
    assert (same["lower_limit"], same["upper_limit"], same["is_odd"]) == (1.0, 1.0, False)
