"""Stored tables: conformed copies, quarantine, month refresh and views."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from labtally.plans import storage
from labtally.sources import SchemaMismatch, read_table


def test_conformed_copies_keep_every_row_and_value(spark, odd, tmp_path):
    storage.load_lab_sources(spark, odd, out_dir=str(tmp_path))
    for name in ("shipped_cases", "accounts"):
        source = read_table(spark, odd, name)
        copy = spark.read.parquet(str(tmp_path / "conformed" / name)).drop("run")
        assert copy.schema == source.schema
        assert copy.exceptAll(source).count() == 0 and source.exceptAll(copy).count() == 0


def test_schema_mismatch_fails(spark, odd, tmp_path):
    bad = tmp_path / "bad"
    # Made-up table whose column has the wrong type, for the test.
    spark.createDataFrame([("x",)], "holiday_date string").write.parquet(str(bad / "holidays.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(bad), "holidays", verify=True)


def test_quarantine_holds_failing_rows_with_reasons(spark, odd, tmp_path):
    summary = {r["reason"]: r["row_count"] for r in
               storage.validate_shipments(spark, odd, out_dir=str(tmp_path)).collect()}
    quarantine = spark.read.parquet(str(tmp_path / "quarantine" / "shipped_cases"))
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    exploded = quarantine.select(F.explode("reasons").alias("r")).groupBy("r").count().collect()
    assert {r["r"]: r["count"] for r in exploded} == {k: v for k, v in summary.items() if v}
    assert list(summary) == list(storage.SHIPMENT_REASONS)


def test_refresh_replaces_only_touched_months_and_empties_stale_ones(spark, tmp_path):
    out = str(tmp_path)
    schema = "report_date date, business_unit_l2 string, n bigint"
    first = spark.createDataFrame([(dt.date(2024, 4, 3), "A", 1), (dt.date(2024, 5, 9), "A", 2),
                                   (dt.date(2024, 6, 1), "A", 3)], schema)
    storage.refresh_table(first, "t", dt.date(2024, 4, 1), dt.date(2024, 6, 30), out)
    # May loses its rows, June changes, April is outside the second range.
    second = spark.createDataFrame([(dt.date(2024, 4, 4), "B", 9), (dt.date(2024, 6, 2), "A", 4)], schema)
    stored = storage.refresh_table(second, "t", dt.date(2024, 5, 1), dt.date(2024, 6, 30), out)
    rows = sorted((r["report_date"], r["n"]) for r in stored.collect())
    assert rows == [(dt.date(2024, 4, 3), 1), (dt.date(2024, 6, 2), 4)]
    again = storage.refresh_table(second, "t", dt.date(2024, 5, 1), dt.date(2024, 6, 30), out)
    assert sorted((r["report_date"], r["n"]) for r in again.collect()) == rows


def test_refresh_twice_gives_the_same_tables(spark, sf0001, tmp_path):
    out = str(tmp_path)
    a = sorted(map(tuple, storage.refresh_daily_tables(spark, sf0001, out_dir=out).collect()))
    b = sorted(map(tuple, storage.refresh_daily_tables(spark, sf0001, out_dir=out).collect()))
    assert a == b
    assert os.path.isdir(os.path.join(out, "daily", "otd_daily_ops"))


def test_views_answer_date_ranges_and_push_the_filter_down(spark, sf0001, tmp_path, capsys):
    storage.publish_metric_views(spark, sf0001, out_dir=str(tmp_path))
    q = spark.sql("SELECT * FROM otd_daily_ops WHERE report_date BETWEEN DATE'2026-05-01' AND DATE'2026-05-31'")
    capsys.readouterr()
    q.explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(report_date), GreaterThanOrEqual(report_date" in plan
    from labtally.plans import daily
    want = daily.otd_daily_ops(spark, sf0001).where("report_date BETWEEN DATE'2026-05-01' AND DATE'2026-05-31'")
    assert q.exceptAll(want).count() == 0 and want.exceptAll(q).count() == 0


def test_views_and_reports_outlive_a_refresh(spark, sf0001, tmp_path):
    out = str(tmp_path)
    published = storage.publish_metric_views(spark, sf0001, out_dir=out)
    report = storage.refresh_daily_tables(spark, sf0001, out_dir=out)
    storage.refresh_daily_tables(spark, sf0001, out_dir=out)
    assert report.count() > 12
    rows = {r["view_name"]: r["row_count"] for r in published.collect()}
    assert rows == {name: spark.table(name).count() for name in storage.DAILY_TABLES}


def test_two_runs_of_a_scorecard_can_both_be_read(spark, sf0001, tmp_path):
    from labtally.plans import scorecards
    first = scorecards.ops_scorecard(spark, sf0001, out_dir=str(tmp_path))
    second = scorecards.ops_scorecard(spark, sf0001, out_dir=str(tmp_path))
    assert first.collect() == second.collect()


def test_scorecard_served_from_its_own_store(spark, odd, tmp_path):
    from labtally.plans import scorecards
    span = dt.date(2025, 6, 10), dt.date(2026, 6, 9)
    served = scorecards.served_ops_scorecard(spark, odd, *span, out_dir=str(tmp_path))
    assert served.collect() == scorecards.ops_scorecard(spark, odd, *span, out_dir=str(tmp_path)).collect()


def test_stored_months_are_in_date_order(spark, sf0001, tmp_path):
    storage.refresh_all(spark, sf0001, dt.date(2026, 5, 1), dt.date(2026, 5, 9), str(tmp_path), names=["otd_daily_ops"])
    month = spark.read.parquet(str(tmp_path / "daily" / "otd_daily_ops" / "report_month=2026-05-01"))
    dates = [r["report_date"] for r in month.collect()]
    assert dates and dates == sorted(dates) and dates[-1] > dt.date(2026, 5, 9)


def test_served_scorecard_equals_the_scorecard_from_facts(spark, odd, tmp_path):
    from labtally.plans import scorecards
    from labtally.sources import LabTables
    out = str(tmp_path)
    storage.refresh_daily_tables(spark, odd, out_dir=out)
    tabs = LabTables(spark, odd).tabs
    for profile in ("ops", "board"):
        served = scorecards.served_scorecard(spark, tabs, dt.date(2026, 5, 1), dt.date(2026, 5, 31), profile, out)
        direct = scorecards.scorecard_frame(LabTables(spark, odd), dt.date(2026, 5, 1), dt.date(2026, 5, 31),
                                            profile).select(*scorecards.SCORECARD_COLUMNS)
        assert served.exceptAll(direct).count() == 0 and direct.exceptAll(served).count() == 0


def test_dashboard_job_from_stored_tables_equals_from_facts(spark, odd, tmp_path):
    from labtally.plans import scorecards
    store = str(tmp_path / "store")
    storage.refresh_daily_tables(spark, odd, out_dir=store)
    from_facts = scorecards.scorecard_as_of(spark, odd, out_dir=str(tmp_path / "a"))
    served = scorecards.scorecard_as_of(spark, odd, out_dir=str(tmp_path / "b"), daily_store=store)
    assert served.count() == 280
    assert served.exceptAll(from_facts).count() == 0 and from_facts.exceptAll(served).count() == 0


@pytest.mark.parametrize("tamper", ["lost", "doubled", "changed", "shifted"])
def test_a_copy_with_other_rows_is_noticed(spark, tamper):
    from labtally.sources import store
    rows = [("a", None, 1), (None, "a", 2), ("b", "c", 3)]
    other = {"lost": rows[:2], "doubled": rows + rows[:1], "changed": [*rows[:2], ("b", "d", 3)], "shifted": [(None, "a", 1), *rows[1:]]}[tamper]
    sums = [spark.createDataFrame(x, "x string, y string, n int").repartition(2).agg(*store.row_checksum(["x", "y", "n"])).first().asDict()
            for x in (rows, rows[::-1], other)]
    store.confirm_copy("t", sums[0], sums[1])
    with pytest.raises(store.CopyMismatch):
        store.confirm_copy("t", sums[0], sums[2])


def test_tables_stored_by_case_join_without_a_shuffle(spark, odd):
    from labtally.plans import case_store, daily
    from tests.test_plans import plan_text
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = case_store.mode_tables(case_store.store_by_case(spark, odd, "lab_by_case", buckets=4))
        for name, table in tables.items():
            # The only shuffle is the one of the final sums, above the join.
            before_join = plan_text(table).split("== Physical Plan ==")[1].split("Join")[1].split("\n\n")[0]
            assert "SortMerge" in plan_text(table) and "Exchange" not in before_join
            want = getattr(daily, name)(spark, odd)
            assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP DATABASE IF EXISTS lab_by_case CASCADE")
