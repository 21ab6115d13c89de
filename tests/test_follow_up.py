"""Late, unbilled and moved work against plain SQL, and the laws their figures keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labtally.plans import daily, follow_up, scorecards
from labtally.sources import read_table

QUERIES = ["turnaround_spread", "ratio_change_drivers", "open_cases_as_of", "order_to_invoice"]


def test_effects_add_up_to_the_change_of_the_lab(spark, odd):
    effects = (follow_up.ratio_change_drivers(spark, odd).groupBy("report_month", "metric")
               .agg(F.sum(F.col("rate_effect") + F.col("mix_effect")).alias("explained")))
    lab = {(r["report_month"], r["metric"]): r["value"]
           for r in scorecards.heatmap_monthly(spark, odd).where("tab = 'all'").collect()}
    rows = effects.withColumn("before", F.add_months("report_month", -1)).collect()
    assert len(rows) == 104
    for r in rows:
        change = lab[r["report_month"], r["metric"]] - lab[r["before"], r["metric"]]
        assert r["explained"] == pytest.approx(change, abs=1e-8)


def test_case_counts_equal_the_turnaround_table(spark, odd):
    spread = follow_up.turnaround_spread(spark, odd).where("tab = 'all'").agg(F.sum("case_count")).first()[0]
    assert spread == daily.tat_daily_ops(spark, odd).agg(F.sum("case_count")).first()[0]


def test_unbilled_lines_are_stored(spark, odd, tmp_path):
    report = follow_up.order_to_invoice(spark, odd, out_dir=str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/unbilled_order_lines")
    billed = read_table(spark, odd, "invoice_lines").select("line_item_id")
    assert stored.count() == report.where("status = 'unbilled'").agg(F.sum("line_count")).first()[0] > 0
    assert stored.join(billed, "line_item_id", "left_semi").isEmpty()
