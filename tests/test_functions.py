"""Column helpers: trimming only spaces, blank tests, NULL-safe ratios, display rounding."""

from __future__ import annotations

from pyspark.sql import functions as F

from labtally.functions import display_percent, is_true, non_blank, one_minus, ratio, trimmed


def test_helpers(spark):
    # Made-up values covering padding, a no-break space, blanks and NULL.
    rows = [(" a ", None, 1, 0), (" b", True, 0, 0), ("", False, None, 4), (None, None, 3, 4)]
    df = spark.createDataFrame(rows, "s string, f boolean, n bigint, d bigint")
    out = df.select(trimmed("s").alias("t"), non_blank("s").alias("nb"), is_true("f").alias("f"),
                    ratio("n", "d").alias("r"), one_minus(ratio("n", "d")).alias("q")).collect()
    assert [r["t"] for r in out] == ["a", " b", "", None]
    assert [r["nb"] for r in out] == [True, True, False, False]
    assert [r["f"] for r in out] == [False, True, False, False]
    assert [r["r"] for r in out] == [None, None, None, 0.75]
    assert out[3]["q"] == 0.25


def test_display_rounds_once_from_the_raw_ratio(spark):
    df = spark.createDataFrame([(13733, 14791), (53, 766)], "n bigint, d bigint")
    shown = [r[0] for r in df.select(display_percent(ratio("n", "d"))).collect()]
    assert shown == [92.8, 6.9]
    assert df.select(display_percent(F.lit(0.92850))).first()[0] == 92.9   # half up
