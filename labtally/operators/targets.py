"""Cut points and good/bad judgement of ratio metrics.

A tab's own target for a range wins; otherwise the standard cut point of the
metric applies.  OTD and quality are better when higher, turnaround and
remake rate when lower; a value on the cut point is good.  Values are compared
unrounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally import settings


def _lookup(mapping: dict, key: Column) -> Column:
    pairs = [item for k, v in mapping.items() for item in (F.lit(k), F.lit(v))]
    return F.create_map(*pairs)[key]


def target_resolve(tabs: DataFrame, targets: DataFrame,
                   ranges=settings.RANGE_NAMES, metrics=settings.JUDGED_METRICS,
                   standards: dict | None = None) -> DataFrame:
    """One row per tab, range and metric: ``cut_point``, ``cut_source``
    ('target' or 'standard') and ``direction`` ('higher' or 'lower')."""
    standards = standards or settings.STANDARD_CUT_POINTS
    frame = (tabs.select("tab")
             .withColumn("range_name", F.explode(F.array(*[F.lit(r) for r in ranges])))
             .withColumn("metric", F.explode(F.array(*[F.lit(m) for m in metrics]))))
    # Rows equal in (tab, range_name, metric) are copies; keep one.
    own = targets.groupBy("tab", "range_name", "metric").agg(F.max("target").alias("_target"))
    joined = frame.join(own, ["tab", "range_name", "metric"], "left")
    return joined.select(
        "tab", "range_name", "metric",
        F.coalesce(F.col("_target"), _lookup(standards, F.col("metric"))).alias("cut_point"),
        F.when(F.col("_target").isNotNull(), F.lit("target"))
         .otherwise(F.lit("standard")).alias("cut_source"),
        _lookup(settings.METRIC_DIRECTION, F.col("metric")).alias("direction"))


def status(value: Column, cut_point: Column, direction: Column) -> Column:
    """'good', 'bad', or NULL when the value or the cut point is missing."""
    higher = F.when(value >= cut_point, F.lit("good")).otherwise(F.lit("bad"))
    lower = F.when(value <= cut_point, F.lit("good")).otherwise(F.lit("bad"))
    judged = F.when(direction == F.lit("higher"), higher).otherwise(lower)
    return F.when(value.isNull() | cut_point.isNull(), F.lit(None).cast("string")).otherwise(judged)


# Column of the scorecard that holds each judged metric.
METRIC_VALUE_COLUMN = {"otd": "otd", "quality": "quality", "tat": "tat", "remake": "remake_rate"}


def judged_long(scorecard: DataFrame, ids: list[str], metrics=settings.JUDGED_METRICS) -> DataFrame:
    """Unpivot the ratio columns to one row per id and metric, in metric order."""
    pairs = [F.struct(F.lit(i).alias("_metric_order"), F.lit(m).alias("metric"),
                      F.col(METRIC_VALUE_COLUMN[m]).cast("double").alias("value"))
             for i, m in enumerate(metrics)]
    return scorecard.select(*ids, F.inline(F.array(*pairs)))


def judge(values: DataFrame, resolved: DataFrame, keys: list[str]) -> DataFrame:
    """Attach the cut point in force and the status to long metric values."""
    cuts = resolved.select(*keys, "cut_point", "cut_source", "direction")
    joined = values.join(cuts, keys, "left")
    return joined.withColumn("status", status(F.col("value"), F.col("cut_point"), F.col("direction")))
