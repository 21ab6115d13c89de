"""Side-by-side comparison of two aggregated sources.

Both sides are already summed to unique keys.  Each source's measures are
unpivoted from one frame, so it is computed once, and the two long tables are
joined with a full outer join on the measure and null-safe keys: a NULL unit on
both sides still pairs up and a key on one side only keeps its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(38,2)"


def _long(sources: list[tuple[DataFrame, tuple[str, ...]]], keys: list[str], value_name: str) -> DataFrame:
    def unpivot(source: DataFrame, measures: tuple[str, ...]) -> DataFrame:
        values = [F.struct(F.lit(m).alias("measure"), F.col(m).cast(VALUE_TYPE).alias(value_name)) for m in measures]
        return source.select(*keys, F.inline(F.array(*values)))
    return reduce(DataFrame.unionByName, [unpivot(*s) for s in sources])


def reconcile(pairs: list[tuple[DataFrame, DataFrame, tuple[str, ...]]], keys: list[str]) -> DataFrame:
    """Compare measures of two sources key by key.

    ``pairs`` holds ``(left, right, measures)`` where both frames carry
    ``keys`` and the measures.  Returns one row per measure
    and key on either side: ``left_value``, ``right_value``, ``diff`` (NULL if
    either is NULL) and ``matches`` (equal, or both NULL).
    """
    left = _long([(left, m) for left, _, m in pairs], keys, "left_value").alias("l")
    right = _long([(right, m) for _, right, m in pairs], keys, "right_value").alias("r")
    cond = F.col("l.measure") == F.col("r.measure")
    for k in keys:
        cond = cond & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    joined = left.join(right, cond, "full")
    return joined.select(
        F.coalesce(F.col("l.measure"), F.col("r.measure")).alias("measure"),
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys],
        F.col("left_value"), F.col("right_value"),
        (F.col("left_value") - F.col("right_value")).cast(VALUE_TYPE).alias("diff"),
        F.col("left_value").eqNullSafe(F.col("right_value")).alias("matches"))


def compare_totals(left: DataFrame, right: DataFrame, key: str, left_name: str,
                   right_name: str, pct_base: str) -> DataFrame:
    """Two per-key totals side by side: ``diff`` = left - right with a missing
    side as 0, and ``diff_pct`` = diff over the ``pct_base`` side (NULL when
    that side is NULL or 0).  Keys match null-safely."""
    l = left.alias("a")
    r = right.alias("b")
    joined = l.join(r, F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")), "full")
    zero = F.lit(0).cast("decimal(28,2)")
    diff = (F.coalesce(F.col(f"a.{left_name}"), zero) - F.coalesce(F.col(f"b.{right_name}"), zero))
    base = F.col(f"a.{left_name}") if pct_base == left_name else F.col(f"b.{right_name}")
    return joined.select(
        F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key),
        F.col(f"a.{left_name}").alias(left_name), F.col(f"b.{right_name}").alias(right_name),
        diff.cast(VALUE_TYPE).alias("diff"),
        F.try_divide(diff.cast("double"), base.cast("double")).alias("diff_pct"))
