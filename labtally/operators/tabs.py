"""Scorecard tabs over daily rows.

Named tabs own one L2 each (exact, untrimmed, case-sensitive match).  The
whole-lab tab takes every row whose L2 is neither NULL nor exactly '', and the
'other' tab takes those rows no named tab owns, by exclusion, so a unit never
seen before lands there.  Tabs are a small configuration table, which Spark
broadcasts by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally import settings

L2 = "business_unit_l2"


def in_some_tab(l2_column: str = L2):
    """Rows that belong to the whole-lab tab: L2 neither NULL nor exactly ''."""
    return F.col(l2_column).isNotNull() & (F.col(l2_column) != F.lit(""))


def _named_members(tabs: DataFrame) -> DataFrame:
    return (tabs.where(F.col(L2).isNotNull())
            .select(F.col("tab").alias("_own_tab"), F.col(L2).alias("_member")))


def tab_assign(daily: DataFrame, tabs: DataFrame, l2_column: str = L2) -> DataFrame:
    """Each kept row twice: once under its own tab (named or 'other') and once
    under 'all', with ``tab`` and ``tab_order`` in front of the input columns.

    Callers aggregate to as few rows as possible before this doubles them.
    """
    members = _named_members(tabs)
    rows = daily.where(in_some_tab(l2_column))
    own = F.coalesce(F.col("_own_tab"), F.lit(settings.OTHER_TAB))
    tagged = (rows.join(members, rows[l2_column] == members["_member"], "left")
              .select(F.explode(F.array(own, F.lit(settings.ALL_TAB))).alias("tab"), *daily.columns))
    order = tabs.select(F.col("tab").alias("_tab"), "tab_order")
    return (tagged.join(order, tagged["tab"] == order["_tab"], "left")
            .select("tab", "tab_order", *daily.columns))


def sums_per_tab(daily: DataFrame, tabs: DataFrame, measures, *keys) -> DataFrame:
    """``measures`` summed per tab and per the ``keys`` columns, units first so
    that few rows are doubled for the whole-lab tab."""
    sums = [F.sum(m).alias(m) for m in measures]
    per_l2 = daily.groupBy(*keys, L2).agg(*sums)
    names = [c for c in per_l2.columns if c not in (L2, *measures)]
    return tab_assign(per_l2, tabs).groupBy("tab", *names).agg(*sums)


def tab_named(daily: DataFrame, tabs: DataFrame, tab: str, l2_column: str = L2) -> DataFrame:
    """Rows whose L2 equals the member of the named ``tab`` exactly."""
    members = _named_members(tabs).where(F.col("_own_tab") == F.lit(tab))
    return daily.join(members, daily[l2_column] == members["_member"], "left_semi")


def tab_all(daily: DataFrame, l2_column: str = L2) -> DataFrame:
    """The whole-lab tab: every row with an L2 that is not NULL and not ''."""
    return daily.where(in_some_tab(l2_column))


def tab_other(daily: DataFrame, tabs: DataFrame, l2_column: str = L2) -> DataFrame:
    """Rows of the whole-lab tab whose L2 no named tab owns."""
    members = _named_members(tabs)
    rows = daily.where(in_some_tab(l2_column))
    return rows.join(members, rows[l2_column] == members["_member"], "left_anti")


def tab_composition(revenue_daily: DataFrame, tabs: DataFrame, start, end,
                    measure: str = "revenue") -> DataFrame:
    """Each tab's period total split by member L2, summed by date in range."""
    rows = (revenue_daily.where(F.col("report_date").between(F.lit(start), F.lit(end)))
            .groupBy(L2).agg(F.sum(measure).alias(measure)))
    tagged = tab_assign(rows, tabs)
    return (tagged.groupBy("tab_order", "tab", L2)
            .agg(F.sum(measure).cast("decimal(28,2)").alias(measure)))
