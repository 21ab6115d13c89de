"""Account rules: which shipment rows belong to excluded (University) accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import trimmed


def excluded_account_keys(accounts: DataFrame,
                          segments=settings.EXCLUDED_SEGMENTS) -> DataFrame:
    """Trimmed account numbers of every account row whose segment, trimmed and
    lower-cased, is one of ``segments``.  A number listed twice with different
    segments is excluded if any of its rows matches.

    The key set is small next to the facts.  Spark broadcasts it when its
    estimated size is under the broadcast threshold (or, with adaptive
    execution, when its measured size is); otherwise the anti join shuffles
    and adaptive execution splits the partition of a hot account.
    """
    keys = (accounts
            .where(F.lower(trimmed("market_segment")).isin(list(segments)))
            .select(trimmed("account_number").alias("_excluded_account")))
    return keys


def drop_excluded_accounts(rows: DataFrame, accounts: DataFrame,
                           segments=settings.EXCLUDED_SEGMENTS) -> DataFrame:
    """Remove rows whose trimmed ``account_id`` is an excluded account.

    This is an anti join, not NOT IN: rows with a NULL or unknown account stay.
    """
    keys = excluded_account_keys(accounts, segments)
    return rows.join(keys, trimmed(rows["account_id"]) == keys["_excluded_account"], "left_anti")


# Parts into which each account's shipment rows are dealt when they are joined.
ACCOUNT_PARTS = 16


def join_accounts(rows: DataFrame, accounts: DataFrame, key: str) -> DataFrame:
    """Left join of shipment rows with one row per trimmed account number in ``key``.

    One account may hold a large share of all shipments.  Its rows are dealt to
    :data:`ACCOUNT_PARTS` parts by case and date, and each account row is
    repeated once per part, so no single task gets the whole account.
    """
    parts = accounts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(ACCOUNT_PARTS - 1))))
    part = F.pmod(F.xxhash64(rows["case_number"], rows["report_date"]), F.lit(ACCOUNT_PARTS)).cast("int")
    return rows.join(parts, (trimmed(rows["account_id"]) == parts[key]) & (part == parts["_part"]), "left").drop("_part")


def account_flags(accounts: DataFrame, segments=settings.EXCLUDED_SEGMENTS) -> DataFrame:
    """One row per trimmed account number with ``is_excluded`` (any of its rows
    has an excluded segment).  Used to tell unknown accounts from excluded ones."""
    return (accounts
            .groupBy(trimmed("account_number").alias("_account_key"))
            .agg(F.bool_or(F.coalesce(F.lower(trimmed("market_segment")).isin(list(segments)),
                                      F.lit(False))).alias("_is_excluded")))
