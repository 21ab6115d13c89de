"""Data-quality checks on the raw tables.

Each check returns rows that a person can act on: repeated rows, keys that
match nothing, accounts near the University rule, cases whose grain breaks an
assumption, and months that kept receiving late rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import month_start, non_blank, ratio, trimmed
from labtally.sources.schemas import ARRIVAL_COLUMNS


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (all columns but the arrival time, NULL
    equal to NULL), repeated rows, and first-column values seen more than once."""
    frames = []
    for name, df in tables.items():
        compared = [c for c in df.columns if c != ARRIVAL_COLUMNS.get(name)]
        first = df.columns[0]
        # One aggregate gives both counts: groups are the distinct rows.
        copies = (df.groupBy(*compared).count()
                  .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_row_count"))
                  .withColumn("table_name", F.lit(name)))
        keys = (df.where(F.col(first).isNotNull()).groupBy(first).count()
                .agg(F.count_if(F.col("count") > 1).alias("repeated_key_count"))
                .withColumn("table_name", F.lit(name)))
        frames.append(copies.join(keys, "table_name")
                      .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                              "distinct_row_count",
                              (F.coalesce("row_count", F.lit(0)) - F.col("distinct_row_count"))
                              .cast("bigint").alias("repeated_row_count"),
                              "repeated_key_count"))
    return reduce(DataFrame.unionByName, frames)


def unmatched_products(line_items: DataFrame, products: DataFrame,
                       floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Order-line product numbers (as stored) that match no product after
    trimming, with their lines, price total and whether a lower-cased match exists."""
    ids = products.select(F.col("product_id").alias("_pid")).distinct()
    lower_ids = products.select(F.lower("product_id").alias("_lower_pid")).distinct()
    lines = line_items.where(F.col("received_date") >= F.lit(floor))
    lost = lines.join(ids, trimmed(lines["product_number"]) == ids["_pid"], "left_anti")
    price = F.coalesce(F.col("price_net"), F.lit(0).cast("decimal(18,2)"))
    per_number = lost.groupBy("product_number").agg(
        F.count("*").alias("line_count"), F.sum(price).cast("decimal(28,2)").alias("price_total"))
    flagged = per_number.join(lower_ids, F.lower(trimmed(per_number["product_number"]))
                              == lower_ids["_lower_pid"], "left")
    return flagged.select("product_number", "line_count", "price_total",
                          F.col("_lower_pid").isNotNull().alias("trimmed_lower_match"))


def unmatched_modes(facts: dict[str, DataFrame], cases: DataFrame) -> DataFrame:
    """Per fact table: rows whose case number finds no case master row exactly,
    their distinct cases, how many of those would match after trimming, and
    rows without a case number.  Facts are first reduced to one row per case
    number, so a hot blank number is one row before any join."""
    exact = cases.select(F.col("case_number").alias("_exact")).distinct()
    loose = cases.select(trimmed("case_number").alias("_loose")).distinct()
    frames = []
    for name, df in facts.items():
        per_case = df.groupBy("case_number").agg(F.count("*").alias("_rows"))
        missing = per_case.join(exact, per_case["case_number"] == exact["_exact"], "left_anti")
        flagged = missing.join(loose, trimmed(missing["case_number"]) == loose["_loose"], "left")
        has_case = F.col("case_number").isNotNull()
        frames.append(flagged.agg(
            F.coalesce(F.sum(F.when(has_case, F.col("_rows"))), F.lit(0)).alias("unmatched_rows"),
            F.count("case_number").alias("unmatched_cases"),
            F.count_if(has_case & F.col("_loose").isNotNull()).alias("trim_match_cases"),
            F.coalesce(F.sum(F.when(~has_case, F.col("_rows"))), F.lit(0)).alias("null_case_rows"))
            .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, frames)


def university_candidates(accounts: DataFrame, shipped: DataFrame,
                          segments=settings.EXCLUDED_SEGMENTS,
                          floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Accounts whose segment mentions 'univ', whether the exclusion rule
    catches them, their master rows and their shipment rows since the floor."""
    per_account = accounts.groupBy(trimmed("account_number").alias("account_number")).agg(
        F.bool_or(F.coalesce(F.lower("market_segment").contains("univ"), F.lit(False))).alias("_candidate"),
        F.bool_or(F.coalesce(F.lower(trimmed("market_segment")).isin(list(segments)),
                             F.lit(False))).alias("excluded"),
        F.count("*").alias("account_rows"))
    candidates = per_account.where("_candidate").drop("_candidate")
    rows = (shipped.where(F.col("report_date") >= F.lit(floor))
            .groupBy(trimmed("account_id").alias("_account")).agg(F.count("*").alias("_rows")))
    joined = candidates.join(rows, candidates["account_number"] == rows["_account"], "left")
    return joined.select("account_number", "excluded", "account_rows",
                         F.coalesce(F.col("_rows"), F.lit(0)).alias("shipped_row_count"))


def late_rows_by_month(shipped: DataFrame, floor: dt.date = settings.REPORTING_FLOOR) -> DataFrame:
    """Per report month: rows, rows that arrived (UTC date) after the month's
    last day, and the latest arrival."""
    rows = shipped.where(F.col("report_date") >= F.lit(floor))
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / F.lit(86400)).cast("int"))
    return rows.groupBy(month_start("report_date").alias("report_month")).agg(
        F.count("*").alias("row_count"),
        F.count_if(arrived > F.last_day("report_date")).alias("late_row_count"),
        F.max("loaded_at").alias("last_loaded_at"))


def case_fanout(cases: DataFrame) -> DataFrame:
    """Case numbers with several master rows or several modes."""
    per_case = cases.groupBy("case_number").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("analog_digital").alias("mode_count"),
        F.bool_or(F.col("analog_digital").isNull()).alias("has_null_mode"))
    return per_case.where((F.col("row_count") > 1) | (F.col("mode_count") > 1))


def tat_grain(shipped: DataFrame) -> DataFrame:
    """Cases with more than one turnaround row, over all dates.

    Distinct turnarounds and days are sizes of sets, which the turnaround range
    and the calendar bound; two distinct counts would copy every row."""
    rows = shipped.where(F.col("tat_business_days").isNotNull() & F.col("case_number").isNotNull())
    per_case = rows.groupBy("case_number").agg(
        F.count("*").alias("tat_rows"),
        F.size(F.collect_set("tat_business_days")).cast("bigint").alias("tat_values"),
        F.min("tat_business_days").alias("min_tat"),
        F.max("tat_business_days").alias("max_tat"),
        F.size(F.collect_set("report_date")).cast("bigint").alias("day_count"))
    return per_case.where(F.col("tat_rows") > 1)


def bu_taxonomy(products: DataFrame, shipped: DataFrame, invoices: DataFrame) -> DataFrame:
    """Observed trimmed (L1, L2) pairs with their use in each source and the
    number of parents each L2 is filed under."""
    def used(df: DataFrame, measure: str) -> DataFrame:
        pairs = df.select(trimmed("business_unit_l1").alias("business_unit_l1"),
                          trimmed("business_unit_l2").alias("business_unit_l2"))
        kept = pairs.where(non_blank("business_unit_l1") & non_blank("business_unit_l2"))
        return kept.groupBy("business_unit_l1", "business_unit_l2").agg(F.count("*").alias(measure))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                     [used(products, "product_count"), used(shipped, "shipped_row_count"),
                      used(invoices, "invoice_row_count")])
    pairs = stacked.groupBy("business_unit_l1", "business_unit_l2").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m)
          for m in ("product_count", "shipped_row_count", "invoice_row_count")])
    parents = pairs.groupBy("business_unit_l2").agg(F.count("*").alias("l1_count"))
    return pairs.join(parents, "business_unit_l2").select(
        "business_unit_l1", "business_unit_l2", "product_count", "shipped_row_count",
        "invoice_row_count", "l1_count")


# The median of a squared standard normal value.
CHI_SQUARE_MEDIAN = 0.4549


def share_outliers(remake_daily: DataFrame) -> DataFrame:
    """Control limits for the share of remakes tagged lab fault, per quarter and unit.

    A share varies more in a small unit, so limits lie three standard deviations
    around the lab's share, each unit's by its own size.  Real units differ by
    more than chance alone; the median deviation, which odd units hardly move,
    says by how much all limits widen.  The calendar and the units bound the rows."""
    sums = (remake_daily.groupBy(F.trunc("report_date", "quarter").alias("quarter_start"), trimmed("business_unit_l2").alias("business_unit_l2"))
            .agg(F.sum("remake_case_count").alias("remake_case_count"), F.sum("lab_fault_remake_count").alias("lab_fault_remake_count"))
            .where("remake_case_count > 0").withColumn("fault_share", ratio("lab_fault_remake_count", "remake_case_count")))
    lab = sums.agg(ratio(F.sum("lab_fault_remake_count"), F.sum("remake_case_count")).alias("expected_share"))
    share = F.col("expected_share")
    groups = sums.join(F.broadcast(lab)).withColumn("_variance", share * (1 - share) / F.col("remake_case_count"))
    wider = groups.agg(F.greatest(F.lit(1.0), F.median(F.try_divide((F.col("fault_share") - share) ** 2, F.col("_variance"))) / CHI_SQUARE_MEDIAN)
                       .alias("_spread"))
    reach = 3 * F.sqrt(F.col("_spread") * F.col("_variance"))
    limited = groups.join(F.broadcast(wider)).withColumns({"lower_limit": F.greatest(share - reach, F.lit(0.0)),
                                                            "upper_limit": F.least(share + reach, F.lit(1.0))})
    return limited.select("quarter_start", "business_unit_l2", "remake_case_count", "lab_fault_remake_count", "fault_share", "expected_share",
                          "lower_limit", "upper_limit", (~F.col("fault_share").between(F.col("lower_limit"), F.col("upper_limit"))).alias("is_odd"))
