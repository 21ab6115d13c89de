"""Jobs that store tables: conformed copies of the raw sources, the shipment
quarantine, the month-partitioned daily tables, and the views over them."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import is_true, non_blank, trimmed
from labtally.operators import shipments
from labtally.operators.accounts import account_flags, join_accounts
from labtally.plans.daily import DAILY_SCHEMAS, DAILY_TABLES
from labtally.sources import RAW_TABLES, LabTables, read_table
from labtally.sources.store import run_location, store_copy, store_table, table_location

FLOOR = settings.REPORTING_FLOOR
REFRESH_END = settings.DEFAULT_AS_OF


def load_lab_sources(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Read every raw table with its declared schema (failing on a mismatch),
    store an untouched conformed copy under ``conformed/<name>``, and report
    rows, columns and NULL first-column values of each.  A copy that lost,
    doubled or changed a row fails the job."""
    report = []
    for name in RAW_TABLES:
        source = read_table(spark, root, name, verify=True)
        _, found = store_copy(source, f"conformed/{name}", out_dir, null_key_count=F.count_if(F.col(source.columns[0]).isNull()))
        report.append((name, found["row_count"], len(source.columns), found["null_key_count"]))
    return spark.createDataFrame(report, "table_name string, row_count bigint, column_count int, null_key_count bigint")


# Why a daily table may leave a shipment row out, in report order.
SHIPMENT_REASONS = ("null_date", "before_floor", "blank_case", "blank_l2", "blank_l1",
                    "padded_l2", "not_shipped", "unknown_account", "university")


def shipment_reasons(shipped: DataFrame, accounts: DataFrame,
                     floor: dt.date = FLOOR) -> DataFrame:
    """Every shipment row with ``reasons``: the array of reasons it fails."""
    rows = join_accounts(shipped, account_flags(accounts), "_account_key")
    l2 = F.col("business_unit_l2")
    tests = {
        "null_date": F.col("report_date").isNull(),
        "before_floor": F.coalesce(F.col("report_date") < F.lit(floor), F.lit(False)),
        "blank_case": ~non_blank("case_number"),
        "blank_l2": ~non_blank(l2),
        "blank_l1": ~non_blank("business_unit_l1"),
        "padded_l2": non_blank(l2) & (l2 != trimmed(l2)),
        "not_shipped": ~is_true("is_shipped_case"),
        "unknown_account": F.col("account_id").isNull() | F.col("_account_key").isNull(),
        "university": is_true("_is_excluded"),
    }
    reasons = F.filter(F.array(*[F.when(tests[r], F.lit(r)) for r in SHIPMENT_REASONS]),
                       lambda x: x.isNotNull())
    return rows.select(*shipped.columns, reasons.alias("reasons"))


def validate_shipments(spark: SparkSession, root: str, floor: dt.date = FLOOR,
                       out_dir: str | None = None) -> DataFrame:
    """Quarantine shipment rows that some daily table drops and count them by
    reason.  The failing rows, with their reasons, are stored as table
    ``quarantine/shipped_cases``; the source is left unchanged."""
    t = LabTables(spark, root)
    failing = shipment_reasons(t.shipped_cases, t.accounts, floor).where(F.size("reasons") > 0)
    stored = store_table(failing, "quarantine/shipped_cases", out_dir)
    per_case = (stored.select(F.explode("reasons").alias("reason"), "case_number")
                .groupBy("reason", "case_number").count())
    per_reason = per_case.groupBy("reason").agg(F.sum("count").alias("row_count"),
                                                F.count("case_number").alias("case_count"))
    frame = spark.range(1).select(F.posexplode(F.array(*[F.lit(r) for r in SHIPMENT_REASONS]))
                                  .alias("_order", "reason"))
    return (frame.join(per_reason, "reason", "left")
            .select("reason", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce("case_count", F.lit(0)).cast("bigint").alias("case_count"), "_order")
            .orderBy("_order").drop("_order"))


_MONTH_DIR = re.compile(r"/report_month=(\d{4}-\d{2}-\d{2})/")

# Daily tables are independent; refreshing a few at once keeps the cluster busy
# while the driver plans the next one.
CONCURRENT_REFRESHES = 4


def month_end(day: dt.date) -> dt.date:
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)


def replace_months(rows: DataFrame, path: str, emptied: Iterable[dt.date]) -> None:
    """Replace the stored months that ``rows`` hold, and the ``emptied`` ones by nothing.

    Daily tables are aggregates, small next to the facts: one file per month
    keeps the stored table cheap to list and read.  Rows are in date order, so
    a date filter skips row groups."""
    (rows.repartition("report_month").sortWithinPartitions("report_month", "report_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_month").parquet(path))
    empty = rows.sparkSession.createDataFrame([], rows.drop("report_month").schema)
    for month in sorted(emptied):
        empty.write.mode("overwrite").parquet(f"{path}/report_month={month.isoformat()}")


def stored_months(spark: SparkSession, path: str) -> set[dt.date]:
    """Months that hold data files in a stored table, from its file listing."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return set()
    return {dt.date.fromisoformat(m.group(1)) for f in files if (m := _MONTH_DIR.search(f))}


def refresh_table(daily: DataFrame, name: str, start: dt.date, end: dt.date | None,
                  out_dir: str | None = None) -> DataFrame:
    """Store one daily table partitioned by ``report_month``, replacing whole
    months from ``start``'s month to ``end``'s month (open-ended when ``end``
    is None).  Months outside the range are left untouched; a stored month
    in the range that no longer has rows is emptied.  Returns the stored table.

    The new rows are persisted while they are written, so their month list and
    the write share one computation; month lists are bounded by the calendar.
    """
    spark = daily.sparkSession
    path = table_location(spark, f"daily/{name}", out_dir)
    first = start.replace(day=1)
    rows = daily.where(F.col("report_date") >= F.lit(first))
    if end is not None:
        rows = rows.where(F.col("report_date") <= F.last_day(F.lit(end)))
    rows = rows.withColumn("report_month", F.trunc("report_date", "month")).persist()
    try:
        fresh = {r[0] for r in rows.select("report_month").distinct().collect()}
        in_range = {m for m in stored_months(spark, path)
                    if m >= first and (end is None or m <= end.replace(day=1))}
        replace_months(rows, path, in_range - fresh)
    finally:
        rows.unpersist()
    return spark.read.parquet(path)


def stored_daily_table(spark: SparkSession, name: str, start: dt.date | None = None,
                       end: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """A stored daily table, optionally limited to a date range.  The range
    prunes month partitions and is pushed into the Parquet scan."""
    schema = DAILY_SCHEMAS[name] + ", report_month date"
    stored = spark.read.schema(schema).parquet(table_location(spark, f"daily/{name}", out_dir))
    cond = ["true"]
    if start is not None:
        cond.append(f"report_month >= DATE'{start.replace(day=1)}' AND report_date >= DATE'{start}'")
    if end is not None:
        cond.append(f"report_month <= DATE'{end.replace(day=1)}' AND report_date <= DATE'{end}'")
    return stored.where(" AND ".join(cond)).drop("report_month")


def refresh_all(spark: SparkSession, root: str, start: dt.date, end: dt.date | None,
                out_dir: str | None = None, floor: dt.date = FLOOR,
                names: Iterable[str] = DAILY_TABLES) -> dict[str, DataFrame]:
    """Refresh the named daily tables; independent tables run as concurrent jobs.

    The six shipment tables come from one pass over the shipment facts that
    yields both profiles, persisted and projected three ways each, instead of
    six scans of the largest table.  The months' bounds are set on the facts
    themselves, before anything is persisted, so they reach the scan.
    """
    t = LabTables(spark, root)
    names = tuple(names)
    shipped = t.shipped_cases.where(F.col("report_date") >= F.lit(start.replace(day=1)))
    if end is not None:
        shipped = shipped.where(F.col("report_date") <= F.lit(month_end(end)))
    shared = []
    frames: dict[str, DataFrame] = {}
    combined = shipments.shipment_daily_both(shipped, t.accounts, floor).persist()
    shared.append(combined)
    for profile in ("ops", "board"):
        rows = shipments.profile_rows(combined, profile)
        frames[f"otd_daily_{profile}"] = shipments.otd_columns(rows)
        frames[f"tat_daily_{profile}"] = shipments.tat_columns(rows)
        frames[f"remake_daily_{profile}"] = shipments.remake_columns(rows)

    def one(name: str) -> DataFrame:
        daily = frames[name] if name in frames else DAILY_TABLES[name](spark, root, floor)
        return refresh_table(daily, name, start, end, out_dir)
    try:
        with ThreadPoolExecutor(max_workers=CONCURRENT_REFRESHES) as pool:
            stored = list(pool.map(one, names))
    finally:
        for both in shared:
            both.unpersist()
    return dict(zip(names, stored, strict=True))


def refresh_daily_tables(spark: SparkSession, root: str, start: dt.date = FLOOR,
                         end: dt.date | None = REFRESH_END, out_dir: str | None = None) -> DataFrame:
    """Build and store all twelve daily tables for a date range, replacing only
    the touched months; report rows per table and month of the range.

    The report has a row per table and month and is returned as values, so it
    outlives the stored files when a later refresh replaces them."""
    counts = []
    last = F.lit(end.replace(day=1)) if end is not None else None
    for name, stored in refresh_all(spark, root, start, end, out_dir).items():
        months = stored.where(F.col("report_month") >= F.lit(start.replace(day=1)))
        if last is not None:
            months = months.where(F.col("report_month") <= last)
        counts.append(months.groupBy("report_month").agg(F.count("*").alias("row_count"))
                      .select(F.lit(name).alias("daily_table"), "report_month", "row_count"))
    report = reduce(DataFrame.unionByName, counts).orderBy("daily_table", "report_month")
    return spark.createDataFrame(report.collect(), report.schema)


def publish_metric_views(spark: SparkSession, root: str, floor: dt.date = FLOOR,
                         out_dir: str | None = None) -> DataFrame:
    """Store every daily table over its whole history and publish each under
    its own name as a temporary view for SQL.  A date filter on a view is
    pushed into the Parquet scan of the stored table.  The views read a copy of
    their own, which no refresh replaces.  Returns
    rows, earliest and latest report date per view."""
    summaries = []
    for name, stored in refresh_all(spark, root, floor, None, run_location(spark, "published", out_dir), floor).items():
        stored.drop("report_month").createOrReplaceTempView(name)
        summaries.append(spark.sql(
            f"SELECT '{name}' AS view_name, count(*) AS row_count, "
            f"min(report_date) AS min_date, max(report_date) AS max_date FROM {name}"))
    return reduce(DataFrame.unionByName, summaries)
