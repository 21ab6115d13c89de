"""Keeps the stored daily tables current by rebuilding only the months that new rows affect.

Every refresh leaves a manifest: up to when rows were known, and how many rows
each source then had per month.  The next one compares.  A month is rebuilt if
rows arrived for it since, if rows that should have been known turned up or
vanished, or if a new account or case changes how its older rows count.  Each
rebuilt month is compared with what is stored, and only real differences are
written, so the files of all other months stay as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from types import SimpleNamespace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally import settings
from labtally.functions import trimmed
from labtally.operators import bookings, invoices, modes, shipments
from labtally.operators.accounts import excluded_account_keys
from labtally.plans.daily import DAILY_SCHEMAS
from labtally.plans.storage import CONCURRENT_REFRESHES, month_end, replace_months, stored_months
from labtally.sources import LabTables
from labtally.sources.schemas import ARRIVAL_COLUMNS
from labtally.sources.store import run_location, table_location

FLOOR = settings.REPORTING_FLOOR
MANIFEST = "refresh_manifest"
MANIFEST_SCHEMA = "source string, date_column string, report_month date, row_count bigint, known_until bigint"
REPORT_SCHEMA = "daily_table string, report_month date, added_count bigint, removed_count bigint, row_count bigint"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)

# Rows per month, by source and date column.
Counts = dict[tuple[str, str], dict[dt.date | None, int]]


@dataclass(frozen=True)
class Stored:
    """A stored daily table: the facts it counts, the date that places them, and the dimension they are joined with."""

    facts: str
    date: str
    dimension: str | None
    build: Callable[[SimpleNamespace, dt.date], DataFrame]
    from_both_profiles: bool = False


def _ratios(profile: str, columns: Callable[[DataFrame], DataFrame]) -> Stored:
    return Stored("shipped_cases", "report_date", "accounts" if profile == "ops" else None,
                  lambda known, floor: columns(shipments.profile_rows(known.both_profiles, profile)), from_both_profiles=True)


STORED = {
    "otd_daily_ops": _ratios("ops", shipments.otd_columns),
    "tat_daily_ops": _ratios("ops", shipments.tat_columns),
    "remake_daily_ops": _ratios("ops", shipments.remake_columns),
    "otd_daily_board": _ratios("board", shipments.otd_columns),
    "tat_daily_board": _ratios("board", shipments.tat_columns),
    "remake_daily_board": _ratios("board", shipments.remake_columns),
    "revenue_daily_ops": Stored("invoice_lines", "report_date", None, lambda x, floor: invoices.revenue_daily_ops(x.invoice_lines, floor)),
    "revenue_daily_l2_board": Stored("invoice_lines", "report_date", None,
                                     lambda x, floor: invoices.revenue_daily_l2_board(x.invoice_lines, floor)),
    "bookings_daily_l2": Stored("line_items", "received_date", "products",
                                lambda x, floor: bookings.bookings_daily_l2(x.line_items, x.products, floor)),
    "health_by_mode": Stored("shipped_cases", "report_date", "cases", lambda x, floor: modes.health_by_mode(x.shipped_cases, x.cases, floor)),
    "revenue_by_mode": Stored("invoice_lines", "report_date", "cases", lambda x, floor: modes.revenue_by_mode(x.invoice_lines, x.cases, floor)),
    "bookings_by_mode": Stored("invoice_lines", "received_date", "cases",
                               lambda x, floor: modes.bookings_by_mode(x.invoice_lines, x.cases, floor)),
}


def _arrived(source: str, until: int | None) -> Column:
    """Rows known before ``until``, in microseconds; a row without an arrival time has always been known."""
    return F.lit(True) if until is None else F.coalesce(F.col(ARRIVAL_COLUMNS[source]) < F.timestamp_micros(F.lit(until)), F.lit(True))


def _within(date: str, months: set[dt.date]) -> Column:
    """Dates in ``months``, as ranges that reach the Parquet scan."""
    spans: list[list[dt.date]] = []
    for month in sorted(months):
        if spans and spans[-1][1] + dt.timedelta(days=1) == month:
            spans[-1][1] = month_end(month)
        else:
            spans.append([month, month_end(month)])
    return reduce(lambda a, b: a | b, [F.col(date).between(F.lit(a), F.lit(b)) for a, b in spans], F.lit(False))


def _counts(t: LabTables, cuts: list[int | None], floor: dt.date) -> list[Counts]:
    """Rows known before each of the ``cuts``.  Accounts and cases have one figure each, products a checksum.

    Reads a date and the arrival time of each source, once.  The result is bounded by the calendar.
    """
    def known(name: str) -> list[Column]:
        return [F.count_if(_arrived(name, cut)).alias(f"n{i}") for i, cut in enumerate(cuts)]

    numbers, nothing = [f"n{i}" for i in range(len(cuts))], F.lit(None).cast("date").alias("month")
    parts = [getattr(t, name).where(F.col(date) >= F.lit(floor.replace(day=1))).groupBy(F.trunc(date, "month").alias("month")).agg(*known(name))
             .select(F.lit(name), F.lit(date), "month", *numbers) for name, date in sorted({(x.facts, x.date) for x in STORED.values()})]
    parts += [getattr(t, name).agg(*known(name)).select(F.lit(name), F.lit(""), nothing, *numbers) for name in ("accounts", "cases")]
    checksum = F.coalesce(F.sum(F.shiftright(F.xxhash64("product_id", "business_unit_l1", "business_unit_l2"), 24)), F.lit(0))
    parts.append(t.products.agg(*[checksum.alias(n) for n in numbers]).select(F.lit("products"), F.lit(""), nothing, *numbers))
    found: list[Counts] = [{} for _ in cuts]
    for name, date, month, *counts in reduce(DataFrame.union, parts).collect():
        for held, n in zip(found, counts, strict=True):
            if n:
                held.setdefault((name, date), {})[month] = n
    return found


def _read_manifest(spark: SparkSession, path: str) -> tuple[Counts, int | None]:
    """The counts of the last refresh and its ``until``; nothing if there was none."""
    found: Counts = {}
    until = None
    try:
        for name, date, month, n, until in spark.read.schema(MANIFEST_SCHEMA).parquet(path).collect():
            found.setdefault((name, date), {})[month] = n
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return found, until


def _touched(table: Stored, t: LabTables, known: SimpleNamespace, since: int, before: Counts, again: Counts, now: Counts) -> set[dt.date]:
    """Months of a daily table that may differ from what the last refresh stored.

    ``before`` are the counts of that refresh, ``again`` the same counts taken today, ``now`` those of all that is known."""
    source = (table.facts, table.date)
    counts = [x.get(source, {}) for x in (before, again, now)]
    every = set().union(*counts)
    months = {month for month in every if len({x.get(month, 0) for x in counts}) > 1}
    name = table.dimension
    if name is None:
        return months
    was, still, total = (x.get((name, ""), {}).get(None, 0) for x in (before, again, now))
    if was != still:  # rows came or went out of order, or a product changed
        return every
    if still == total:
        return months
    # New rows of the dimension matter where they say something new about older facts.
    old = getattr(t, name).where(_arrived(name, since))
    fresh = getattr(known, name).where(~_arrived(name, since))
    if name == "accounts":
        changed = excluded_account_keys(fresh).distinct().join(excluded_account_keys(old), "_excluded_account", "left_anti")
        key, match = "_excluded_account", trimmed("account_id")
    else:
        pairs = fresh.select("case_number", "analog_digital").distinct()
        held = old.select(F.col("case_number").alias("_case"), F.col("analog_digital").alias("_mode"))
        said = pairs["case_number"].eqNullSafe(held["_case"]) & pairs["analog_digital"].eqNullSafe(held["_mode"])
        changed = pairs.join(held, said, "left_anti").select(F.col("case_number").alias("_changed_case")).distinct()
        key, match = "_changed_case", F.col("case_number")
    facts = getattr(known, table.facts).select(F.trunc(table.date, "month").alias("month"), match.alias(key))
    found = facts.join(changed, key, "left_semi").select("month").distinct().collect()
    return months | ({row["month"] for row in found} & every)


def _difference(new: DataFrame, old: DataFrame) -> DataFrame:
    """Per month: rows only in ``new``, rows only in ``old``, and rows of ``new``; NULLs are equal."""
    both = new.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
    rows = both.groupBy(*new.columns).agg(F.sum("_n").alias("_more"), F.count_if(F.col("_n") > 0).alias("_new"))
    return rows.groupBy("report_month").agg(F.sum(F.greatest("_more", F.lit(0))).alias("added_count"),
                                            F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("removed_count"),
                                            F.sum("_new").alias("row_count"))


def refresh_changed(spark: SparkSession, root: str, out_dir: str | None = None, until: dt.datetime | None = None,
                    floor: dt.date = FLOOR) -> DataFrame:
    """Bring the stored daily tables up to date with all rows that arrived before ``until`` (None: all there are).

    The first refresh builds everything.  Returns the months whose stored rows
    changed, per table, with how many rows are new, gone and there now.  The
    manifest is written last, so the next refresh makes good one that died half
    way.  A row changed in place, arrival time and month alike, goes unnoticed.
    """
    t = LabTables(spark, root)
    path = table_location(spark, MANIFEST, out_dir)
    before, since = _read_manifest(spark, path)
    if until is None:
        latest = [getattr(t, name).agg(F.max(F.unix_micros(column)).alias("at")) for name, column in ARRIVAL_COLUMNS.items()]
        cut = (reduce(DataFrame.union, latest).agg(F.max("at")).first()[0] or 0) + 1
    else:
        cut = (until - EPOCH) // dt.timedelta(microseconds=1)
    if since is not None and cut < since:
        raise ValueError("the stored tables already hold rows that arrived later")
    known = SimpleNamespace(products=t.products, **{name: getattr(t, name).where(_arrived(name, cut)) for name in ARRIVAL_COLUMNS})
    again, now = _counts(t, [since, cut], floor)
    months = {name: set(now.get((table.facts, table.date), {})) if since is None else _touched(table, t, known, since, before, again, now)
              for name, table in STORED.items()}

    shared = set().union(*(months[name] for name, table in STORED.items() if table.from_both_profiles))
    known.both_profiles = shipments.shipment_daily_both(known.shipped_cases.where(_within("report_date", shared)), known.accounts, floor).persist()

    def rebuild(name: str) -> list[tuple]:
        table, wanted = STORED[name], months[name]
        facts = getattr(known, table.facts).where(_within(table.date, wanted))
        rows = table.build(SimpleNamespace(**(vars(known) | {table.facts: facts})), floor)
        return [(name, *row) for row in _replace_changed(rows.where(_within("report_date", wanted)), name, wanted, out_dir)]

    try:
        with ThreadPoolExecutor(max_workers=CONCURRENT_REFRESHES) as pool:
            changes = [row for rows in pool.map(rebuild, [name for name in STORED if months[name]]) for row in rows]
    finally:
        known.both_profiles.unpersist()
    if (before, since) != (now, cut):
        manifest = [(*source, month, n, cut) for source, counts in now.items() for month, n in counts.items()]
        spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.createDataFrame(changes, REPORT_SCHEMA).orderBy("daily_table", "report_month")


def _replace_changed(rows: DataFrame, name: str, months: set[dt.date], out_dir: str | None) -> list[tuple]:
    """Write those of a table's rebuilt ``months`` that differ from the stored ones; (month, added, removed, rows) of each."""
    spark = rows.sparkSession
    path = table_location(spark, f"daily/{name}", out_dir)
    rows = rows.withColumn("report_month", F.trunc("report_date", "month")).persist()
    try:
        held = stored_months(spark, path) & months
        schema = f"{DAILY_SCHEMAS[name]}, report_month date"
        old = spark.read.schema(schema).parquet(path).where(F.col("report_month").isin(sorted(held))) if held else spark.createDataFrame([], schema)
        found = [tuple(row) for row in _difference(rows, old).where("added_count + removed_count > 0").collect()]
        changed = [row[0] for row in found]
        if changed:
            replace_months(rows.where(F.col("report_month").isin(changed)), path, {month for month, *_, left in found if not left})
    finally:
        rows.unpersist()
    return found


def refresh_changed_months(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.UTC),
                           out_dir: str | None = None) -> DataFrame:
    """What has changed in the daily tables ``since`` a moment: late rows, new accounts and new cases included.

    Stores the tables as they stood then, in a folder of this run, brings them up
    to date and returns the report of :func:`refresh_changed`."""
    store = run_location(spark, "refreshed", out_dir)
    refresh_changed(spark, root, store, since)
    return refresh_changed(spark, root, store)
