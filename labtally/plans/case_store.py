"""Facts and case master stored together by case number.

Tables split by mode join the facts with the case master, both of which grow
with the lab.  Stored in matching buckets by case number, they meet without a
shuffle: shuffle once at the daily load, then join as often as needed.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from labtally.operators import modes
from labtally.sources import read_table

BY_CASE = ("shipped_cases", "invoice_lines", "cases")


def store_by_case(spark: SparkSession, root: str, database: str, buckets: int = 200) -> SimpleNamespace:
    """Store the facts and the case master as tables of ``database``, in ``buckets`` parts by case number.

    Choose ``buckets`` so that one holds some 100 to 200 MB of the largest table.
    Rows with a blank or NULL case number share a bucket."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in BY_CASE:
        # Rows go to their bucket's task first, which then writes one file.
        (read_table(spark, root, name).repartition(buckets, "case_number")
         .write.mode("overwrite").bucketBy(buckets, "case_number").sortBy("case_number").saveAsTable(f"{database}.{name}"))
    return tables_by_case(spark, database)


def tables_by_case(spark: SparkSession, database: str) -> SimpleNamespace:
    """The stored tables, by name."""
    return SimpleNamespace(**{name: spark.table(f"{database}.{name}") for name in BY_CASE})


def mode_tables(stored: SimpleNamespace) -> dict[str, DataFrame]:
    """The three daily tables split by mode, from tables stored by case."""
    return {"health_by_mode": modes.health_by_mode(stored.shipped_cases, stored.cases),
            "revenue_by_mode": modes.revenue_by_mode(stored.invoice_lines, stored.cases),
            "bookings_by_mode": modes.bookings_by_mode(stored.invoice_lines, stored.cases)}
