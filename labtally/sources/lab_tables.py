"""Read the raw lab tables with their declared schemas.

Tables live under one root folder as ``<root>/<name>.parquet`` (a file or a
folder of Parquet files).  Reads are lazy: a job only scans the columns and
row groups its plan needs, because Catalyst pushes projections and filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from labtally.sources.schemas import LAB_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def verify_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the stored columns or types differ from the declared schema.

    Only the Parquet footers are read.  Nullability is not compared: every
    declared column is nullable.
    """
    stored = spark.read.parquet(path).schema
    declared = LAB_SCHEMAS[name]
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored {got} but declared {want}")


def read_table(spark: SparkSession, root: str, name: str, verify: bool = False) -> DataFrame:
    """Read one raw table with its declared schema; values stay untouched."""
    path = table_path(root, name)
    if verify:
        verify_schema(spark, path, name)
    return spark.read.schema(LAB_SCHEMAS[name]).parquet(path)


class LabTables:
    """Lazy access to the raw tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str, verify: bool = False):
        self.spark = spark
        self.root = root
        self.verify = verify
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in LAB_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, self.verify)
        return self._frames[name]
