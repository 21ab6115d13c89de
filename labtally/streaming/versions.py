"""Small tables that people read while they are being updated.

A new state is written to a folder that no reader uses, and then made known by
one tiny file.  Readers take the latest version made known, so they get one
whole version or another, never a mixture.  Folders are used in turn: the
latest few versions stay readable and storage does not grow.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A table under ``path`` whose latest ``keep`` versions can be read."""

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        self.spark, self.path, self.folders = spark, path.rstrip("/"), keep + 1

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/slot={version % self.folders}"

    def latest(self) -> int:
        """Number of the latest whole version, -1 before the first."""
        try:
            # A file may be replaced between being listed and being read; the others still tell.
            known = (self.spark.read.schema("version bigint").option("ignoreMissingFiles", "true")
                     .parquet(f"{self.path}/published").agg(F.max("version")).first()[0])
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1
        return -1 if known is None else known

    def read(self, version: int | None = None) -> DataFrame:
        """The latest version, or an earlier one that is still kept.

        It stays readable until ``keep`` more versions have been published."""
        latest = self.latest()
        version = latest if version is None else version
        if version < 0 or not latest - self.folders + 1 < version <= latest:
            raise LookupError(f"{self.path} holds no version {version}")
        return self.spark.read.parquet(self._folder("data", version))

    def publish(self, rows: DataFrame, version: int) -> bool:
        """Make ``rows`` the latest version; False, and no change, if that version or a later one is there already."""
        if version <= self.latest():
            return False
        rows.coalesce(1).write.mode("overwrite").parquet(self._folder("data", version))
        (self.spark.range(1).select(F.lit(version).cast("bigint").alias("version")).coalesce(1)
         .write.mode("overwrite").parquet(self._folder("published", version)))
        return True
