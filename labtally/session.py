"""Session and storage-location helpers.

Jobs never hard-code where they write.  The output root is, in order: the
``out_dir`` argument, the session setting ``spark.labtally.outputDir``, then
Spark's own ``spark.sql.warehouse.dir``.  On a cluster both settings name a
shared file system, so stored tables survive the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.labtally.outputDir"


def build_session(app_name: str = "labtally", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones (one account may hold a large
    share of all shipment rows).  Timestamps are read in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder under which jobs store their tables."""
    if out_dir:
        return out_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
