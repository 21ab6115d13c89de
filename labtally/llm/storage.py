"""Where multi-step jobs keep their intermediate tables.

Every step that is read more than once is written as Parquet under the folder
the cluster names in ``spark.checkpoint.dir``.  All executors share it, so a
lost executor costs the tasks it was running and nothing else.  The files live
and expire with the cluster's other checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    A local session without one gets a temporary folder; on a cluster that would
    be out of reach for the executors, so there it is an error."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder and return the written table."""
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
