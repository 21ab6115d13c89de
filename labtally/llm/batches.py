"""Arrow batches of texts, cut to a size that a Python worker handles in little memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 21
BATCH_BYTES = 1 << 22


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in batches of a few megabytes.

    Spark counts rows alone by default, and ten thousand long texts a batch,
    copied on both sides, take more memory than the work on them.  A session
    that sets ``spark.sql.execution.arrow.maxBytesPerBatch`` itself keeps its value.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(BATCH_BYTES))


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text, one row at least.

    Null texts become empty ones.
    """
    for batch in batches:
        at = batch.schema.get_field_index(text)
        column = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, text, column)
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, one text after the other, and the n + 1 places where texts begin and end."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return held[bounds[0]:bounds[-1]], bounds - bounds[0]
