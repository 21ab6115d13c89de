"""Labelled training texts, and the split that keeps some of them for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.storage import stored


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, use: Column, bound: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``bound`` labelled documents.

    Which ones depends on a hash of the id alone.  A document labelled twice
    takes the higher label; null labels and ids are left out.  The chosen ids
    are few by that bound, so they are sent to the scan of the documents.
    """
    chosen = (labels.where(use & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "training-texts")
