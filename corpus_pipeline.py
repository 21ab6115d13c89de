"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, root), where ``root`` holds the Parquet tables,
and returns what the next one works on.  ``run`` writes every stage's result
and reads it back, so a restart after a failure loses one stage at most.
Documents are dropped row by row, also where ids are missing or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm import byte_pairs, line_dedup, simhash, toxicity, word_index
from labtally.llm.batches import bound_batches
from labtally.llm.queries import table, toxicity_model
from labtally.llm.storage import stored


def _numbered(docs: DataFrame) -> DataFrame:
    """The stored documents, each row with a ``_row`` number of its own."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def _without(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], rejected: Column) -> DataFrame:
    """The rows that ``judge`` does not reject, each judged on its own text."""
    rows = _numbered(docs)
    judged = judge(rows.select(F.col("_row").alias("doc_id"), "text"))
    gone = stored(judged.where(rejected).select(F.col("doc_id").alias("_row")), "rejected-documents")
    return rows.join(gone, "_row", "left_anti").select(docs.columns)


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all else in ``others``, where no name can clash with a stage's own."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.col("text").isNull().alias("_no_text"), *others).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    own = {"doc_id": F.col("doc_id"), "text": F.col("text")} | changed
    return packed.select([own.get(name, F.col("others")[name]).alias(name) for name in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    bound_batches(spark)
    model = toxicity_model(docs, table(spark, root, "labels"))
    clean = toxicity.score(_packed(docs), model, keep=("doc_id", "text", "others")).where("score < 0.5")
    return _unpacked(clean, docs.columns, text=F.when(~F.col("others._no_text"), F.col("text")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep each line only in the first document that has it."""
    kept = line_dedup.drop_repeated_lines(_packed(docs), keep=("others",))
    return _unpacked(kept, docs.columns, n_chars=F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id, or without an id if none has one."""
    rows = _numbered(docs)
    found = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = (found.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(first.alias("_row")))
    return rows.join(stored(kept.select("_row"), "kept-documents"), "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    items = table(spark, root, "benchmark")
    return _without(docs, lambda rows: word_index.contamination(rows, items), F.col("n_hit") > 0)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, their number, and whether they decode to its very bytes."""
    tokens = byte_pairs.encode(docs.withColumn("original", F.coalesce("text", F.lit(""))), byte_pairs.rank_file(),
                               keep=("doc_id", "original"), decoded=True)
    return tokens.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                         (F.col("decoded") == F.col("original").cast("binary")).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
