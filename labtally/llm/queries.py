"""Each corpus operation over a folder of Parquet tables, with its production parameters.

Results that hold long texts or arrays are returned as SHA-256 digests, so two
runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm import (
    byte_pairs,
    collocations,
    hard_negatives,
    line_dedup,
    paragraphs,
    quality,
    sharding,
    simhash,
    substrings,
    token_counts,
    top_k,
    toxicity,
    word_index,
)
from labtally.llm.labelled import fold, training_texts


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def digest(value: str | Column) -> Column:
    return F.sha2(F.coalesce(value, F.lit("")) if isinstance(value, Column) else F.col(value), 256)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and dropped per document, and the digest of what stays."""
    kept = line_dedup.drop_repeated_lines(table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", digest("text").alias("kept_sha256"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count per document, with digests of the ids and of the bytes they decode to."""
    tokens = byte_pairs.encode(table(spark, root, "documents"), byte_pairs.rank_file(), decoded=True)
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         digest(F.array_join("token_ids", " ")).alias("ids_sha256"),
                         digest("decoded").alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand inside a copied passage of a benchmark item, and the items."""
    found = word_index.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    items = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        digest(F.array_join(items, ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Learned from labelled documents outside fold 0 of 5, at most TRAINING_DOCUMENTS of them."""
    return toxicity.fit(training_texts(docs, labels, "toxic", fold(5) != 0, toxicity.TRAINING_DOCUMENTS))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, and the number of passages that say so."""
    docs = table(spark, root, "documents")
    found = toxicity.score(docs, toxicity_model(docs, table(spark, root, "labels")))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good text; learned outside fold 2 of 4."""
    docs = table(spark, root, "documents")
    training = training_texts(docs, table(spark, root, "labels"), "quality", fold(4) != 2, quality.TRAINING_DOCUMENTS)
    found = quality.score(docs, quality.fit(training))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document covered by 200-byte strings that also start elsewhere, and the digest of the rest."""
    kept = substrings.remove_repeated(table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", digest("kept").alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector, components in steps of 1/256."""
    rows = table(spark, root, "embeddings").where(F.forall("embedding", lambda x: F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_k.nearest(vectors, vectors.where("id % 50 = 0"))


def masked_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document before and after masking personal data, encoding only what masking touched."""
    docs = table(spark, root, "documents").withColumn("text", F.coalesce("text", F.lit("")))
    find = F.udf(token_counts.personal_data, token_counts.EDIT, useArrow=True)
    trees = token_counts.build_trees(docs.withColumn("edits", find("text")), byte_pairs.rank_file(),
                                     keep=("doc_id", "text", "edits"))
    return (token_counts.recount(trees, byte_pairs.rank_file())
            .select("doc_id", "n_before", "n_edits", "n_tokens", "n_encoded"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share passages with others, what each would lose, and where it is kept."""
    return paragraphs.shared_passages(table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 most telling phrases of each language."""
    return collocations.collocations(table(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes among 24 equal shards, and where a 25th would have it."""
    text = F.coalesce("text", F.lit(""))
    records = table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                                                     F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.deal(records, "doc_id", weights=[1] * 24, grown=[1] * 25)


def hard_negative_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector, components in steps of 1/256.

    Every seventh vector moves to the next of ten labels first: wrong labels are what such negatives often reveal."""
    finite = table(spark, root, "embeddings").where(F.forall("embedding", lambda x: F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = finite.select(F.col("vec_id").alias("id"), steps.alias("vector"), label.alias("label"))
    return hard_negatives.mine(vectors, F.col("id") % 100 == 0)
