"""Exact nearest neighbours by inner product, with Fagin's threshold algorithm.

Vectors and queries are dealt into blocks of bounded size, and every query
block meets every vector block once.  A vector block keeps one sorted list per
dimension.  A query reads all lists from their best end and scores what it
sees; the sum of the values at its depth bounds every vector not yet seen, so
it stops as soon as its k-th score is higher.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 512


def top_k(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple:
    """(query row, id, score) of each query's k best vectors, ties to the smaller id; its own id is left out."""
    if not len(vectors):
        return tuple(np.empty(0, np.int64) for _ in range(3))
    largest = max(1, np.abs(vectors).max()) * max(1, np.abs(queries).max()) * vectors.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64  # whole numbers are exact in both
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    lists = np.argsort(vectors, axis=0)
    values = np.take_along_axis(vectors, lists, axis=0)
    found = []
    for row, (query, own) in enumerate(zip(queries, query_ids.tolist(), strict=True)):
        best, scores, _ = _threshold_search(vectors, ids, lists, values, query, own, k)
        found.append((np.full(len(best), row), best, scores.astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3


def _threshold_search(vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, values: np.ndarray, query: np.ndarray,
                      own: int, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of one query's k best, and how deep its lists were read.

    Each step reads twice as far as the one before and scores what it meets for
    the first time.  No vector further down can score more than the values at
    that depth do together, so the search ends once the k-th score is higher."""
    n, wide = vectors.shape
    rising, new = query > 0, np.ones(n, bool)
    up, down = np.maximum(query, 0), np.minimum(query, 0)
    best, scores = np.empty(0, ids.dtype), np.empty(0, vectors.dtype)
    depth, step, left = 0, max(1, n // (4 * wide)), n
    while left:
        end = min(n, depth + step)
        met = np.zeros(n, bool)
        met[lists[n - end:n - depth, rising]] = True
        met[lists[depth:end, ~rising]] = True
        rows = np.flatnonzero(met & new)
        new[rows] = False
        left -= len(rows)
        rows = rows[ids[rows] != own]
        best, scores = np.concatenate([best, ids[rows]]), np.concatenate([scores, vectors[rows] @ query])
        if len(best) > k:
            near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
            near = near[np.lexsort((best[near], -scores[near]))[:k]]
            best, scores = best[near], scores[near]
        depth, step = end, step * 2
        if len(best) == k and depth < n and scores.min() > up @ values[n - 1 - depth] + down @ values[depth]:
            break
    order = np.lexsort((best, -scores))
    return best[order], scores[order], depth


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    count = max(1, -(-rows.count() // size))

    def pack(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        vectors = block["vector"].combine_chunks()
        lengths = np.diff(vectors.offsets.to_numpy())
        matrix = np.zeros((len(lengths), max(lengths, default=0)), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
        return pa.table({f"{name}_block": block["block"][:1], f"{name}_ids": pa.array([block["id"].to_numpy().tobytes()], pa.binary()),
                         f"{name}_vectors": pa.array([matrix.astype(np.int64).tobytes()], pa.binary())})

    return (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count))).groupBy("block")
            .applyInArrow(pack, f"{name}_block long, {name}_ids binary, {name}_vectors binary"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k best vectors.

    Both tables have ``id`` and ``vector``, an array of whole numbers; shorter
    vectors count as filled up with zeros.  A vector with the query's own id is
    left out.  Rows with a null id, vector or component take no part.  Of rows
    that repeat an id, the one with the smallest vector counts.
    """
    usable = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vectors, queries = (x.select(F.col("id").cast("long"), F.col("vector").cast("array<long>")).where(usable)
                        .groupBy("id").agg(F.min("vector").alias("vector")) for x in (vectors, queries))

    def search(pair: pa.Table) -> pa.Table:
        row = pair.to_pylist()[0]
        ids, query_ids = (np.frombuffer(row[f"{x}_ids"], np.int64) for x in ("all", "asked"))
        held, asked = (np.frombuffer(row[f"{x}_vectors"], np.int64).reshape(len(y), -1)
                       for x, y in (("all", ids), ("asked", query_ids)))
        wide = max(held.shape[1], asked.shape[1])
        held, asked = (np.pad(x, ((0, 0), (0, wide - x.shape[1]))) for x in (held, asked))
        at, found, scores = top_k(held, ids, asked, query_ids, k)
        return pa.table({"query_id": query_ids[at], "vec_id": found, "score": scores})

    pairs = _blocks(vectors, VECTORS_PER_BLOCK, "all").crossJoin(_blocks(queries, QUERIES_PER_BLOCK, "asked"))
    best = pairs.groupBy("all_block", "asked_block").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
