"""A quality classifier: logistic regression on hashed word n-grams.

Texts are cut into words and runs of punctuation; a token that repeats the one
before counts as a repetition, whatever it is.  Single tokens and pairs are
hashed into a fixed number of weights, learned by follow-the-regularised-leader
updates (FTRL-proximal), which keep most weights at zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.batches import chunks

TRAINING_DOCUMENTS = 20_000
BUCKETS = 1 << 20
LEARNERS = 4
PASSES = 3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.05, 0.1
_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
_AGAIN = np.uint32(1)


def features(text: str) -> np.ndarray:
    """The bucket of each token and each pair of neighbours; bucket 0 is the constant."""
    tokens = _TOKEN.findall(text.encode())
    hashes = np.fromiter(map(crc32, tokens), np.uint32, len(tokens))
    hashes[1:][hashes[1:] == hashes[:-1]] = _AGAIN
    pairs = (hashes[:-1] * np.uint32(0x9E3779B1)) ^ hashes[1:]
    mixed = np.r_[hashes, pairs] * np.uint32(0x85EBCA6B)
    return np.r_[0, 1 + (mixed >> np.uint32(8)) % np.uint32(BUCKETS - 1)].astype(np.int64)


def probability(weights: np.ndarray, found: np.ndarray) -> float:
    """The sparse dot product of counts over the root of their number, as a probability."""
    margin = weights[found[0]] + weights[found[1:]].sum() / np.sqrt(max(1, len(found) - 1))
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def learn(texts: list[str], labels: list[int]) -> np.ndarray:
    """Weights after a few passes of FTRL-proximal updates over the texts in the given order."""
    z, n, weights = (np.zeros(BUCKETS) for _ in range(3))
    rows = []
    for text in texts:
        found = features(text)
        buckets, counts = np.unique(found[1:], return_counts=True)
        rows.append((np.r_[0, buckets], np.r_[1, counts / np.sqrt(max(1, len(found) - 1))]))
    for _ in range(PASSES):
        for (buckets, values), label in zip(rows, labels, strict=True):
            own = weights[buckets]
            slope = (1 / (1 + np.exp(-np.clip(own @ values, -35, 35))) - label) * values
            before = n[buckets]
            after = before + slope * slope
            z[buckets] += slope - (np.sqrt(after) - np.sqrt(before)) / RATE * own
            n[buckets] = after
            pull = z[buckets]
            weights[buckets] = np.where(np.abs(pull) <= L1, 0, -(pull - np.sign(pull) * L1)
                                        / ((SMOOTHING + np.sqrt(after)) / RATE + L2))
    return weights.astype(np.float32)


def fit(training: DataFrame) -> np.ndarray:
    """Weights from ``doc_id``, ``text`` and ``label`` of a bounded table: the mean of a few learners'."""

    def one(group: pa.Table) -> pa.Table:
        group = group.sort_by([("order", "ascending"), ("doc_id", "ascending")])
        weights = learn([x or "" for x in group["text"].to_pylist()], group["label"].to_pylist())
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    dealt = training.withColumn("order", F.xxhash64("doc_id", F.lit("order")))
    learned = (dealt.withColumn("learner", F.pmod("order", F.lit(LEARNERS))).groupBy("learner")
               .applyInArrow(one, "weights binary").collect())
    return np.mean([np.frombuffer(row["weights"], np.float32) for row in learned] or [np.zeros(BUCKETS)],
                   axis=0, dtype=np.float64).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better text) of every row; a null text is an empty one."""
    shipped = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            scores = [probability(shipped.value, features(text)) for text in chunk["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": chunk["doc_id"], "score": pa.array(scores, pa.float64())})

    frame = docs.select("doc_id", "text")
    return frame.mapInArrow(run, frame.select("doc_id").withColumn("score", F.lit(0.0)).schema)
