"""Toxic passages by maximum-scoring segments.

Each word scores the log-odds of its use in toxic against other documents,
under a Dirichlet prior in proportion to its overall use.  Copies and shared
passages say nothing new: documents in which a word has the same neighbours
count once.  Words without a clear difference share one slightly negative score.  A linear scan finds all
maximal segments of a text.  Extreme-value statistics tell how many segments
of such a score a text of that length holds by chance: K n exp(-lambda S).
Segments rarer than the limit are reported, and their combined surprise, mapped
to a probability on the training texts, is the document's score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.batches import chunks
from labtally.llm.storage import stored

TRAINING_DOCUMENTS = 40_000
PRIOR_SHARE = 0.02  # weight of the prior against the counts themselves
CALIBRATION_PARTS = 4  # one of them measures chance and probabilities, the others choose the words
CHANCE = 0.05
NOTHING_FOUND, CERTAIN = -12.0, 12.0  # the ends of the scale on which surprise is measured
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Model:
    """Word scores, the score of all other words, lambda and K, and the map from surprise to probability."""

    scores: dict[str, float]
    neutral: float
    decay: float
    scale: float
    slope: float
    intercept: float


def segments(scores: list[tuple[int, float]], neutral: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, end, score) in time linear in the number of scored words.

    ``scores`` holds (place, score) of the scored words; every word between
    them scores ``neutral``, which is not positive.
    """
    kept: list[list] = []  # first, end, total before, total after
    total, at = 0.0, 0
    for place, score in scores:
        total += neutral * (place - at)
        at = place + 1
        before, total = total, total + score
        if score <= 0:
            continue
        now = [place, at, before, total]
        while kept:
            # The last kept segment that begins below this one's start, if any; ends of the
            # segments after it are all lower than its own, so they drop out for good.
            i = len(kept) - 1
            while i >= 0 and kept[i][2] >= now[2]:
                i = kept[i][4]
            if i < 0 or kept[i][3] >= now[3]:
                now.append(i)
                break
            now = [kept[i][0], now[1], kept[i][2], now[3]]
            del kept[i:]
        if len(now) == 4:
            now.append(-1)
        kept.append(now)
    return [(first, end, after - before) for first, end, before, after, _ in kept]


def passages(text: str, model: Model) -> tuple[list[dict], float]:
    """Significant passages of a text, and its surprise: the sum of their -ln(expected number).

    Without one, the surprise is that of the best segment.
    """
    words = _WORD.findall(text.lower())
    known = model.scores
    found = segments([(i, known[word]) for i, word in enumerate(words) if word in known], model.neutral)
    room = math.log(model.scale * max(len(words), 1))
    surprise = [model.decay * score - room for _, _, score in found]
    told = [{"first_word": first, "n_words": end - first, "score": score, "expected": math.exp(-min(x, 700))}
            for (first, end, score), x in zip(found, surprise, strict=True) if math.exp(-x) <= CHANCE]
    combined = sum(-math.log(x["expected"]) for x in told) if told else max(surprise, default=NOTHING_FOUND)
    return told, min(max(combined, NOTHING_FOUND), CERTAIN)


def _contexts(text: str) -> dict[str, int]:
    """Each word of the text with the smallest hash of the words on its two sides."""
    words = _WORD.findall(text.lower())
    found: dict[str, int] = {}
    for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
        sides = crc32(f"{before} {after}".encode())
        if sides < found.get(word, 1 << 32):
            found[word] = sides
    return found


def word_scores(training: DataFrame) -> tuple[dict[str, float], float]:
    """Scores of the words that tell toxic texts from others, and the score of all other words.

    A document counts each of its words once, in one place.  A word tells if
    the best of all words would hardly do so well by chance.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = {(*found, label == 1) for text, label in zip(chunk["text"].to_pylist(), chunk["label"].to_pylist(), strict=True)
                    for found in _contexts(text).items()}
            words, sides, toxic = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "sides": pa.array(sides, pa.int64()),
                                              "toxic": pa.array(toxic, pa.bool_())})

    counts = stored(training.select("text", "label").mapInArrow(count, "word string, sides long, toxic boolean").distinct()
                    .groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")), "word-uses")
    n_words, n_toxic, n_other = (x or 0 for x in counts.agg(F.count("*"), F.sum("toxic"), F.sum("other")).first())
    if not n_toxic or not n_other:
        return {}, -0.001
    prior, weight = (F.col("toxic") + F.col("other")) * PRIOR_SHARE, (n_toxic + n_other) * PRIOR_SHARE

    def log_odds(count: str, total: int):
        used = F.col(count) + prior
        return F.log(used / (total + weight - used))

    def evidence(count: str, total: int):
        expected = (F.col("toxic") + F.col("other")) * total / (n_toxic + n_other)
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    telling = (counts.withColumn("score", log_odds("toxic", n_toxic) - log_odds("other", n_other))
               .where((F.col("score") > 0) & (evidence("toxic", n_toxic) + evidence("other", n_other) >= math.log(n_words))).collect())
    share = sum(row["toxic"] for row in telling) / n_toxic
    return {row["word"]: row["score"] for row in telling}, min(math.log1p(-min(share, 0.5)), -0.001)


def fit(training: DataFrame) -> Model:
    """Learn from ``text`` and ``label`` (1: toxic) of a bounded table of training texts."""
    part = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_PARTS))
    scores, neutral = word_scores(training.where(part != 0))
    training = training.where(part == 0)
    if not scores:
        return Model({}, neutral, 1.0, 1.0, 0.0, -3.0)
    # Scores are log-likelihood ratios, for which lambda is 1.  K comes from how often
    # other documents hold a segment as good as a single telling word.
    typical = float(np.median(list(scores.values())))
    draft = Model(scores, neutral, 1.0, 1.0, 1.0, 0.0)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = []
            for text in chunk["text"].to_pylist():
                words = _WORD.findall(text.lower())
                found = segments([(i, scores[x]) for i, x in enumerate(words) if x in scores], neutral)
                rows.append((len(words), sum(score >= typical for _, _, score in found)))
            yield pa.RecordBatch.from_pydict({"label": chunk["label"], "n_words": [x for x, _ in rows],
                                              "n_found": [x for _, x in rows]})

    n_words, n_found = (training.select("text", "label").mapInArrow(measure, "label int, n_words long, n_found long")
                        .where("label = 0").agg(F.sum("n_words"), F.sum("n_found")).first())
    scale = ((n_found or 0) + 1) / ((n_words or 0) + 1) * math.exp(typical)
    draft = Model(scores, neutral, 1.0, scale, 1.0, 0.0)
    held = _surprises(training, ["label"], draft).select("surprise", "label").toPandas()
    return Model(scores, neutral, 1.0, scale, *_logistic(held["surprise"].to_numpy(), held["label"].to_numpy()))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one input, by Newton's method."""
    inputs, weights = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        bend = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        weights += np.clip(np.linalg.solve(bend, inputs.T @ (y - p) - 1e-3 * weights), -5, 5)
    return max(float(weights[0]), 0.0), float(weights[1])


def _surprises(docs: DataFrame, keep: list[str], model: Model) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    frame = docs.select(*keep, *([] if "text" in keep else ["text"]))
    passage = "array<struct<first_word: int, n_words: int, score: double, expected: double>>"
    schema = (frame.select(*keep).withColumn("surprise", F.lit(0.0))
              .withColumn("passages", F.lit(None).cast(passage)).schema)
    arrow = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("score", pa.float64()),
                                ("expected", pa.float64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            found = [passages(text, shipped.value) for text in chunk["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({name: chunk[name] for name in keep}
                                             | {"surprise": pa.array([x for _, x in found], pa.float64()),
                                                "passages": pa.array([x for x, _ in found], arrow)})

    return frame.mapInArrow(run, schema)


def score(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``score`` (0 to 1, higher: toxic) and ``passages`` of every row of ``docs``.

    A null or empty text holds no passage and scores lowest; a kept null text comes back empty.
    """
    chance = 1 / (1 + F.exp(-(F.col("surprise") * model.slope + model.intercept)))
    return _surprises(docs, list(keep), model).select(*keep, chance.alias("score"), "passages")
