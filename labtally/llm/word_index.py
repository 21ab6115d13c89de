"""A positional inverted index of a corpus, and phrase search in it.

Documents are indexed in segments of a few megabytes.  A segment is one row:
its documents, its terms, and each term's postings (word positions, ascending).
Every segment answers every phrase by itself, so searching shuffles nothing and
a frequent term stays spread over all segments.

Words are runs of ASCII letters and digits and of any characters beyond ASCII,
with A-Z lowered.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.batches import bound_batches, chunks
from labtally.llm.storage import stored

SEGMENT_BYTES = 1 << 23
GAP = 64  # positions left free between documents, more than a phrase can reach
PHRASE_BYTES = 1 << 22
_WORD_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 32
                    for i in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``doc_id`` and ``text``: one row a segment."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), count()
        for chunk in chunks(batches, limit=SEGMENT_BYTES):
            terms, ids, lengths = defaultdict(count().__next__), [], []
            for text in chunk["text"].to_pylist():
                own = words(text)
                lengths.append(len(own))
                ids.append(np.fromiter(map(terms.__getitem__, own), np.int32, len(own)))
            ids = np.concatenate(ids)
            places = np.arange(len(ids)) + GAP * np.repeat(np.arange(len(lengths)), lengths)
            yield pa.RecordBatch.from_pydict({
                "segment": [f"{part}-{next(number)}"], "doc_ids": [chunk["doc_id"].to_pylist()], "n_words": [lengths],
                "terms": [b" ".join(terms)],
                "counts": [np.bincount(ids, minlength=len(terms)).astype(np.int32).tobytes()],
                "postings": [places[np.argsort(ids, kind="stable")].astype(np.int32).tobytes()],
            }, pa.schema([("segment", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())),
                          ("terms", pa.binary()), ("counts", pa.binary()), ("postings", pa.binary())]))

    frame = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(frame.mapInArrow(run, "segment string, doc_ids array<long>, n_words array<int>, terms binary, "
                                        "counts binary, postings binary"), "word-index")


def indexed_documents(index: DataFrame) -> DataFrame:
    """``segment``, ``slot``, ``doc_id`` and ``n_words`` of every indexed row."""
    pairs = F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("slot", "doc")
    return index.select("segment", pairs).select(
        "segment", "slot", F.col("doc.doc_ids").alias("doc_id"), "doc.n_words")


def find_windows(postings: np.ndarray, counts: np.ndarray, windows: np.ndarray, slop: int) -> tuple:
    """(window, start) for every place where a window's terms stand at their offsets, give or take ``slop``.

    ``windows`` holds term numbers, -1 past a short window's end.  Each window
    starts from the postings of its rarest term and keeps the starts that the
    next rarest confirms.
    """
    starts = np.cumsum(counts, dtype=np.int64) - counts
    held = np.where(windows < 0, np.iinfo(np.int64).max, counts[windows])
    alive = np.flatnonzero(held.min(axis=1, initial=1) > 0)
    order = np.argsort(held[alive], axis=1, kind="stable")
    rarest = windows[alive, order[:, 0]]
    sizes = counts[rarest]
    window = np.repeat(np.arange(len(alive)), sizes)
    within = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    start = postings[np.repeat(starts[rarest], sizes) + within] - order[window, 0]
    shifts = np.arange(-slop, slop + 1)  # the rarest term may be out of place too
    window, start = np.repeat(window, len(shifts)), (start[:, None] + shifts).ravel()
    span = int(postings.max(initial=0)) + 2 * GAP
    keys = np.repeat(np.arange(len(counts)), counts) * span + postings
    for step in range(1, windows.shape[1]):
        offset = order[window, step]
        term = windows[alive[window], offset]
        wanted = term * span + np.maximum(start + offset - slop, 0)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        ok = (term < 0) | (keys[at] >= wanted) & (keys[at] <= term * span + start + offset + slop)
        window, start = window[ok], start[ok]
    return alive[window], start


def phrase_windows(phrases: DataFrame, width: int) -> DataFrame:
    """Every ``width`` consecutive words of the phrases, stored in blocks of some PHRASE_BYTES of text: one row a block."""
    total = phrases.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(1 + total // PHRASE_BYTES))

    def cut(block: pa.Table) -> pa.Table:
        terms, items, owners, windows = defaultdict(count().__next__), defaultdict(count().__next__), [], []
        for item, text in zip(block["item_id"].to_pylist(), block["text"].to_pylist(), strict=True):
            ids = [terms[word] for word in words(text)]
            for first in range(max(1, len(ids) - width + 1) if ids else 0):
                owners.append(items[item])
                windows.append((ids[first:first + width] + [-1] * width)[:width])
        packed = {"phrase_terms": b" ".join(terms), "owners": np.array(owners, np.int32).tobytes(), "windows": np.array(windows, np.int32).tobytes()}
        return pa.table({"items": pa.array([list(items)], pa.list_(pa.int64()))} | {name: pa.array([x], pa.binary()) for name, x in packed.items()})

    rows = phrases.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct().withColumn("block", block)
    return stored(rows.groupBy("block").applyInArrow(cut, "items array<long>, phrase_terms binary, owners binary, windows binary")
                  .where(F.length("windows") > 0), "phrase-windows")


def search(index: DataFrame, phrases: DataFrame, width: int = 10, slop: int = 0) -> DataFrame:
    """Where documents hold ``width`` consecutive words of a phrase, as runs of touching matches.

    ``phrases`` has ``item_id`` (a whole number) and ``text``; one with fewer
    words is searched whole, one with none or null is never found.  With
    ``slop`` 0 matches are exact; with more, every word may stand that many
    places off (proximity).  Returns ``segment``, ``slot``, ``item_id``,
    ``first_word`` and ``end_word``.  Every segment meets every block of phrases once.
    """
    if width + slop >= GAP:
        raise ValueError(f"width and slop must stay below {GAP} words")
    bound_batches(index.sparkSession)
    pairs = index.select("segment", "n_words", "terms", "counts", "postings").crossJoin(phrase_windows(phrases, width))
    return pairs.mapInArrow(_searcher(width, slop), "segment string, slot int, item_id long, first_word int, end_word int")


def _searcher(width: int, slop: int):
    def search_segment(row: dict) -> pa.RecordBatch | None:
        owners, windows = np.frombuffer(row["owners"], np.int32), np.frombuffer(row["windows"], np.int32).reshape(-1, width)
        own = {term: i for i, term in enumerate(row["terms"].split(b" "))}
        counts = np.r_[np.frombuffer(row["counts"], np.int32).astype(np.int64), 0]
        number = np.array([own.get(term, len(counts) - 1) for term in row["phrase_terms"].split(b" ")] + [-1])
        postings = np.frombuffer(row["postings"], np.int32).astype(np.int64)
        window, start = find_windows(postings, counts, number[windows], slop)
        if not len(window):
            return None
        lengths = np.array(row["n_words"], np.int64)
        base = np.cumsum(lengths) - lengths + GAP * np.arange(len(lengths))
        end = start + (windows[window] >= 0).sum(axis=1)
        item = owners[window]
        slot = np.searchsorted(base, start + slop, "right") - 1
        order = np.lexsort((start, slot, item))
        item, slot, start, end = (x[order] for x in (item, slot, start, end))
        new = np.r_[True, (item[1:] != item[:-1]) | (slot[1:] != slot[:-1]) | (start[1:] > end[:-1])]
        first = np.flatnonzero(new)
        return pa.RecordBatch.from_pydict({
            "segment": [row["segment"]] * len(first), "slot": slot[first].astype(np.int32),
            "item_id": pa.array([row["items"][i] for i in item[first].tolist()], pa.int64()),
            "first_word": np.maximum(start[first] - base[slot[first]], 0).astype(np.int32),
            "end_word": np.minimum(np.maximum.reduceat(end, first) - base[slot[first]],
                                   lengths[slot[first]]).astype(np.int32)})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                out = search_segment(batch.slice(i, 1).to_pylist()[0])
                if out:
                    yield out

    return run


def contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """How far each row of ``docs`` repeats test ``items``, word for word.

    ``doc_id``, ``n_words``, ``n_hit`` (words inside a match) and ``item_ids``
    (items matched, distinct; null ids are left out).  A null text has no words.
    """
    index = build_index(docs)
    runs = F.array_sort(F.collect_list(F.struct("first_word", "end_word")))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))
    covered = F.aggregate(runs, start, lambda done, run: F.struct(
        F.greatest(done["end"], run["end_word"]).alias("end"),
        (done["hit"] + F.greatest(F.lit(0), run["end_word"] - F.greatest(done["end"], run["first_word"]))).alias("hit")))
    hits = (search(index, items, width).groupBy("segment", "slot")
            .agg(covered["hit"].alias("n_hit"), F.collect_set("item_id").alias("item_ids")))
    return (indexed_documents(index).join(hits, ["segment", "slot"], "left")
            .select("doc_id", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids")))
