"""Removing byte strings that also stand elsewhere in the corpus.

A byte goes if a string of ``length`` bytes that covers it starts at two or more
places, in one document or several.  Strings are compared by polynomial prefix
hashes.  Sorting every suffix of the corpus would move each byte many times, so
suffixes are narrowed first:

1.  Every string is filed under its anchor, the 32 bytes inside it with the
    lowest hash; equal strings have equal anchors.  Neighbouring strings mostly
    share one, and such a run of strings is one row.
2.  Runs seen twice as a whole are repeated: they share the anchor and a 64-bit
    hash of all their bytes, which are not compared one by one.  Runs whose
    anchor is seen once are not repeated.
3.  What is left are runs at the edges of repeated passages.  Their suffixes
    are merge-sorted next to those of the other runs with the same anchor.  Two
    suffixes are compared by a binary search for their common extension, on
    prefix hashes; neighbours that agree in ``length`` bytes are then compared
    byte by byte, so here a collision of hashes removes nothing.  Only where more
    than ``RUNS_PER_SHARD`` different runs share an anchor, too many for one
    task, are strings dealt out and matched by two independent hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.batches import chunks, utf8
from labtally.llm.prefix_hashes import HashFamily
from labtally.llm.storage import stored

ANCHOR = 32
RUNS_PER_SHARD = 20_000
_FIRST, _SECOND = HashFamily(1), HashFamily(2)
_RUN = "gram long, run long, doc_id long, version long, start int, size int, periodic boolean"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    low, span = values, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:len(values) - width + 1], low[width - span:])


def runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, start, size, anchor hash, content hash, periodic) of the runs of strings that share an anchor.

    A periodic run goes on past an anchor with the same one further on; only
    such a run can hold a string twice.
    """
    if len(data) < length:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    prefixes = _FIRST.prefixes(data)
    anchors = _FIRST.windows(prefixes, ANCHOR)
    lowest = _sliding_minimum(anchors, length - ANCHOR + 1)
    # The last start of each text that leaves room for a whole string, and one past it.
    first, stop = bounds[:-1], np.maximum(bounds[1:] - length + 1, bounds[:-1])
    cut = np.zeros(len(lowest) + 1, bool)
    cut[1:-1] = lowest[1:] != lowest[:-1]
    for edge in (first, stop):
        cut[edge[edge < len(lowest)]] = True
    starts = np.flatnonzero(cut[:-1])
    ends = np.r_[starts[1:], len(lowest)]
    text = np.searchsorted(bounds, starts, "right") - 1
    inside = starts < stop[text]
    starts, ends, text = starts[inside], ends[inside], text[inside]
    passed = np.r_[0, np.cumsum((anchors[:len(lowest)] == lowest) & ~cut[1:])]
    return (text, starts - bounds[text], ends - starts, lowest[starts],
            _FIRST.parts(prefixes, starts, ends - 1 + length), passed[ends] > passed[starts])


def _find_runs(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            text, start, size, gram, content, periodic = runs(*utf8(chunk["text"]), length)
            at = pa.array(text)
            yield pa.RecordBatch.from_pydict({
                "gram": gram.view(np.int64), "run": content.view(np.int64), "doc_id": chunk["doc_id"].take(at),
                "version": chunk["version"].take(at), "start": start.astype(np.int32), "size": size.astype(np.int32), "periodic": periodic})

    return docs.select("doc_id", "version", "text").mapInArrow(run, _RUN)


def _packed(docs: DataFrame) -> DataFrame:
    """The texts compressed, for moving them between executors."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts = [text.encode() for text in chunk["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk["doc_id"], "nameless": chunk["nameless"], "version": chunk["version"], "n_bytes": [len(x) for x in texts],
                "packed": pa.array([pa.compress(x, "zstd", asbytes=True) for x in texts], pa.binary())})

    return docs.select("doc_id", "nameless", "version", "text").mapInArrow(
        run, "doc_id long, nameless boolean, version long, n_bytes long, packed binary")


def _unpack(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True), np.uint8) if size else np.empty(0, np.uint8)


def _cut_out(docs: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The bytes of the chosen runs; where many runs share an anchor, the hashes of their strings, dealt to parts."""
    wanted = chosen.groupBy("doc_id", "version").agg(F.collect_list(F.struct("gram", "start", "size", "parts")).alias("runs"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("gram", "part", "doc_id", "version", "start", "content", "offsets", "hashes")}
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                data = _unpack(row["packed"], row["n_bytes"])
                for item in row["runs"]:
                    piece = data[item["start"]:item["start"] + item["size"] - 1 + length]
                    whole = item["parts"] == 1
                    hashes = None if whole else np.stack(_string_hashes(piece, length))
                    for part in range(item["parts"]):
                        at = None if whole else np.flatnonzero(hashes[0] % np.uint64(item["parts"]) == part)
                        if whole or len(at):
                            values = (item["gram"], part, row["doc_id"], row["version"], item["start"],
                                      piece.tobytes() if whole else None, None if whole else at.astype(np.int32).tobytes(),
                                      None if whole else hashes[:, at].tobytes())
                            for column, value in zip(out.values(), values, strict=True):
                                column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_pydict({name: pa.array(column, kind)
                                              for (name, column), kind in zip(out.items(), kinds, strict=True)})

    return (_packed(docs).join(wanted, ["doc_id", "version"])
            .mapInArrow(run, "gram long, part int, doc_id long, version long, start int, content binary, "
                             "offsets binary, hashes binary"))


def _comes_first(data: np.ndarray, prefixes: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffix at a sorts before the one at b within ``length`` bytes.

    A binary search over prefix hashes finds how far both agree; the next byte decides."""
    agree, most = np.zeros(len(a), np.int64), np.full(len(a), length - 1)
    for _ in range(int(length - 1).bit_length()):
        middle = (agree + most + 1) // 2
        same = _FIRST.parts(prefixes, a, a + middle) == _FIRST.parts(prefixes, b, b + middle)
        agree, most = np.where(same, middle, agree), np.where(same, most, np.maximum(middle - 1, agree))
    return data[a + agree] < data[b + agree]


def sort_suffixes(data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, length: int) -> np.ndarray:
    """Each bucket's suffixes in the order of their first ``length`` bytes.

    ``buckets`` numbers the suffixes and does not fall.  All buckets are merge-sorted
    at once: each suffix finds its place in the run next to its own by bisection."""
    prefixes = _FIRST.prefixes(data)
    edges = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True][:len(buckets) + 1])
    begin, end = (np.repeat(x, np.diff(edges)) for x in (edges[:-1], edges[1:]))
    width = 1
    while len(at := np.flatnonzero(end - begin > width)):
        base, stop = begin[at], end[at]
        run, place = np.divmod(at - base, width)
        right, own = (run & 1).astype(bool), suffixes[at]
        first = np.minimum(base + (run ^ 1) * width, stop)
        low, high = first.copy(), np.minimum(first + width, stop)
        while len(left := np.flatnonzero(low < high)):
            middle = (low[left] + high[left]) // 2
            other, mine, later = suffixes[middle], own[left], right[left]
            # Equal suffixes keep their order: those of the left run stay in front.
            passed = later ^ _comes_first(data, prefixes, np.where(later, mine, other), np.where(later, other, mine), length)
            low[left], high[left] = np.where(passed, middle + 1, low[left]), np.where(passed, high[left], middle)
        suffixes = suffixes.copy()
        suffixes[base + run // 2 * 2 * width + place + low - first] = own
        width *= 2
    return suffixes


def repeated_suffixes(data: np.ndarray, suffixes: np.ndarray, keys: np.ndarray, length: int) -> np.ndarray:
    """The suffixes whose first ``length`` bytes another one with the same key has too."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) if length >= 8 else data
    step = 8 if length >= 8 else 1
    with np.errstate(over="ignore"):
        keys = (keys.view(np.uint64) ^ words[suffixes]) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    ordered = sort_suffixes(data, suffixes[order], keys[order], length)
    near = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    for offset in (*range(0, length - step, step), length - step):
        near = near[words[ordered[near] + offset] == words[ordered[near + 1] + offset]]
    return np.unique(np.r_[ordered[near], ordered[near + 1]])


def _string_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(family.windows(family.prefixes(data), length) for family in (_FIRST, _SECOND))


def _compare(pieces: DataFrame, shards: int, length: int) -> DataFrame:
    """Spans covered by strings that two of the pieces hold, or one holds twice."""

    def compare(shard: pa.Table) -> pa.Table:
        content, offsets, hashes = (shard[x].to_pylist() for x in ("content", "offsets", "hashes"))
        whole = [i for i, x in enumerate(content) if x is not None]
        owners, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if whole:
            sizes = np.array([len(content[i]) for i in whole])
            data = np.frombuffer(b"".join([content[i] for i in whole]), np.uint8)
            piece = np.repeat(np.arange(len(whole)), sizes)
            begins = np.cumsum(sizes) - sizes
            fits = np.flatnonzero(np.arange(len(data)) - begins[piece] + length <= sizes[piece])
            grams = shard["gram"].to_numpy()[whole]
            found = repeated_suffixes(data, fits, grams[piece[fits]], length)
            owners.append(np.array(whole)[piece[found]])
            places.append(found - begins[piece[found]])
        dealt = [i for i, x in enumerate(content) if x is None]
        if dealt:
            at = [np.frombuffer(offsets[i], np.int32) for i in dealt]
            owner, place = np.repeat(dealt, [len(x) for x in at]), np.concatenate(at)
            first, second = np.concatenate([np.frombuffer(hashes[i], np.uint64).reshape(2, -1) for i in dealt], axis=1)
            order = np.lexsort((second, first))
            same = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
            found = np.unique(np.r_[order[1:][same], order[:-1][same]])
            owners.append(owner[found])
            places.append(place[found])
        owner, place = np.concatenate(owners), np.concatenate(places)
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)][:len(owner)])
        last = np.r_[new[1:], len(owner)][:len(new)] - 1
        start = shard["start"].to_numpy()[owner[new]]
        at = pa.array(owner[new], pa.int64())
        return pa.table({"doc_id": shard["doc_id"].take(at), "version": shard["version"].take(at),
                         "first": (start + place[new]).astype(np.int32),
                         "last": (start + place[last] + length).astype(np.int32)})

    return (pieces.withColumn("shard", F.pmod(F.xxhash64("gram", "part"), F.lit(shards))).groupBy("shard")
            .applyInArrow(compare, "doc_id long, version long, first int, last int"))


def _spans(docs: DataFrame, length: int) -> DataFrame:
    """``first`` and ``last`` (exclusive) of repeated spans by ``doc_id`` and ``version``; they may overlap."""
    found = stored(_find_runs(docs, length), "string-runs")
    grams = stored(found.groupBy("gram").agg(F.count("*").alias("runs"), F.max("periodic").alias("periodic"))
                   .where("runs > 1 or periodic").select("gram"), "repeated-anchors")
    found = stored(found.join(grams, "gram", "left_semi"), "candidate-runs")
    distinct = stored(found.groupBy("gram", "run").agg(
        F.count("*").alias("seen"), F.max("periodic").alias("periodic"), F.min(F.struct("doc_id", "version", "start", "size")).alias("at")), "distinct-runs")
    repeated = stored(distinct.where("seen > 1").select("gram", "run"), "repeated-runs")
    whole = (found.join(repeated, ["gram", "run"], "left_semi")
             .select("doc_id", "version", F.col("start").alias("first"), (F.col("start") + F.col("size") - 1 + length).alias("last")))
    mixed = stored(distinct.groupBy("gram").agg(F.count("*").alias("runs"), F.min("seen").alias("least"),
                                                       F.max("periodic").alias("periodic"))
                   .where("least = 1 and (runs > 1 or periodic)")
                   .select("gram", F.ceil(F.col("runs") / RUNS_PER_SHARD).cast("int").alias("parts")), "edge-anchors")
    edges = distinct.join(mixed, "gram").select("gram", "parts", "at.*")
    rows = distinct.count()
    return whole.union(_compare(_cut_out(docs, edges, length), 1 + rows // RUNS_PER_SHARD, length))


def remove_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every text as UTF-8 bytes without the repeated ones.

    ``doc_id``, ``n_bytes`` before, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (bytes; cuts may fall inside a character).  One row for
    each row of ``docs``; null counts as empty.  Rows that share a doc_id, or
    have none, are texts of their own.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("doc_id").isNull().alias("nameless"),
                       F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    spans = (_spans(docs, length).groupBy("doc_id", "version")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part, rows = batch.slice(i, 256), []
                for size, packed, found in zip(*(part[x].to_pylist() for x in ("n_bytes", "packed", "spans")), strict=True):
                    data, change = _unpack(packed, size), np.zeros(size + 1, np.int32)
                    for edge, step in (("first", 1), ("last", -1)):
                        np.add.at(change, [span[edge] for span in found or ()], step)
                    gone = np.cumsum(change[:-1]) > 0
                    starts = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
                    rows.append((size, int(gone.sum()), starts, data[~gone].tobytes()))
                columns = zip(("n_bytes", "n_removed", "n_spans", "kept"), zip(*rows, strict=True), strict=True)
                doc_id = pc.if_else(part["nameless"], pa.scalar(None, pa.int64()), part["doc_id"])
                yield pa.RecordBatch.from_pydict({"doc_id": doc_id} | {
                    name: pa.array(values, pa.binary() if name == "kept" else pa.int64()) for name, values in columns})

    kept = (_packed(docs).join(spans, ["doc_id", "version"], "left")
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
    return kept
