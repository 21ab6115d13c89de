"""Passages that documents share, found by MinHash over their paragraphs.

Texts are read as pieces of three kinds: each paragraph (what stands between
line breaks), each text of fewer than ``LONG`` words as a whole, and, for
passages inside other text, overlapping windows of ``WORDS`` words.  Windows
begin where a run of five words hashes lower than its neighbours, so a passage
of LONG words or more brings a window of its own along, whatever stands around
it.  Pieces whose MinHash values agree in some band are compared by the exact
Jaccard similarity of all their word runs; links make components, and all but
the first document's copies of a component are removals.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.batches import chunks, utf8
from labtally.llm.components import connected_components
from labtally.llm.prefix_hashes import HashFamily
from labtally.llm.storage import stored

SHINGLE, WORDS, REACH = 5, 24, 27
LONG = WORDS + REACH - 1
CELL, WORDS_PER_SHARD, SMALL, COMPARED = 4_096, 1_200_000, 8, 1 << 20
RUN_BYTES = 5  # of a run's hash: two different runs of a pair of paragraphs agree about once in a billion pairs
_HASH = HashFamily(3)
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)
_MIX, _HALF = np.uint64(0x9FB21C651E98DF25), np.uint64(32)


def bands(similarity: float, recall: float = 0.99, rows: int = 1) -> int:
    """How many bands of ``rows`` MinHash values find a pair of that similarity with that probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours; nothing for fewer values."""
    out, seen = values if len(values) >= width else values[:0], 1
    while seen < width and len(out):
        step = min(seen, width - seen)
        out, seen = np.minimum(out[:-step], out[step:]), seen + step
    return out


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start to start + size - 1 of each part, one part after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Words:
    """The words of some texts as hashes: ``runs`` of five from each word on, and where texts and paragraphs begin."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        blank = _BLANK[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        starts = np.flatnonzero(~blank & (np.r_[True, blank[:-1]][:len(data)] | edge[:-1]))
        ends = np.flatnonzero(~blank & (np.r_[blank[1:], True][:len(data)] | edge[1:])) + 1
        self.words = _HASH.parts(_HASH.prefixes(_LOWER[data]), starts, ends)
        self.runs = _mix(self._sums(np.arange(len(starts)), np.full(len(starts), SHINGLE)))
        self.texts = np.searchsorted(starts, bounds)
        self.paragraphs = np.unique(np.r_[self.texts, np.searchsorted(starts, np.flatnonzero(data == 10))])

    def _sums(self, first: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        out = np.zeros(len(first), np.uint64)
        for step in range(SHINGLE):
            held = np.flatnonzero((n_words > step) & (first + step < len(self.words)))
            out[held] += self.words[first[held] + step] * np.uint64(2 * step + 1) * _MIX
        return out

    def windows(self) -> np.ndarray:
        """The first word of each window."""
        out = [np.empty(0, np.int64)]
        for first, last in zip(self.texts[:-1].tolist(), self.texts[1:].tolist(), strict=True):
            if last - first >= LONG:
                own = self.runs[first:last - WORDS + 1]
                # A place is taken if it is the lowest of some neighbourhood: the highest of their minima is its own value.
                edge = np.full(REACH - 1, 2**64 - 1, np.uint64)
                out.append(first + np.flatnonzero(~_lowest(np.r_[edge, ~_lowest(own, REACH), edge], REACH) == own))
        return np.concatenate(out)

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """(first word, number of words) of each piece, in order."""
        windows, sizes, paragraphs = self.windows(), np.diff(self.texts), np.diff(self.paragraphs)
        short = (sizes > 0) & (sizes < LONG)
        first = np.r_[self.paragraphs[:-1], self.texts[:-1][short], windows]
        n_words = np.r_[paragraphs, sizes[short], np.full(len(windows), WORDS)]
        return np.divmod(np.unique(first << 32 | n_words), 1 << 32)

    def sets(self, first: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word runs of each piece, one piece after the other; how many each has; a hash of each piece's words in order).

        A piece of fewer than five words is one run.
        """
        sizes = np.maximum(n_words - SHINGLE + 1, 1)
        starts = np.cumsum(sizes) - sizes
        runs = self.runs[_spread(first, sizes)]
        short = np.flatnonzero(n_words < SHINGLE)
        runs[starts[short]] = _mix(self._sums(first[short], n_words[short]))
        place = _spread(np.zeros(len(sizes), np.int64), sizes).astype(np.uint64)
        return runs, sizes, _reduce(np.add, _mix(runs + place * _MIX), sizes)


def _reduce(how: np.ufunc, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return how.reduceat(values, np.cumsum(sizes) - sizes) if len(sizes) else values[:0]


def _find(docs: DataFrame, n_bands: int) -> DataFrame:
    names = [f"band{i}" for i in range(n_bands)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(*utf8(chunk["text"]))
            first, n_words = words.pieces()
            text = np.searchsorted(words.texts, first, "right") - 1
            runs, sizes, content = words.sets(first, n_words)
            low = [_reduce(np.minimum, _mix(runs * np.uint64(2 * i + 3)), sizes) for i in range(n_bands)]
            doc_id = chunk["doc_id"].to_numpy()[text]
            # Of many equal pieces, those in the first and the last document are enough to find what is similar.
            order, again = np.lexsort((doc_id, content)), np.zeros(len(text), bool)
            same = content[order][1:] == content[order][:-1]
            again[order[1:-1]] = same[1:] & same[:-1]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": doc_id, "first_word": (first - words.texts[text]).astype(np.int32),
                 "n_words": n_words.astype(np.int32), "content": content.view(np.int64)}
                | {x: pa.array(y.view(np.int64), mask=again) for x, y in zip(names, low, strict=True)})

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, first_word int, n_words int, content long, " + ", ".join(f"{x} long" for x in names)))


def _word_runs(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``content`` and its distinct hashed word runs, in order, for one copy of each wanted piece."""
    places = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("content", "first_word", "n_words")).alias("wanted"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words, asked = Words(*utf8(chunk["text"])), chunk["wanted"].flatten()
            text = np.repeat(np.arange(len(chunk)), pc.list_value_length(chunk["wanted"]).to_numpy())
            content, first, n_words = (pc.struct_field(asked, x).to_numpy().astype(np.int64)
                                       for x in ("content", "first_word", "n_words"))
            first = first + words.texts[text]
            # Of several rows with one doc_id, some hold other words at that place.
            inside = first + n_words <= words.texts[text + 1]
            content, first, n_words = content[inside], first[inside], n_words[inside]
            runs, sizes, held = words.sets(first, n_words)
            piece = np.repeat(np.arange(len(sizes)), sizes)
            runs = runs >> np.uint64(64 - 8 * RUN_BYTES)
            order = np.lexsort((runs, piece))
            runs, piece = runs[order], piece[order]
            new = np.r_[True, (runs[1:] != runs[:-1]) | (piece[1:] != piece[:-1])][:len(runs)]
            ends = RUN_BYTES * np.cumsum(np.bincount(piece[new], minlength=len(sizes)))
            data = runs[new].view(np.uint8).reshape(-1, 8)[:, :RUN_BYTES].tobytes()
            real = np.flatnonzero(held.view(np.int64) == content)
            rows = [data[a:b] for a, b in zip(np.r_[0, ends][real].tolist(), ends[real].tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"content": content[real], "runs": pa.array(rows, pa.binary())})

    return (docs.select(F.col("doc_id").cast("long"), "text").join(places, "doc_id")
            .select("text", "wanted").mapInArrow(run, "content long, runs binary"))


class Sets:
    """Sets of word runs, given one after the other, and which of them are similar."""

    def __init__(self, runs: np.ndarray, sizes: np.ndarray, similarity: float):
        distinct, self.numbers = np.unique(runs, return_inverse=True)
        self.sizes, self.starts, self.similarity = sizes, np.cumsum(sizes) - sizes, similarity
        self.span, self._held = max(1, len(distinct)), np.zeros(len(distinct), np.uint8)

    def _near(self, shared: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return shared >= self.similarity * (self.sizes[left] + self.sizes[right] - shared) - 1e-9

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs of sets, given row by row, are similar."""
        # No more runs can be shared than the smaller set has.
        open_ = np.flatnonzero(self._near(np.minimum(self.sizes[left], self.sizes[right]), left, right))
        load = np.cumsum(self.sizes[left[open_]] + self.sizes[right[open_]]) // COMPARED
        out = [open_[:0]]
        for part in np.split(open_, np.flatnonzero(np.diff(load)) + 1):
            both = np.r_[left[part], right[part]]
            pair = np.repeat(np.tile(np.arange(len(part)), 2), self.sizes[both])
            keys = np.sort(pair * self.span + self.numbers[_spread(self.starts[both], self.sizes[both])])
            shared = np.bincount(keys[1:][keys[1:] == keys[:-1]] // self.span, minlength=len(part))
            out.append(part[self._near(shared, left[part], right[part])])
        return np.concatenate(out)

    def spanning(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links (a, b) that connect all ``rows`` connected by similar pairs."""
        rows = rows[np.argsort(self.sizes[rows], kind="stable")]
        sizes, links = self.sizes[rows], []
        numbers, ends = self.numbers[_spread(self.starts[rows], sizes)], np.r_[0, np.cumsum(sizes)]
        # Sets too small or too large to be similar are passed over.
        low = np.searchsorted(sizes, sizes * self.similarity - 1e-6)
        high = np.searchsorted(sizes, sizes / self.similarity + 1e-6, "right")
        open_ = np.ones(len(rows), bool)
        for seed in range(len(rows)):
            group = [seed] if open_[seed] else []
            open_[seed] = False
            for row in group:
                a, b = low[row], high[row]
                if not open_[a:b].any():
                    continue
                own = numbers[ends[row]:ends[row + 1]]
                self._held[own] = 1
                shared = np.add.reduceat(self._held[numbers[ends[a]:ends[b]]], ends[a:b] - ends[a], dtype=np.int64)
                self._held[own] = 0
                near = a + np.flatnonzero(open_[a:b] & self._near(shared, rows[row], rows[a:b]))
                open_[near] = False
                group.extend(near.tolist())
            links += [(seed, other) for other in group[1:]]
        return tuple(rows[np.array(links, np.int64).reshape(-1, 2).T])


def group_links(groups: np.ndarray, sets: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Rows of links that connect what is similar in each group; rows come in group order.

    Small groups are compared pair by pair, all groups at once.
    """
    edges = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True]) if len(groups) else np.zeros(1, np.int64)
    sizes, found = np.diff(edges), [np.empty((2, 0), np.int64)]
    small = np.flatnonzero(np.repeat(sizes, sizes) <= SMALL)
    for step in range(1, SMALL):
        left = small[small + step < len(groups)]
        left = left[groups[left] == groups[left + step]]
        left = left[sets.close(left, left + step)]
        found.append(np.stack([left, left + step]))
    for at in np.flatnonzero(sizes > SMALL).tolist():
        found.append(np.stack(sets.spanning(np.arange(edges[at], edges[at + 1]))))
    return tuple(np.concatenate(found, axis=1))


def _links(docs: DataFrame, found: DataFrame, n_bands: int, similarity: float) -> DataFrame:
    """Links (a, b) between different contents."""
    value = F.explode(F.array(*[f"band{i}" for i in range(n_bands)])).alias("value")
    keys = found.where("band0 is not null").select("content", "doc_id", "first_word", "n_words", value)
    # Neighbouring pieces overlap, so contents that meet within one document only are no news.
    differ = lambda x: F.min(x).over(Window.partitionBy("value")) < F.max(x).over(Window.partitionBy("value"))
    members = stored(keys.withColumn("mixed", differ("content") & differ("doc_id")).where("mixed").groupBy("value", "content")
                     .agg(F.min(F.struct("doc_id", "first_word", "n_words")).alias("at")), "band-members")
    runs = _word_runs(docs, members.groupBy("content").agg(F.min("at").alias("at")).select("content", "at.*"))
    sizes = members.groupBy("value").agg(F.ceil(F.count("*") / CELL).alias("parts"))
    part = F.pmod(F.xxhash64("content"), F.col("parts"))
    cells = (members.join(stored(sizes, "band-sizes"), "value").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("content", F.xxhash64("value", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))
             .join(stored(runs, "word-runs"), "content"))
    shards = 1 + (members.agg(F.sum("at.n_words")).first()[0] or 0) // WORDS_PER_SHARD

    def link(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("cell")
        cell, content = shard["cell"].to_numpy(), shard["content"].to_numpy()
        held = np.frombuffer(b"".join(shard["runs"].to_pylist()), np.uint8).reshape(-1, RUN_BYTES)
        runs = np.pad(held, ((0, 0), (0, 8 - RUN_BYTES))).view(np.uint64).ravel()
        sizes = pc.binary_length(shard["runs"]).to_numpy().astype(np.int64) // RUN_BYTES
        a, b = group_links(cell, Sets(runs, sizes, similarity))
        return pa.table({"a": content[a], "b": content[b]})

    return (cells.withColumn("shard", F.pmod("cell", F.lit(shards))).groupBy("shard").applyInArrow(link, "a long, b long"))


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the pieces in ``removed`` into runs of words that neither touch nor overlap."""
    for batch in batches:
        pieces, sizes = batch["removed"].flatten(), pc.list_value_length(batch["removed"]).to_numpy()
        first, n_words = (pc.struct_field(pieces, x).to_numpy().astype(np.int64) for x in ("first_word", "n_words"))
        # Each document gets a range of its own.
        base = np.repeat(np.arange(len(batch)), sizes) << 32
        order = np.argsort(first + base)
        first, end = (first + base)[order], np.maximum.accumulate((first + base + n_words)[order])
        new = np.flatnonzero(np.r_[True, first[1:] > end[:-1]][:len(first)])
        last = np.r_[new[1:], len(first)][:len(new)] - 1
        runs = pa.StructArray.from_arrays([pa.array((x & 0xFFFFFFFF).astype(np.int32)) for x in (first[new], end[last])],
                                          ["first_word", "end_word"])
        bounds = np.searchsorted(first[new], np.arange(len(batch) + 1) << 32).astype(np.int32)
        merged = pa.ListArray.from_arrays(pa.array(bounds), runs)
        yield batch.set_column(batch.schema.get_field_index("removed"), "removed", merged)


def shared_passages(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that share a passage with another: one row each.

    ``doc_id``, ``n_repeated`` (its pieces that another document has too),
    ``n_removed`` (those that an earlier document keeps), ``removed`` (where, as
    merged runs of words from ``first_word`` to before ``end_word``) and
    ``kept_in`` (the documents that keep them, itself included).  Every place
    of a piece counts, also where a document repeats it.  Documents without a
    shared passage have no row.  A passage of fewer than LONG words that is
    neither a paragraph nor a text of its own may be missed.  Null texts and
    rows without a doc_id have no pieces; rows that share a doc_id are one
    document.
    """
    n_bands = bands(similarity)
    found = stored(_find(docs, n_bands), "paragraphs")
    roots = connected_components(_links(docs, found, n_bands, similarity))
    classed = (found.select("doc_id", "first_word", "n_words", "content")
               .join(roots.withColumnRenamed("node", "content"), "content", "left")
               .select("doc_id", "first_word", "n_words", F.coalesce("root", "content").alias("component")))
    keepers = stored(classed.groupBy("component").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
                     .where("keeper < last").select("component", "keeper"), "shared-components")
    late = F.col("keeper") < F.col("doc_id")
    return (classed.join(keepers, "component").groupBy("doc_id")
            .agg(F.count("*").alias("n_repeated"), F.count_if(late).alias("n_removed"),
                 F.collect_list(F.when(late, F.struct("first_word", "n_words"))).alias("removed"),
                 F.array_sort(F.collect_set("keeper")).alias("kept_in"))
            .mapInArrow(_merge, "doc_id long, n_repeated long, n_removed long, "
                                "removed array<struct<first_word: int, end_word: int>>, kept_in array<long>"))
