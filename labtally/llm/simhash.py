"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``distance`` bits are linked.  Candidates
share the bits of some ``agreeing`` of ``blocks`` equal blocks, which any two
linked fingerprints do as long as blocks - distance >= agreeing.  Every distinct
fingerprint is stored with its Hamming distances to reference fingerprints
(pivots).  They discard every pair of candidates whose distances to some pivot
differ by more than the limit, since the triangle inequality then rules the pair
out; the bits of the others are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.batches import chunks
from labtally.llm.components import connected_components
from labtally.llm.storage import stored

SEED = 42
PIVOTS = np.random.default_rng(1).integers(0, 2**64, 8, np.uint64)  # their distances fill the eight bytes of a long
CELL = 16_384
ROWS_PER_SHARD = 200_000
SMALL = 8


def fingerprint(text: str, shingle: int = 4) -> int:
    """The text's 64-bit SimHash as a signed integer; 0 without words.

    Words are runs of anything but ASCII white space, A-Z lowered.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(x) + 1 for x in words])
    starts, last = np.r_[0, ends[:-1]], min(shingle, len(words)) - 1
    hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED)
                       for a, b in zip(starts.tolist(), (ends[last:] - 1).tolist(), strict=False)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    counts = np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(bits)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed long) of every row; a null text has no words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            values = [fingerprint(x, shingle) for x in chunk["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": chunk["doc_id"], "fingerprint": pa.array(values, pa.int64())})

    frame = docs.select(F.col("doc_id").cast("long"), "text")
    return frame.mapInArrow(run, "doc_id long, fingerprint long")


def pivot_distances(fingerprint: Column) -> Column:
    """The Hamming distances of a fingerprint to all pivots, one byte each."""
    bytes_ = [F.shiftleft(F.bit_count(fingerprint.bitwiseXOR(F.lit(pivot))).cast("long"), 8 * i)
              for i, pivot in enumerate(PIVOTS.view(np.int64).tolist())]
    return reduce(Column.bitwiseOR, bytes_)


def _survivors(prints: np.ndarray, table: np.ndarray, left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs of rows are within ``distance``: the largest difference to a pivot first, then the bits."""
    near = np.flatnonzero(np.abs(table[left] - table[right]).max(axis=1) <= distance)
    return near[np.bitwise_count(prints[left[near]] ^ prints[right[near]]) <= distance]


def _spanning(prints: np.ndarray, table: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of links that connect what is connected in one large group, fewer than its size."""
    open_, links = np.arange(len(prints)), []
    while len(open_):
        seed, open_ = open_[0], open_[1:]
        frontier = np.array([seed])
        while len(frontier) and len(open_):
            now, frontier = frontier[:64], frontier[64:]
            near = np.ones((len(now), len(open_)), bool)
            for to_pivot in table.T:
                near &= np.abs(to_pivot[now][:, None] - to_pivot[open_]) <= distance
            i, j = np.nonzero(near)
            real = np.bitwise_count(prints[now[i]] ^ prints[open_[j]]) <= distance
            reached = np.unique(j[real])
            links.append(np.stack([np.full(len(reached), seed), open_[reached]]))
            frontier = np.r_[frontier, open_[reached]]
            open_ = np.delete(open_, reached)
    return tuple(np.concatenate([np.empty((2, 0), np.int64), *links], axis=1))


def group_links(groups: np.ndarray, prints: np.ndarray, table: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked rows that connect each group's components.

    Rows are in group order; ``table`` holds each row's distances to the pivots.
    """
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]][:len(groups)])
    sizes = np.diff(np.r_[starts, len(groups)])
    small, found = np.flatnonzero(np.repeat(sizes, sizes) <= SMALL), []
    for step in range(1, SMALL):
        left = small[small + step < len(groups)]
        left = left[groups[left] == groups[left + step]]
        left = left[_survivors(prints, table, left, left + step, distance)]
        found.append(np.stack([left, left + step]))
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL], strict=True):
        own = slice(start, start + size)
        found.append(np.stack(_spanning(prints[own], table[own], distance)) + start)
    return tuple(np.concatenate(found, axis=1))


def block_count(fingerprints: int, distance: int) -> int:
    """Into how many blocks to cut so many distinct fingerprints.

    More blocks make the shared part longer.  It gets long enough to tell more
    values apart than there are fingerprints, so that groups of candidates do
    not grow with the corpus.
    """
    blocks = distance + 3
    while 2 ** (64 * (blocks - distance) // blocks) < fingerprints:
        blocks += 1
    return blocks


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """(a, b) links between ``node`` values whose distinct ``fingerprint`` values are within ``distance``.

    ``pivots`` holds the ``pivot_distances`` of each.  The links connect exactly what all such pairs would.  A group of candidates too
    large for one task is cut into parts, and each two parts meet in a cell.
    """
    blocks = block_count(prints.count(), distance)
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(bits, blocks - distance)]
    signed = [mask - (mask >> 63 << 64) for mask in masks]
    keys = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed])).alias("mask", "shared"))
    crowded = stored(keys.groupBy("mask", "shared").agg(F.count("*").alias("size")).where("size > 1"), "crowded")
    rows = crowded.agg(F.sum(F.col("size") * F.ceil(F.col("size") / CELL))).first()[0] or 0
    parts = F.ceil(F.col("size") / CELL)
    part = F.pmod(F.xxhash64("fingerprint"), parts)
    # Most keys meet no other, so nodes and pivot distances join only those that do.
    cells = (keys.join(crowded, ["mask", "shared"]).join(prints, "fingerprint")
             .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("node", "fingerprint", "pivots", F.xxhash64(
                 "mask", "shared", F.least("part", "other"), F.greatest("part", "other")).alias("cell")))
    shards = 1 + int(rows) // ROWS_PER_SHARD

    def link(shard: pa.Table) -> pa.Table:
        cell, node, value, pivots = (shard[x].to_numpy() for x in ("cell", "node", "fingerprint", "pivots"))
        order = np.argsort(cell)
        table = pivots[order].view(np.int8).reshape(-1, len(PIVOTS))
        a, b = group_links(cell[order], value[order].view(np.uint64), table, distance)
        return pa.table({"a": node[order][a], "b": node[order][b]})

    return (cells.withColumn("shard", F.pmod("cell", F.lit(shards))).groupBy("shard")
            .applyInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest doc_id that links lead to.

    One row for each row of ``docs``, in which doc_id is a whole number.  Texts
    without words share fingerprint 0.  A row without a doc_id belongs to the
    component of its fingerprint, null if only such rows make it up.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
                      .withColumn("pivots", pivot_distances(F.col("fingerprint"))), "distinct-fingerprints")
    roots = connected_components(links(distinct.where("node is not null"), distance))
    known = stored(distinct.join(roots, "node", "left")
                   .select("fingerprint", F.coalesce("root", "node").alias("component_id")), "fingerprint-components")
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")
