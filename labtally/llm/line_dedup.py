"""Dropping lines that other documents have too.

A line's key is the line without ASCII white space at its ends, A-Z lowered.
A key of at least ``min_chars`` characters found in two or more documents keeps
its lines only in the document with the smallest id.

Keys travel as 128-bit hashes.  They are spread over shards; each shard holds a
minimal perfect hash over its distinct keys and, at each key's number, a
fingerprint, the count of documents and the smallest document.  Documents are
gathered in blocks; a block asks each shard once for each of its distinct keys,
so a line that a third of all documents share costs one row a block and never
gathers its documents anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm import perfect_hash
from labtally.llm.batches import bound_batches, chunks
from labtally.llm.storage import stored

BLANKS = b" \t\n\x0b\x0c\r"
KEYS_PER_SHARD = 250_000
KEYS_PER_BLOCK = 1_000_000


def line_key(line: str, min_chars: int) -> bytes | None:
    """The 16-byte hash of a line's key; None for a short one."""
    key = line.encode().strip(BLANKS).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _halves(keys: bytes) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(keys, np.uint64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _blocks(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row a block: its (key, document) pairs in key order, packed."""

    def block(keys: list[bytes], owners: list[int]) -> pa.RecordBatch:
        high, low = _halves(b"".join(keys))
        ids = np.array(owners, np.int64)
        order = np.lexsort((ids, low, high))
        packed = [x[order].tobytes() for x in (high, low, ids)]
        return pa.RecordBatch.from_pydict(
            {"block": pa.array([xxhash.xxh3_128_hexdigest(b"".join(packed))]),
             "high": pa.array(packed[:1], pa.binary()), "low": pa.array(packed[1:2], pa.binary()),
             "docs": pa.array(packed[2:], pa.binary())})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners = [], []
        for chunk in chunks(batches):
            for doc, text in zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist(), strict=True):
                own = {line_key(line, min_chars) for line in text.split("\n")} - {None}
                keys += own
                owners += [doc] * len(own)
            if len(keys) >= KEYS_PER_BLOCK:
                yield block(keys, owners)
                keys, owners = [], []
        if keys:
            yield block(keys, owners)

    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(run, "block string, high binary, low binary, docs binary"))


def _questions(blocks: DataFrame, shards: int) -> DataFrame:
    """A row for each distinct key of each block, with the block's count and smallest document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            high, low = np.frombuffer(row["high"], np.uint64), np.frombuffer(row["low"], np.uint64)
            docs = np.frombuffer(row["docs"], np.int64)
            new = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
            starts = np.flatnonzero(new)
            yield pa.RecordBatch.from_pydict(
                {"shard": (high[starts] % np.uint64(shards)).astype(np.int32), "high": high[starts].view(np.int64),
                 "low": low[starts].view(np.int64), "block": pa.array([row["block"]] * len(starts)),
                 "first_doc": docs[starts],
                 "n_docs": np.add.reduceat(np.r_[True, new[1:] | (docs[1:] != docs[:-1])].astype(np.int64), starts)})

    return blocks.mapInArrow(run, "shard int, high long, low long, block string, first_doc long, n_docs long")


def line_index(questions: DataFrame) -> DataFrame:
    """One row a shard: the perfect hash and the arrays it numbers."""
    distinct = (questions.groupBy("shard", "high", "low")
                .agg(F.min("first_doc").alias("first_doc"), F.sum("n_docs").alias("n_docs")))

    def build(group: pa.Table) -> pa.Table:
        high, low, first, count = (group[x].to_numpy() for x in ("high", "low", "first_doc", "n_docs"))
        high, low = high.view(np.uint64), low.view(np.uint64)
        sizes, bits = perfect_hash.build(high, low)
        order = np.argsort(perfect_hash.numbers(high, low, sizes, bits))
        arrays = {"sizes": sizes, "bits": bits, "fingerprints": low[order], "counts": count[order],
                  "first_docs": first[order]}
        return pa.table({"shard": group["shard"][:1]}
                        | {name: pa.array([x.tobytes()], pa.binary()) for name, x in arrays.items()})

    return distinct.groupBy("shard").applyInArrow(
        build, "shard int, sizes binary, bits binary, fingerprints binary, counts binary, first_docs binary")


def _answers(questions: DataFrame, index: DataFrame) -> DataFrame:
    """The questions whose key two or more documents have, with the document that keeps it."""

    def probe(asked: pa.Table, shard: pa.Table) -> pa.Table:
        high, low = (asked[x].to_numpy().view(np.uint64) for x in ("high", "low"))
        row = shard.to_pylist()[0]
        read = lambda name, kind: np.frombuffer(row[name], kind)
        at = perfect_hash.numbers(high, low, read("sizes", np.int64), read("bits", np.uint8))
        known = (at >= 0) & (read("fingerprints", np.uint64)[at] == low) & (read("counts", np.int64)[at] > 1)
        return pa.table({"block": asked["block"].filter(pa.array(known)), "high": high[known].view(np.int64),
                         "low": low[known].view(np.int64), "first_doc": read("first_docs", np.int64)[at[known]]})

    return (questions.groupBy("shard").cogroup(index.groupBy("shard"))
            .applyInArrow(probe, "block string, high long, low long, first_doc long"))


def _drops(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """doc_id and the keys it loses, packed; a row for each document and block."""

    def hand_out(block: pa.Table, repeated: pa.Table) -> pa.Table:
        found = {"doc_id": [], "keys": []}
        if len(repeated) and len(block):
            row = block.to_pylist()[0]
            kind = [("high", np.uint64), ("low", np.uint64)]
            keys = np.rec.fromarrays([np.frombuffer(row[x], np.uint64) for x in ("high", "low")], dtype=kind)
            asked = np.rec.fromarrays([repeated[x].to_numpy().view(np.uint64) for x in ("high", "low")], dtype=kind)
            order = np.argsort(asked, order=("high", "low"))
            asked, first = asked[order], repeated["first_doc"].to_numpy()[order]
            # Both sides are in key order and hold the same distinct keys or fewer.
            _, number = np.unique(np.r_[keys, asked], return_inverse=True)
            keeper = np.full(number.max() + 1, -1)
            keeper[number[len(keys):]] = np.arange(len(asked))
            at, docs = keeper[number[:len(keys)]], np.frombuffer(row["docs"], np.int64)
            lost = (at >= 0) & (first[at] != docs)
            keys, docs = keys[lost], docs[lost]
            order = np.argsort(docs, kind="stable")
            keys, docs = keys[order], docs[order]
            starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]][:len(docs)])
            found = {"doc_id": docs[starts], "keys": [x.tobytes() for x in np.split(keys, starts[1:])][:len(starts)]}
        return pa.table({"doc_id": pa.array(found["doc_id"], pa.int64()), "keys": pa.array(found["keys"], pa.binary())})

    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(hand_out, "doc_id long, keys binary"))


def drop_repeated_lines(docs: DataFrame, keep: tuple[str, ...] = (), min_chars: int = 10) -> DataFrame:
    """``doc_id``, ``keep`` columns, ``text`` without the lines it loses, ``n_lines`` before and ``n_dropped``.

    One row for each row of ``docs``, in which ``doc_id`` is a whole number.  A
    null text counts as one empty line and comes back empty.  Rows that share a
    doc_id are one document; a row without one keeps all its lines and does not
    count for others.
    """
    bound_batches(docs.sparkSession)
    blocks = stored(_blocks(docs, min_chars), "line-blocks")
    total = blocks.agg(F.sum(F.length("docs") / 8)).first()[0] or 0
    questions = stored(_questions(blocks, 1 + int(total) // KEYS_PER_SHARD), "line-keys")
    index = stored(line_index(questions), "line-index")
    # Stored, so that handing out keys and rewriting texts never share a task's memory.
    drops = (stored(_drops(blocks, _answers(questions, index)), "lost-lines")
             .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("keys").alias("_keys")))
    frame = docs.select("doc_id", *keep, F.col("text"))
    schema = frame.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts, before, dropped = [], [], []
            for text, packed in zip(chunk["text"].to_pylist(), chunk["_keys"].to_pylist(), strict=True):
                lines = text.split("\n")
                before.append(len(lines))
                if packed:
                    lost = {x[i:i + 16] for x in packed for i in range(0, len(x), 16)}
                    lines = [line for line in lines if line_key(line, min_chars) not in lost]
                    text = "\n".join(lines)
                texts.append(text)
                dropped.append(before[-1] - len(lines))
            yield pa.RecordBatch.from_pydict(
                {name: chunk[name] for name in ("doc_id", *keep)}
                | {"text": pa.array(texts, pa.string()), "n_lines": before, "n_dropped": dropped})

    return (frame.join(drops, frame["doc_id"] == drops["_doc"], "left").drop("_doc")
            .mapInArrow(rewrite, schema))
