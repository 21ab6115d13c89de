"""Token counts that follow edits without encoding the whole text again.

A document keeps a segment tree over its pre-tokens: leaves of about
``LEAF_CHARS`` characters that begin and end where the split pattern always
does, each with its token count, and above them the sums of two nodes below.
An edit encodes the leaves it touches, and as many more as it takes to reach
such a place again, and corrects the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.batches import chunks
from labtally.llm.byte_pairs import encode_text, encoding, pieces

LEAF_CHARS = 1_000
EDIT = "array<struct<first: int, last: int, text: string>>"
# Mail addresses, network addresses and long keys, each with what stands in for it.
PERSONAL = [(re.compile(r"[\w.+-]+@[\w-]+\.[\w.-]*\w"), "<mail>"), (re.compile(r"\b\d{1,3}(?:\.\d{1,3}){3}\b"), "<address>"),
            (re.compile(r"\b[0-9a-f]{32,}\b"), "<key>")]


class CountTree:
    """Leaf lengths in characters and a heap of token counts: node i sums nodes 2i and 2i + 1."""

    def __init__(self, lengths: list[int], counts: list[int]):
        self.lengths, self.width = lengths, 1 << max(0, len(counts) - 1).bit_length()
        self.sums = [0] * self.width + counts + [0] * (self.width - len(counts))
        for i in range(self.width - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    @classmethod
    def of(cls, text: str, encoder: tiktoken.Encoding) -> CountTree:
        leaves = list(pieces(text, LEAF_CHARS))
        return cls([len(x) for x in leaves], [len(encode_text(encoder, x)) for x in leaves])

    @property
    def total(self) -> int:
        return self.sums[1]

    @property
    def counts(self) -> list[int]:
        return self.sums[self.width:self.width + len(self.lengths)]

    def _set(self, leaf: int, length: int, count: int) -> None:
        self.lengths[leaf] = length
        at, change = self.width + leaf, count - self.sums[self.width + leaf]
        while at:
            self.sums[at] += change
            at //= 2

    def edit(self, text: str, first: int, last: int, new: str, encoder: tiktoken.Encoding) -> tuple[str, int]:
        """Replace text[first:last]; returns the new text and how many characters were encoded.

        The region's tokens are booked on its first leaf; leaves merged into it stay with nothing.
        """
        left, begin = 0, 0
        while left < len(self.lengths) - 1 and begin + self.lengths[left] < first:
            begin += self.lengths[left]
            left += 1
        # The cut before this leaf holds only while the characters at both its sides stay.
        while left and first <= begin:
            left -= 1
            begin -= self.lengths[left]
        right, end = left, begin + self.lengths[left]
        while right < len(self.lengths) - 1 and (end <= last or not self.lengths[right + 1]):
            right += 1
            end += self.lengths[right]
        region = text[begin:first] + new + text[last:end]
        self._set(left, len(region), len(encode_text(encoder, region)))
        for leaf in range(left + 1, right + 1):
            self._set(leaf, 0, 0)
        return text[:first] + new + text[last:], len(region)


def personal_data(text: str) -> list[tuple[int, int, str]]:
    """Edits that replace personal data, none overlapping an earlier one."""
    found = sorted((x.start(), x.end(), stand_in) for pattern, stand_in in PERSONAL for x in pattern.finditer(text))
    edits: list[tuple[int, int, str]] = []
    for edit in found:
        if not edits or edit[0] >= edits[-1][1]:
            edits.append(edit)
    return edits


def build_trees(docs: DataFrame, ranks: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and each text's tree: ``lengths`` and ``counts`` of its leaves.  Null counts as empty."""
    with open(ranks, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    frame = docs.select(*keep, F.col("text").alias("_text"))
    whole = F.array(F.lit(0))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(content.value)
        for chunk in chunks(batches, "_text"):
            trees = [CountTree.of(text, encoder) for text in chunk["_text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({name: chunk[name] for name in keep} | {
                "lengths": pa.array([x.lengths for x in trees], pa.list_(pa.int32())),
                "counts": pa.array([x.counts for x in trees], pa.list_(pa.int32()))})

    return frame.mapInArrow(run, frame.drop("_text").withColumns({"lengths": whole, "counts": whole}).schema)


def recount(trees: DataFrame, ranks: str) -> DataFrame:
    """Token counts after edits.

    ``trees`` has ``doc_id``, the unedited ``text``, its tree, and ``edits``: an
    array of (first, last, text) in characters of the unedited text, in order
    and apart from each other; null is none.  Returns ``doc_id``, ``n_before``,
    ``n_edits``, ``n_tokens`` after, ``n_encoded`` (characters encoded again)
    and the new tree.
    """
    with open(ranks, "rb") as file:
        content = trees.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(content.value)
        for chunk in chunks(batches):
            out = []
            for text, lengths, counts, edits in zip(
                    *(chunk[x].to_pylist() for x in ("text", "lengths", "counts", "edits")), strict=True):
                tree = CountTree(lengths, counts)
                before, encoded = tree.total, 0
                for edit in reversed(edits or []):
                    text, more = tree.edit(text, edit["first"], edit["last"], edit["text"], encoder)
                    encoded += more
                out.append((before, len(edits or []), tree.total, encoded, tree.lengths, tree.counts))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int32())] * 2
            names = ("n_before", "n_edits", "n_tokens", "n_encoded", "lengths", "counts")
            yield pa.RecordBatch.from_pydict({"doc_id": chunk["doc_id"]} | {
                name: pa.array(column, kind) for name, column, kind in zip(names, zip(*out, strict=True), kinds, strict=True)})

    frame = trees.select("doc_id", "text", "lengths", "counts", F.col("edits").cast(EDIT))
    return frame.mapInArrow(run, "doc_id long, n_before long, n_edits long, n_tokens long, n_encoded long, "
                                 "lengths array<int>, counts array<int>")
