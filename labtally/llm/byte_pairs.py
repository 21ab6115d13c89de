"""Byte-level BPE: texts to token ids and back.

Ranks come from a local file in tiktoken's format; the driver reads it once and
ships it to the workers (under a megabyte for a vocabulary of 50,000).  Long
texts are cut before encoding, but only where white space follows another
character: no match of the split pattern reaches across such a place, so the
ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.batches import chunks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 100_000
LONG_BLANK = 20_000
# White space as the split pattern understands it.
_BLANK_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANK)
_SAFE_CUT = re.compile(r"[!-~](?=[ \n])")


def rank_file(folder: str | None = None) -> str:
    """The default rank file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoder for the content of a rank file, without special tokens."""
    merges = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in merges})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters that encode as the whole does."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encode_text(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of the whole text.

    The pattern takes a run of white space whole, but for its last character
    where more text follows.  Very long runs overflow the pattern matcher's
    stack, so they skip it and are encoded as the one match they are.
    """
    if len(text) <= LONG_BLANK:
        return encoder.encode_ordinary(text)
    ids, start = [], 0
    for run in _BLANK_RUN.finditer(text):
        stop = run.end() - (run.end() < len(text))
        ids += (token for piece in pieces(text[start:run.start()]) for token in encoder.encode_ordinary(piece))
        ids += encoder._core_bpe.encode_single_piece(text[run.start():stop].encode())
        start = stop
    ids += (token for piece in pieces(text[start:]) for token in encoder.encode_ordinary(piece))
    return ids


def encode(docs: DataFrame, ranks: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text",
           decoded: bool = False) -> DataFrame:
    """``keep`` columns and ``token_ids`` (array of int) of every text; null encodes as empty.

    ``decoded`` adds the bytes the ids stand for, as ``decode`` returns them, to
    check the round trip without moving the ids twice.
    """
    with open(ranks, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    frame = docs.select(*keep, F.col(text).alias("_text"))
    schema = frame.drop("_text").withColumn("token_ids", F.array(F.lit(0)))
    if decoded:
        schema = schema.withColumn("decoded", F.lit(b""))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(content.value)
        for chunk in chunks(batches, "_text"):
            ids = [encode_text(encoder, x) for x in chunk["_text"].to_pylist()]
            out = {name: chunk[name] for name in keep} | {"token_ids": pa.array(ids, pa.list_(pa.int32()))}
            if decoded:
                out["decoded"] = pa.array(map(encoder.decode_bytes, ids), pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    return frame.mapInArrow(run, schema.schema)


def decode(tokens: DataFrame, ranks: str, keep: tuple[str, ...] = ("doc_id",), ids: str = "token_ids") -> DataFrame:
    """``keep`` columns and ``decoded``: the raw bytes of every row's ids, whole characters or not.

    Null ids decode to no bytes.  An id outside the vocabulary is an error.
    """
    with open(ranks, "rb") as file:
        content = tokens.sparkSession.sparkContext.broadcast(file.read())
    frame = tokens.select(*keep, F.col(ids).alias("_ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(content.value)
        for batch in batches:
            texts = [encoder.decode_bytes(x or []) for x in batch["_ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in keep}
                                             | {"decoded": pa.array(texts, pa.binary())})

    return frame.mapInArrow(run, frame.drop("_ids").withColumn("decoded", F.lit(b"")).schema)
