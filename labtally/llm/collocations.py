"""Finds word sequences that stand together more often than their parts do apart.

Phrases are counted the way large n-gram models are estimated.  Only the
windows that start at each word are counted, in sorted runs; the count of every
shorter phrase is the sum over the windows that begin with it.  What is frequent
then forms one stream of counts, which is merge-joined with itself twice: in the
order of first parts and in the order of last parts.  The two joins give the
counts on both sides of every cut, and tell which phrase a longer one absorbs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.batches import chunks
from labtally.llm.storage import stored

LONGEST = 4
CHUNK_BYTES = 8 << 20
WINDOWS_PER_GROUP = 1_000_000  # about 100 MB in a worker

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(_BREAKS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"." * len(_BREAKS) + b" abcdefghijklmnopqrstuvwxyz")
_WORDS = [f"word{i}" for i in range(LONGEST)]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts as numbers, -1 where a piece ends, and the words in byte order."""
    joined = ".".join(texts.to_pylist()).encode().translate(_CLEAN).replace(b".", b" . ")
    found = pa.array(joined.split() + [b"."], pa.binary()).dictionary_encode()
    order = pc.sort_indices(found.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    words = found.dictionary.take(pa.array(order))
    ids = rank[found.indices.to_numpy()]
    return np.where(ids == words.index(b".").as_py(), -1, ids), words.cast(pa.string())


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    for batch in chunks(batches, limit=CHUNK_BYTES):
        for lang in pc.unique(batch["lang"]).to_pylist():
            yield lang, *_tokens(batch["text"].filter(pc.equal(batch["lang"], lang)))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, ids, words in _by_language(batches):
        counts = np.bincount(ids[ids >= 0], minlength=len(words))
        used = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.repeat(lang, len(used)), "phrase": words.take(pa.array(used)), "n": counts[used]})


def _windows(ids: np.ndarray) -> pa.Table:
    """Each different window of 2 to LONGEST words with its count; -1 stands after a piece's end."""
    padded = np.concatenate([ids, np.full(LONGEST, -1)])
    columns = [ids]
    for i in range(1, LONGEST):
        columns.append(np.where(columns[-1] < 0, -1, padded[i:i + len(ids)]))
    two = columns[1] >= 0
    table = pa.table({name: column[two] for name, column in zip(_WORDS, columns, strict=True)})
    return table.group_by(_WORDS, use_threads=False).aggregate([([], "count_all")])


def _runs(groups: int, frequent: dict[str, list[str]]):
    """Counts windows and deals them to groups, each group's windows as one sorted, compressed run.

    A window goes by its first two words.  Where both are frequent it goes by
    its third as well, and so on, for too many different windows may begin alike.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words in _by_language(batches):
            found = _windows(ids)
            if not len(found):
                continue
            own = np.array([xxhash.xxh64_intdigest(word) for word in words.to_pylist()] + [0], np.uint64)
            busy = np.append(pc.is_in(words, pa.array(frequent.get(lang, ()), pa.string())).to_numpy(zero_copy_only=False), False)
            columns = [found[name].to_numpy() for name in _WORDS]
            mixed, alike = own[columns[0]], busy[columns[0]]
            for i, column in enumerate(columns[1:], 1):
                mixed = np.where(alike | (i == 1), (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + own[column], mixed)
                alike = alike & busy[column]
            group = (mixed >> np.uint64(32)).astype(np.int64) % groups
            order = np.lexsort((*reversed(columns), group))
            texts = {name: words.take(pa.array(column[order], mask=column[order] < 0)) for name, column in zip(_WORDS, columns, strict=True)}
            run = pa.record_batch(texts | {"n": found["count_all"].to_numpy()[order]})
            numbers, starts = np.unique(group[order], return_index=True)
            ends = np.append(starts[1:], len(run))
            packed = [_pack(run.slice(a, b - a)) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.record_batch({"lang": pa.repeat(lang, len(packed)), "group": numbers, "run": pa.array(packed, pa.binary())})
    return count


def _pack(run: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, run.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(run)
    return sink.getvalue().to_pybytes()


def _phrases(least: int, frequent: dict[str, list[str]]):
    """Sums a group's runs into phrases of 2 to LONGEST words, leaving out those with fewer than ``least``.

    Phrases of frequent words alone may have windows in other groups, so they stay whatever their count.
    """
    def total(group: pa.Table) -> pa.Table:
        lang = group["lang"][0].as_py()
        busy = pa.array(frequent.get(lang, ()), pa.string())
        rows = pa.concat_tables([pa.ipc.open_stream(run.as_buffer()).read_all() for run in group["run"]])
        phrases, counts = [], []
        for size in range(2, LONGEST + 1):
            names = _WORDS[:size]
            rows = rows.filter(pc.is_valid(rows[names[-1]]))
            sums = rows.group_by(names, use_threads=False).aggregate([("n", "sum")])
            spread = pc.is_in(sums[names[0]], busy)
            for name in names[1:]:
                spread = pc.and_(spread, pc.is_in(sums[name], busy))
            sums = sums.filter(pc.or_(spread, pc.greater_equal(sums["n_sum"], least)))
            phrases.append(pc.binary_join_element_wise(*[sums[name] for name in names], " "))
            counts.append(sums["n_sum"])
            # A phrase is at most as frequent as its beginning.
            rows = rows.join(sums.select(names), names, join_type="left semi", use_threads=False)
        found = pa.chunked_array([c for x in phrases for c in x.chunks], pa.string())
        return pa.table({"lang": pa.repeat(lang, len(found)), "phrase": found,
                         "n": pa.chunked_array([c for x in counts for c in x.chunks], pa.int64())})
    return total


def phrase_counts(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase`` and ``n`` of every phrase of 1 to 4 words with at least ``least`` occurrences,
    and ``lang`` and ``total``, its number of words.

    Pieces end at ``. , ; : ! ?`` and line breaks, words at blanks and tabs, and
    A to Z count as small letters.  Null texts are empty; a null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "lang string, phrase string, n long"
    words = stored(texts.mapInArrow(_count_words, schema).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    groups = 1 + (words.agg(F.sum("n")).first()[0] or 0) // WINDOWS_PER_GROUP
    # At most as many words as there are groups.
    busy: dict[str, list[str]] = {}
    for lang, word in words.where(F.col("n") >= WINDOWS_PER_GROUP).select("lang", "phrase").collect():
        busy.setdefault(lang, []).append(word)
    runs = texts.mapInArrow(_runs(groups, busy), "lang string, group long, run binary")
    longer = (runs.groupBy("lang", "group").applyInArrow(_phrases(least, busy), schema)
              .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    return stored(words.union(longer).where(F.col("n") >= least), "phrase-counts"), totals


def collocations(docs: DataFrame, least: int = 30, absorbed_percent: int = 80, scale: int = 2_000_000,
                 best: int = 2_000) -> DataFrame:
    """Each language's ``best`` phrases of 2 to 4 words.

    A phrase is cut into two parts where that scores lowest: ``scale`` times its
    count ``a`` over the sum of its parts' counts ``l`` and ``r``, rounded down;
    ties go to the first cut.  Phrases that are part of a longer one with at
    least ``absorbed_percent`` of their count are left out.  ``rank`` follows
    score, count and the phrase's bytes; ``n`` is the language's number of words.
    """
    counts, totals = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    cuts = (counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))
            .where("size > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "size", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("first"),
                    F.array_join(F.slice("words", F.col("cut") + 1, F.col("size")), " ").alias("rest")))
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = stored(cuts.join(firsts.hint("merge"), ["lang", "first"]).join(rests.hint("merge"), ["lang", "rest"]), "phrase-cuts")

    def wide(name: str) -> Column:
        return F.col(name).cast("decimal(20,0)")

    # A part without its last or first word has every count that a longer phrase around it has, or more.
    whole = [cuts.where((F.col("size") > 2) & at & (wide("a") * 100 >= wide(part_count) * absorbed_percent))
             .select("lang", F.col(part).alias("phrase"))
             for at, part, part_count in ((F.col("cut") == F.col("size") - 1, "first", "l"), (F.col("cut") == 1, "rest", "r"))]
    scored = cuts.withColumn("score", F.expr(f"cast({scale} as decimal(17,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)"))
    lowest = (scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("lowest"))
              .select("lang", "phrase", "lowest.*").join(whole[0].union(whole[1]).hint("merge"), ["lang", "phrase"], "left_anti"))
    # The best of each part first, so that no task ranks all phrases of a language.
    parts = 1 + int((counts.count() / best) ** 0.5)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))], ["lang"]):
        lowest = lowest.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= best)
    return (lowest
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
