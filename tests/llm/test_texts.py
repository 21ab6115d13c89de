"""Corpus operations on small made-up texts, against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from labtally.llm import (
    byte_pairs,
    line_dedup,
    paragraphs,
    quality,
    simhash,
    substrings,
    token_counts,
    top_k,
    toxicity,
    word_index,
)

DRAW = random.Random(4)


def words(n: int) -> str:
    return " ".join(f"w{DRAW.randrange(10**6)}" for _ in range(n))


BASE = words(300)
# Made up: copies, edits, repeated lines, odd white space, periodic, long, empty and null texts.
ROWS = [(0, BASE), (1, BASE), (2, BASE.replace("w", "W", 3)), (3, words(20) + " " + BASE[400:1100] + " " + words(30)),
        (4, None), (5, ""), (6, "a " * 400), (7, "x" * 30_000), (8, "A line both have\n\nown line of eight\nshort"),
        (9, " a LINE both have\t\nown line of nine\nshort"), (10, "é" * 250 + BASE[:333]), (11, words(5)), (12, " \n\t"),
        (12, "a row that repeats the id before"), (None, "A line both have")]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns bear names that the operations use themselves.
    return spark.createDataFrame([(i, t, 1, "x") for i, t in ROWS], "doc_id long, text string, n_lines int, block string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def rows(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=str)


def test_every_operation_takes_empty_tables(none, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    for frame in (line_dedup.drop_repeated_lines(none), simhash.near_duplicates(none), substrings.remove_repeated(none),
                  paragraphs.shared_passages(none), word_index.contamination(none, items),
                  byte_pairs.encode(none, byte_pairs.rank_file())):
        assert frame.collect() == []


def test_repeated_lines_stay_in_the_first_document(docs):
    got = {r["text"] for r in line_dedup.drop_repeated_lines(docs).where("doc_id in (8, 9)").collect()}
    assert got == {"A line both have\n\nown line of eight\nshort", "own line of nine\nshort"}
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.count() == len(ROWS)
    assert kept.where("doc_id is null").first()["n_dropped"] == 0


def test_token_ids_decode_to_the_text(docs):
    encoder = byte_pairs.encoding(open(byte_pairs.rank_file(), "rb").read())
    tokens = byte_pairs.encode(docs, byte_pairs.rank_file(), decoded=True)
    got = [(r["doc_id"], list(r["token_ids"]), bytes(r["decoded"])) for r in tokens.collect()]
    want = [(i, encoder.encode_ordinary(t or ""), (t or "").encode()) for i, t in ROWS]
    assert sorted(got, key=str) == sorted(want, key=str)
    again = byte_pairs.decode(tokens, byte_pairs.rank_file()).collect()
    assert sorted(bytes(r["decoded"]) for r in again) == sorted(x[2] for x in want)


def test_very_long_texts_encode_as_a_whole():
    encoder = byte_pairs.encoding(open(byte_pairs.rank_file(), "rb").read())
    text = "it's 12 words,  é\n" * 12_000
    assert byte_pairs.encode_text(encoder, text) == encoder.encode_ordinary(text)
    blank = "x" + " " * 300_000 + "y"
    assert encoder.decode(byte_pairs.encode_text(encoder, blank)) == blank


def test_edited_counts_equal_a_new_count(monkeypatch):
    encoder = byte_pairs.encoding(open(byte_pairs.rank_file(), "rb").read())
    for leaf in (3, 10, 40):
        monkeypatch.setattr(token_counts, "LEAF_CHARS", leaf)
        for _ in range(200):
            text = "".join(DRAW.choice("ab'st 12 \n.,é") for _ in range(DRAW.randrange(150)))
            tree = token_counts.CountTree.of(text, encoder)
            for _ in range(3):
                first = DRAW.randint(0, len(text))
                last = DRAW.randint(first, min(len(text), first + 9))
                text, _ = tree.edit(text, first, last, DRAW.choice(["", "s", " x", "'s\n", "12"]), encoder)
                assert tree.total == len(encoder.encode_ordinary(text))


def brute_spans(length: int) -> list[tuple]:
    texts = [(i, (t or "").encode()) for i, t in ROWS]
    seen = Counter(t[p:p + length] for _, t in texts for p in range(len(t) - length + 1))
    out = []
    for doc, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - length + 1):
            if seen[text[p:p + length]] > 1:
                gone[p:p + length] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        out.append((doc, len(text), int(gone.sum()),
                    int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [3, 8, 13, 40])
def test_suffix_sort(length):
    """Made up: few letters and a repeated passage, so suffixes agree for long."""
    draw = np.random.default_rng(length)
    text = draw.integers(97, 99, 600).astype(np.uint8).tobytes() + b"abab" * 40
    data = np.frombuffer(text + text[100:300], np.uint8)
    suffixes, head = np.arange(len(data) - length + 1), lambda i: data[i:i + length].tobytes()
    buckets = np.sort(draw.integers(0, 3, len(suffixes)))
    want = [i for b in range(3) for i in sorted(suffixes[buckets == b], key=head)]
    assert substrings.sort_suffixes(data, suffixes, buckets, length).tolist() == want
    seen = Counter(map(head, suffixes))
    found = substrings.repeated_suffixes(data, suffixes, np.zeros(len(suffixes), np.int64), length)
    assert found.tolist() == [i for i in suffixes if seen[head(i)] > 1]


@pytest.mark.parametrize("per_shard", [3, 20_000])
def test_repeated_substrings(docs, monkeypatch, per_shard):
    monkeypatch.setattr(substrings, "RUNS_PER_SHARD", per_shard)
    got = substrings.remove_repeated(docs).selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256)")
    assert rows(got) == brute_spans(200)


@pytest.mark.parametrize("blocks", [7, 9])
def test_near_duplicates_equal_all_pairs(docs, monkeypatch, blocks):
    monkeypatch.setattr(simhash, "block_count", lambda *_: blocks)
    prints = {}
    for i, (_, text) in enumerate(ROWS):
        own = (text or "").encode().lower().split()
        runs = [b" ".join(own[k:k + 4]) for k in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if bin(prints[a] ^ prints[b]).count("1") <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    want = [(ROWS[i][0], prints[i] - (prints[i] >> 63 << 64),
             min((ROWS[x][0] for x in group[i] if ROWS[x][0] is not None), default=None)) for i in prints]
    assert rows(simhash.near_duplicates(docs)) == sorted(want, key=str)


def test_large_fingerprint_groups_are_connected_like_small_ones():
    base = np.uint64(DRAW.getrandbits(64))
    near = np.array([base ^ np.uint64(1 << DRAW.randrange(64) | 1 << DRAW.randrange(64)) for _ in range(40)], np.uint64)
    far = np.array([DRAW.getrandbits(64) for _ in range(10)], np.uint64)
    prints = np.r_[near, far]
    table = np.bitwise_count(prints[:, None] ^ simhash.PIVOTS).astype(np.int8)
    a, b = simhash.group_links(np.zeros(50, np.int64), prints, table, 4)
    assert set(a.tolist()) | set(b.tolist()) == set(range(40)) and len(a) == 39


def test_stored_pivot_distances_are_hamming_distances(spark):
    prints = np.array([0, 2**64 - 1, DRAW.getrandbits(64), int(simhash.PIVOTS[3]), ~int(simhash.PIVOTS[7]) % 2**64], np.uint64)
    frame = spark.createDataFrame([(x,) for x in prints.view(np.int64).tolist()], "fingerprint long")
    got = [row[0] for row in frame.select(simhash.pivot_distances(frame.fingerprint)).collect()]
    assert (np.array(got).view(np.int8).reshape(-1, 8) == np.bitwise_count(prints[:, None] ^ simhash.PIVOTS)).all()


def test_shared_bits_outnumber_fingerprints():
    assert simhash.block_count(0, 4) == simhash.block_count(10**8, 4) == 7
    for count in (10**9, 10**11, 10**13):
        blocks = simhash.block_count(count, 4)
        assert 2 ** (64 * (blocks - 4) // blocks) >= count


def test_contamination_equals_brute_force(docs, spark):
    items = [(1, BASE[:400]), (2, words(12)), (3, "own line of EIGHT"), (4, None), (5, " .")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        own = word.findall((text or "").lower())
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k:k + 10])].add(item)
    want = []
    for doc, text in ROWS:
        own, hit, found = word.findall((text or "").lower()), set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names
        want.append((doc, len(own), len(hit), sorted(found)))
    got = word_index.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert rows(got.selectExpr("doc_id", "n_words", "n_hit", "array_sort(item_ids)")) == sorted(want, key=str)


def test_proximity_search_allows_words_out_of_place(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "two one three four"), (3, "one x x x two three four")],
                                 "doc_id long, text string")
    item = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    index = word_index.build_index(docs)
    ids = word_index.indexed_documents(index)
    found = lambda slop: {r["doc_id"] for r in word_index.search(index, item, slop=slop).join(ids, ["segment", "slot"]).collect()}
    assert found(0) == {1} and found(1) == {1, 2}


def shared(spark, texts: list[str]) -> dict[int, tuple]:
    """What each document loses, and the documents that keep it."""
    got = paragraphs.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {r["doc_id"]: ([tuple(x) for x in r["removed"]], r["kept_in"]) for r in got.collect()}


def test_short_texts_and_paragraphs_are_shared_passages(spark):
    short, line, brief = words(12), words(30), words(3)
    got = shared(spark, [short, short, f"{words(70)}\n{line}\n{words(70)}", f"{words(9)}\n{line}", brief, f"{words(60)}\n{brief}"])
    assert got == {0: ([], [0]), 1: ([(0, 12)], [0]), 2: ([], [2]), 3: ([(9, 39)], [2]), 4: ([], [4]), 5: ([(60, 63)], [4])}


def test_similarity_is_that_of_whole_paragraphs(spark):
    # Made up: each pair differs in one word of 60, a similarity of 0.84.
    draw = random.Random(1)
    drawn = [[f"w{draw.randrange(10**6)}" for _ in range(60)] for _ in range(10)]
    edited = [" ".join([*x[:30], "edited", *x[31:]]) for x in drawn]
    got = shared(spark, [" ".join(x) for x in drawn] + [f"{words(55)}\n{x}\n{words(55)}" for x in edited])
    assert all(got[i] == ([], [i]) for i in range(10))
    assert all(got[10 + i][1] == [i] and any(a <= 55 and b >= 115 for a, b in got[10 + i][0]) for i in range(10))


def test_links_connect_all_similar_sets():
    draw = np.random.default_rng(5)
    held = [np.unique(draw.integers(0, 14, draw.integers(1, 30))) for _ in range(300)]
    groups = np.sort(draw.integers(0, 40, 300) ** 2 // 60)
    sets = paragraphs.Sets(np.concatenate(held).astype(np.uint64), np.array([len(x) for x in held]), 0.8)

    def components(links) -> list[int]:
        root = list(range(300))
        for a, b in links:
            root = [min(root[a], root[b]) if x in (root[a], root[b]) else x for x in root]
        return root

    alike = lambda a, b: len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b))
    want = [(a, b) for a in range(300) for b in range(a) if groups[a] == groups[b] and alike(held[a], held[b])]
    assert components(zip(*paragraphs.group_links(groups, sets), strict=True)) == components(want)


def test_every_copy_of_a_shared_passage_is_removed(spark):
    passage = words(30)
    got = shared(spark, [f"{words(60)}\n{passage}", "\n".join([passage, words(60), passage, words(70), passage])])
    assert got == {0: ([], [0]), 1: ([(0, 30), (90, 120), (190, 220)], [0])}


def test_best_vectors_equal_sorting_all(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, draw.integers(-9, 9, 6).tolist()) for i in range(500)] + [(900, None), (901, [1, None]), (None, [1] * 6)]
    frame = spark.createDataFrame(vectors, "id long, vector array<long>")
    got = rows(top_k.nearest(frame, frame.where("id % 50 = 0"), 5))
    held, want = np.array([v for _, v in vectors[:500]]), []
    for query in range(0, 500, 50):
        scores = held @ held[query]
        best = [i for i in np.lexsort((np.arange(500), -scores)).tolist() if i != query][:5]
        want += [(query, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)]
    assert got == sorted(want, key=str)


def test_segments_equal_the_recursive_definition():
    def recursive(scores, first=0):
        best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
                   default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return [*recursive(scores[:a], first), (first + a, first + b), *recursive(scores[b:], first + b)]

    for _ in range(200):
        scores = [DRAW.choice([-0.371, 2.03, 1.117, -0.371, -0.371]) for _ in range(12)]
        told = toxicity.segments([(i, s) for i, s in enumerate(scores) if s > 0], -0.371)
        assert [(a, b) for a, b, _ in told] == recursive(scores)


def test_models_hold_up_on_unseen_texts(spark):
    # Made-up labels: texts with two marked words are toxic; shouted texts are poor.
    def sample(first: int) -> list[tuple]:
        plain = [f"the of and {words(40)}" for _ in range(150)]
        return [(first + i, f"{t[:80]} vile {t[80:]} rotten" if i % 3 == 0 else t, int(i % 3 == 0)) for i, t in enumerate(plain)]

    train = spark.createDataFrame(sample(0), "doc_id long, text string, label int")
    test = spark.createDataFrame([*sample(1000), (5000, None, 0), (5001, "", 0)], train.schema)
    found = toxicity.score(test, toxicity.fit(train)).join(test, "doc_id")
    assert found.where("(score >= 0.5) = (label = 1)").count() == 152
    shout = lambda frame: frame.selectExpr("doc_id", "if(label = 1, text, replace(upper(text), ' ', '!! ')) as text", "label")
    found = quality.score(shout(test), quality.fit(shout(train))).join(test, "doc_id").where("doc_id < 5000")
    assert found.where("(score >= 0.5) = (label = 1)").count() >= 145


def test_copies_of_training_texts_change_no_word_score(spark):
    # Made up: a toxic text full of words of its own, copied many times, with a word changed here and there.
    plain = [(f"the of and {words(40)}", 0) for _ in range(200)] + [(f"{words(20)} vile {words(20)} rotten", 1) for _ in range(40)]
    odd = words(60).split()
    copies = [(" ".join(w if DRAW.random() > 0.01 else "other" for w in odd), 1) for _ in range(300)]
    frame = lambda rows: spark.createDataFrame(rows, "text string, label int")
    once, _ = toxicity.word_scores(frame(plain))
    assert set(once) == {"vile", "rotten"}
    assert toxicity.word_scores(frame(plain * 10))[0] == once
    assert not set(odd) & set(toxicity.word_scores(frame(plain + copies))[0])
    assert toxicity.word_scores(frame(plain).where("false"))[0] == {}
