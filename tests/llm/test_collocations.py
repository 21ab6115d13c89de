"""Phrase mining on small made-up texts, against a version that counts everything in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from labtally.llm import collocations

DRAW = random.Random(11)


def some_text() -> str:
    parts = []
    for _ in range(DRAW.randrange(1, 60)):
        parts.append(DRAW.choice(["New York City", "new york", "the", "the", "a", "of the", "É", "ab\x01", "The  end"]))
        parts.append(DRAW.choice([" ", " ", " ", "\t", ", ", ".", "\n", "\x85 "]))
    return "".join(parts)


# Made up: common phrases, blanks, breaks, control characters, missing texts and languages, and repeated rows.
ROWS = [(DRAW.choice(["en", "en", "de", None]), some_text()) for _ in range(300)]
ROWS += [("en", None), ("en", ""), ("xx", "one two three"), (None, " ., "), ("en", "the " * 5_000), ("en", "and on and on " * 900)] + ROWS[:40]


def counted(rows, least: int, best: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        small = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1))
    found = {x: a for x, a in counts.items() if len(x[1]) > 1 and a >= least}
    gone = {(lang, x[i:j]) for (lang, x), a in found.items() for i in range(len(x)) for j in range(i + 2, len(x) + 1)
            if (i, j) != (0, len(x)) and 100 * a >= 80 * counts[lang, x[i:j]]}
    result = []
    for lang in {x for x, _ in found}:
        rows = []
        for (other, x), a in found.items():
            if other != lang or (lang, x) in gone:
                continue
            cuts = [(2_000_000 * a // (counts[lang, x[:k]] + counts[lang, x[k:]]), k) for k in range(1, len(x))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(x).encode(), counts[lang, x[:k]], counts[lang, x[k:]]))
        result += [(lang, i, x.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, x, left, right) in enumerate(sorted(rows)[:best], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 1, "x") for row in ROWS], "lang string, text string, n int, phrase string").repartition(7)


@pytest.mark.parametrize("best", [5, 2_000])
def test_equals_plain_counting(docs, best):
    assert sorted(map(tuple, collocations.collocations(docs, best=best).collect())) == counted(ROWS, 30, best)


def test_windows_of_frequent_words_are_spread(docs, monkeypatch):
    # With such small groups nearly every word counts as frequent, so phrases are summed from several groups.
    monkeypatch.setattr(collocations, "WINDOWS_PER_GROUP", 200)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 2_000)
    assert sorted(map(tuple, collocations.collocations(docs, least=3).collect())) == counted(ROWS, 3, 2_000)


def test_no_documents(docs):
    assert collocations.collocations(docs.where("false")).collect() == []
