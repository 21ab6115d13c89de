"""Hard negatives of small made-up vectors, against comparing every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from labtally.llm import hard_negatives

SCHEMA = "id long, vector array<long>, label int, score string"


def vectors(count: int, draw: random.Random, size: int) -> list[tuple]:
    # Made up: a few directions with noise, so that scores tie and some boxes can be passed over.
    middles = [[draw.randrange(-size, size + 1) for _ in range(6)] for _ in range(5)]
    return [(i, [x + draw.randrange(-2, 3) for x in draw.choice(middles)], draw.randrange(3), "x") for i in range(count)]


def compared(rows: list[tuple]) -> list[tuple]:
    result = []
    for own, vector, label, _ in rows:
        if own % 10:
            continue
        scored = [(-sum(a * b for a, b in zip(vector, other, strict=True)), i, x) for i, other, x, _ in rows if i != own]
        for best, positive, _ in sorted(x for x in scored if x[2] == label)[:5]:
            fit = sorted(x for x in scored if x[2] != label and -80 * best <= -100 * x[0] <= -100 * best)
            result += [(own, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(fit[:5], 1)]
    return sorted(result)


@pytest.mark.parametrize("size", [3, 40, 2**29])
def test_equals_comparing_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "VECTORS_PER_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "VECTORS_PER_BOX", 8)
    monkeypatch.setattr(hard_negatives, "BOXES_PER_NODE", 3)
    rows = vectors(400, random.Random(size), size)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == compared(rows)


def test_odd_rows(spark):
    rows = vectors(60, random.Random(1), 20)
    odd = [(None, [1] * 6, 1, ""), (900, None, 1, ""), (910, [1, None] * 3, 1, ""), (920, [99] * 6, None, "")]
    found = hard_negatives.mine(spark.createDataFrame(rows + rows[:30] + odd, SCHEMA), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == compared(rows)
    short = [(0, [5], 1, ""), (1, [5, 1], 1, ""), (2, [4, 9, 9], 2, ""), (3, [], 2, "")]
    found = hard_negatives.mine(spark.createDataFrame(short, SCHEMA), F.col("id") == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 25, 20)]
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
