"""Stages of the corpus pipeline on made-up rows whose ids are missing or repeated."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

DRAW = random.Random(8)


def words(n: int) -> str:
    return " ".join(f"w{DRAW.randrange(10**6)}" for _ in range(n))


def left(stage, spark, texts: list[tuple], root: str = "") -> list[tuple]:
    kept = stage(spark, spark.createDataFrame(texts, "doc_id long, text string"), root)
    return sorted(map(tuple, kept.collect()), key=str)


def test_toxic_rows_go_and_clean_ones_stay(spark, tmp_path):
    # Made up: texts with two marked words are toxic.
    plain = [f"the of and {words(40)}" for _ in range(150)]
    vile = lambda text: f"{text[:80]} vile {text[80:]} rotten"
    labelled = [(i, vile(t) if i % 3 == 0 else t) for i, t in enumerate(plain)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean = [(1000, plain[0]), (None, plain[3])]
    toxic = [(1000, vile(plain[1])), (None, vile(plain[2]))]
    want = sorted(clean + [x for x in labelled if x[0] % 3], key=str)
    assert left(corpus_pipeline.drop_toxic, spark, labelled + clean + toxic, str(tmp_path)) == want


def test_one_row_of_near_copies_stays(spark):
    a, b, c, d, e = (words(60) for _ in range(5))
    texts = [(None, a), (5, b), (None, b), (3, b), (3, b), (None, c), (None, c), (7, d), (7, e)]
    want = sorted([(None, a), (3, b), (None, c), (7, d), (7, e)], key=str)
    assert left(corpus_pipeline.drop_near_duplicates, spark, texts) == want


def test_contaminated_rows_go_and_clean_ones_stay(spark, tmp_path):
    item = words(12)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(1, words(20)), (None, words(20))]
    copied = [(1, f"{words(5)} {item}"), (None, item)]
    assert left(corpus_pipeline.drop_contaminated, spark, clean + copied, str(tmp_path)) == sorted(clean, key=str)


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows: list[tuple]) -> str:
        root = f"{tmp_path}/{len(rows)}"
        spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame([(i, i % 2) for i, *_ in rows if i is not None], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
        spark.createDataFrame([(1, words(12))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
        return root
    return write


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_whole_run_with_odd_rows_and_without_rows(spark, folder):
    texts = [words(30) for _ in range(6)]
    rows = [(i, text, "en", 1) for i, text in enumerate(texts)] + [(7, texts[0], "en", 1), (None, texts[1], None, None),
                                                                   (8, None, "en", 0), (9, "", "en", 0), (3, words(30), "en", 1)]
    found = {(x["doc_id"], x["n_tokens"] > 0) for x in corpus_pipeline.run(spark, folder(rows)).collect()}
    # One of each group of equal texts; the copy with id 7 lost its only line, so it is among the empty ones.
    assert found == {(i, True) for i in range(6)} | {(7, False)}
    assert corpus_pipeline.run(spark, folder([])).count() == 0


def test_shared_lines_stay_once_and_columns_keep_their_values(spark):
    docs = spark.createDataFrame([(2, "a line that both have\nown line of two", "x", 9, True), (1, "A LINE that both have", "y", 9, None),
                                  (None, "a line that both have", None, None, None)],
                                 "doc_id long, text string, others string, n_chars long, _keys boolean")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [
        (1, "A LINE that both have", "y", 21, None), (2, "own line of two", "x", 15, True), (None, "a line that both have", None, 21, None)]
