"""The corpus pipeline's stages on odd rows: null and repeated ids, clashing columns, empty tables."""

import random
from datetime import datetime

import pytest

import corpus_pipeline

KIND = "doc_id long, text string, lang string, n_chars int, id string, lines string, `odd.name` timestamp, tags map<string,long>"


def words(seed, n=80):
    rng = random.Random(seed)
    return [f"w{rng.randint(0, 10**6)}" for _ in range(n)]


def row(key, text):
    return key, text, "en", len(text or ""), "clash", "clash", datetime(2024, 1, 2), {"a": 1}


def run_stage(spark, name, rows):
    docs = spark.createDataFrame([row(*r) for r in rows], KIND)
    got = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert got.columns == docs.columns
    out = got.collect()
    assert all((r.id, r.lines, r["odd.name"], r.tags) == ("clash", "clash", datetime(2024, 1, 2), {"a": 1}) for r in out)
    assert all(r.n_chars == len(r.text or "") for r in out)
    return sorted(((r.doc_id, r.text) for r in out), key=str)


A, B, C = (" ".join(words(seed)) for seed in range(3))


def test_language_keeps_rows_with_null_and_repeated_ids(spark):
    rows = [(None, A), (None, None), (5, A), (5, B), (5, "12 !"), (6, "")]
    assert run_stage(spark, "language", rows) == sorted([(None, A), (5, A), (5, B)], key=str)


def test_language_rejects_texts_unlike_the_learned_languages(spark):
    rng = random.Random(10)
    known = [" ".join(rng.choices(["bada", "gabo", "dobag", "abad", "gado"], k=60)) for _ in range(40)]
    other = [" ".join("".join(rng.choices("klmnopqrstuvwxyz", k=6)) for _ in range(60)) for _ in range(5)]
    rows = [(i, text, "aa") for i, text in enumerate(known)] + [(100 + i, text, None) for i, text in enumerate(other)]
    stage = dict(corpus_pipeline.STAGES)["language"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in stage(spark, docs, "").collect()) == list(range(40))
    unlabelled = spark.createDataFrame([(1, "some text", None), (2, "12 !", None)], docs.schema)
    assert [r.doc_id for r in stage(spark, unlabelled, "").collect()] == [1]


def test_one_of_each_group_stays(spark):
    near = A + " more"
    rows = [(3, A), (5, near), (5, B), (5, B), (7, B), (None, C), (8, C), (9, None), (10, None), (11, ""), (11, "")]
    expected = [(3, A), (5, B), (None, C), (9, None), (10, None), (11, "")]
    assert run_stage(spark, "near_duplicates", rows) == sorted(expected, key=str)


@pytest.mark.parametrize("stage, joint", [("lines", "\n"), ("passages", "")])
def test_text_stages_change_each_row_once(spark, stage, joint):
    shared = "\n".join(words(9, 40)) + joint
    rows = [(1, shared), (2, shared), (4, shared + "é own"), (4, shared + "é own"), (4, C), (None, B), (6, None), (7, " "), (8, " ")]
    expected = [(1, shared), (4, "é own"), (4, "é own"), (4, C), (None, B), (6, None), (7, " "), (8, " ")]
    assert run_stage(spark, stage, rows) == sorted(expected, key=str)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_tables(spark, stage):
    assert dict(corpus_pipeline.STAGES)[stage](spark, spark.createDataFrame([], KIND), "").count() == 0
