"""Stages of the training corpus on small tables made for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def test_mixing_keeps_documents_without_an_id(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.createDataFrame([(1, "one two"), (None, "three four"), (None, "five six")], "doc_id long, text string")
    # Without labels every rate is 1.
    got = corpus_pipeline.mixed(spark, docs, scratch_dir).collect()
    assert sorted(r.text for r in got) == ["five six", "one two", "three four"]


def test_near_copies_are_removed_by_row(spark, scratch_dir):
    one, two, three = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, one), (2, two), (2, two), (3, f"{one} end"), (3, three), (4, None)]
    got = corpus_pipeline.one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch_dir).collect()
    assert sorted(map(tuple, got), key=str) == [(1, one), (2, two), (3, three), (4, None)]


LETTERS = {"aa": "abcdefgh", "bb": "ijklmnop"}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(LETTERS[lang], k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents in two made-up languages: copies, a benchmark item, text without letters, nulls and repeated rows."""
    rng = random.Random(3)
    rows = [(i, prose(rng, lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    item = prose(rng, "aa", 30)
    rows += [(100, f"{rows[0][1]} end", "aa"), (101, f"{prose(rng, 'aa', 40)} {item}", None), (None, f"{item} {prose(rng, 'aa', 20)}", None), (102, "12 !? 34", "aa"), (103, None, None), (104, "", "bb"), (None, prose(rng, "bb", 60), None)]
    # In no known letters, and without a language of its own.
    rows += [(105, "qrstuv wxyzq rstuv " * 20, None), (5, rows[5][1], "bb")]
    return rows, item


def test_stages_judge_texts_whatever_their_ids(spark, scratch_dir, corpus):
    rows, item = corpus
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    known = corpus_pipeline.known_languages(spark, docs, scratch_dir)
    assert known.columns == docs.columns
    assert sorted(map(tuple, known.collect()), key=str) == sorted((r for r in rows if r[0] not in (102, 103, 104, 105)), key=str)
    clean = corpus_pipeline.without_benchmarks(spark, docs, scratch_dir).collect()
    assert sorted(map(tuple, clean), key=str) == sorted((r for r in rows if item not in (r[1] or "")), key=str)
    for stage in (corpus_pipeline.known_languages, corpus_pipeline.without_benchmarks):
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0


def test_the_whole_pipeline_keeps_clean_documents(spark, scratch_dir, corpus):
    rows, item = corpus
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    # Without labels every document is taken once: the first 40, and the clean one without an id.
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == list(range(40)) and len(got) == 41
    assert all(r.n_tokens > 1 for r in got)
