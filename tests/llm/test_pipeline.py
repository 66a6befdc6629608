"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from tests.llm.corpora import SCHEMA

ITEM = "A farmer sells 12 baskets of pears for 3 coins each and then buys a goat for 20 coins. How many coins are left?"
# The made-up item with other numbers, as a page could quote it.
RETOLD = ITEM.replace("12", "47").replace("3 coins", "5 coins").replace("20", "31")


def text(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(words))


def edited(seed: int) -> str:
    words = text(seed).split(" ")
    words[60] = "other"
    return " ".join(words)


ROWS = [
    (1, text(1), "en", "a", 0), (2, text(2), "en", "a", 0), (3, text(3), None, "b", 0), (4, text(4), "de", None, 0),
    (5, text(1), "en", "b", 0), (6, edited(2), "en", "a", 0), (7, f"{text(7, 20)} {RETOLD} {text(8, 20)}", "en", "a", 0),
    (8, None, "en", "a", 0), (9, "", "en", "a", 0), (10, "too short to keep", "en", "a", 0), (11, "again and again it says " * 30, "en", "a", 0),
    (3, text(3), None, "b", 0), (None, text(12), "en", "a", 0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_quality_rules_drop_bad_documents_only(spark, folder):
    kept = pipeline.keep_good_documents(spark, spark.createDataFrame(ROWS, SCHEMA), folder)
    assert ids(kept) == [1, 2, 3, 3, 4, 5, 6, 7, None]
    assert {(r.text, r.n_chars) for r in kept.where("doc_id = 1").collect()} == {(text(1), len(text(1)))}


def test_one_document_of_each_group_stays(spark, folder):
    kept = pipeline.keep_one_of_each(spark, spark.createDataFrame([r for r in ROWS if r[1]], SCHEMA), folder)
    assert ids(kept) == [1, 2, 3, 4, 7, 10, 11, None]


def test_documents_with_benchmark_items_go(spark, folder):
    kept = pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(ROWS, SCHEMA), folder)
    assert ids(kept) == sorted(r[0] for r in ROWS if r[0] and r[0] != 7) + [None]


def test_whole_run(spark, folder):
    rows = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4, None}
    texts = {r[0]: r[1] for r in ROWS if r[0] in (1, 2, 3, 4, None)}
    assert all(any(r.text == texts[i] for r in rows if r.doc_id == i) for i in texts)  # each is there whole at least once
    assert all(0 <= r.shard < 40 and r.slot >= 0 for r in rows)


def test_stages_on_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
