"""Source mixes meet their budgets; reshards are equal and move the least."""

from __future__ import annotations

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from paperlake.llm import queries
from paperlake.llm.mixing import mix_sources, repeating_weights, take_mix, tempered_targets, word_count
from paperlake.llm.resharding import plan_transfers, reshard, rewrite_shards, stored_size
from tests.llm.corpora import SCHEMA, odd_corpus


def test_mix_takes_each_target_exactly(spark):
    docs = spark.createDataFrame(odd_corpus(5), SCHEMA).withColumn("size", word_count("text"))
    rows = mix_sources(docs, partial(repeating_weights, weights=(5, 2, 1), share=1.5, max_epochs=2)).collect()
    assert len(rows) == docs.count()
    for source in ("a", "b", None):
        mine = [r for r in rows if r.source == source]
        assert {r.source_size for r in mine} == {sum(r.size for r in mine)}
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 0.5
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    total = sum(r.size for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * total) < 1e-6 * total


def plain_targets(sizes, weights, share, most):
    """Share out by weight; what a full source can't take goes to the others, again and again."""
    targets, left, open_ = {}, share * sum(sizes), set(range(len(sizes)))
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else level * weights[i]
            left -= targets[i]
        open_ -= full or open_
    return targets


def test_targets_match_a_plain_loop_also_for_tied_sources(spark):
    rng = random.Random(2)
    cases = [[1000, 400, 200], [900, 100, 100, 900, 50]] + [[rng.choice([50, 100, 200, 500, 1000]) for _ in range(rng.randint(1, 7))] for _ in range(12)]
    for sizes in cases:
        table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
        got = {int(r.source[1:]): r.target for r in repeating_weights(table, (5, 2, 1), 1.5, 2).collect()}
        want = plain_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 1.5, 2)
        assert got == {i: pytest.approx(v) for i, v in want.items()}, sizes


def test_taken_rows_hold_the_taken_words(spark):
    docs = spark.createDataFrame(odd_corpus(6), SCHEMA).withColumn("size", word_count("text"))
    mixed = mix_sources(docs, partial(tempered_targets, power=0.7, max_epochs=2)).cache()
    want = {r.doc_id: r.taken for r in mixed.collect() if r.taken}
    got = take_mix(mixed).groupBy("doc_id").agg(F.sum(word_count("text"))).collect()
    assert dict(map(tuple, got)) == want
    assert {r.doc_id for r in docs.where("size > 0").collect()} == set(want)


def test_mix_of_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("size", word_count("text"))
    assert mix_sources(docs, partial(tempered_targets, power=0.7, max_epochs=2)).collect() == []


def test_transfers_move_only_what_does_not_fit():
    old, new = [90, 0, 10, 25], [25, 25, 25, 25, 25]
    flows = plan_transfers(old, new)
    assert [sum(n for _, n in parts) for parts in flows[:4]] == old
    assert sum(n for i, parts in enumerate(flows) for j, n in parts if i != j) == sum(max(0, s - c) for s, c in zip(old, new, strict=False))
    into = [sum(n for parts in flows for j, n in parts if j == k) for k in range(5)]
    assert all(a <= b for a, b in zip(into, new, strict=True))


def test_shards_are_equal_and_slots_gapless(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 40).cast("int")).alias("text"), F.lit("kept").alias("size"),
        F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 6).alias("old_shard"),
    )
    rows = reshard(docs.withColumn("size", stored_size("text")), old_shards=6, new_shards=8).collect()
    assert len(rows) == 4000
    bytes_, slots = {}, {}
    for r in rows:
        bytes_[r.shard] = bytes_.get(r.shard, 0) + len(r.text) + 16
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(bytes_) == 8 and max(bytes_.values()) - min(bytes_.values()) < 8 * 56
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_reshard_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, old_shard int, size long")
    assert reshard(docs, 4, 5).collect() == []


def test_only_shards_that_gain_or_lose_rows_are_rewritten(spark, tmp_path):
    # Shards 0 and 1 have the size they should have; what shard 2 has too much goes to shard 3.
    docs = spark.range(400).select(
        F.col("id").alias("doc_id"), F.format_string("text %03d", "id").alias("text"), F.least(F.floor(F.col("id") / 100), F.lit(2)).cast("int").alias("old_shard")
    )
    docs = docs.withColumn("size", stored_size("text"))
    folders = rewrite_shards(docs.withColumns({"shard": F.col("old_shard"), "slot": F.col("doc_id")}), {}, str(tmp_path / "old"))
    assert sorted(folders) == [0, 1, 2]
    placed = reshard(docs, 3, 4).cache()
    after = rewrite_shards(placed, folders, str(tmp_path / "new"), rows_per_file=30)
    assert [after[k] for k in (0, 1)] == [folders[k] for k in (0, 1)]
    assert sorted(p.name for p in (tmp_path / "new").glob("shard=*")) == ["shard=2", "shard=3"]
    want = {(r.doc_id, r.text, r.shard) for r in placed.collect()}
    got = [(r.doc_id, r.text, shard) for shard, folder in after.items() for r in spark.read.parquet(folder).collect()]
    assert len(got) == 400 and set(got) == want
    assert all(spark.read.parquet(str(p)).count() <= 30 for p in (tmp_path / "new").rglob("*.parquet"))
    assert rewrite_shards(placed.where("false"), folders, str(tmp_path / "none")) == {}


def test_equal_shards_are_written_with_their_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "new_work_root", lambda *_: str(tmp_path / "work"))
    rows = [(i, None if i == 7 else f"text {i} " * (i % 9), "en", f"s{i % 3}", None) for i in range(400)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    shards = {r.doc_id: (r.shard, r.slot) for r in queries.equal_shards(spark, str(tmp_path)).collect()}
    written = spark.read.parquet(str(tmp_path / "work" / "shards")).collect()
    assert {(r.doc_id, r.text) for r in written} == {r[:2] for r in rows} and len(written) == 400
    assert {r.doc_id: (r.shard, r.slot) for r in written} == shards
