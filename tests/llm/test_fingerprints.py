"""Fingerprints: estimates against exact shingle sets, merging, and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paperlake.llm.fingerprints import containment, fingerprint, likeness, merged, sketch


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_estimates_come_near_the_exact_values_also_for_unequal_lengths(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    rows = []
    for n in (400, 2000, 20000):
        part = text(400)
        rows.append((part, f"{text(n)} {part} {text(n)}"))
    table = spark.createDataFrame(rows, "a string, b string").select("a", "b", sketch("a").alias("x"), sketch("b").alias("y"))
    for r in table.select("a", "b", containment("x", "y").alias("held"), likeness("x", "y").alias("like")).collect():
        a, b = shingles(r.a), shingles(r.b)
        assert r.held == 1.0
        assert abs(r.like - len(a & b) / len(a | b)) < 0.1


def test_merged_sketches_equal_the_sketch_of_all_shingles(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(50)}" for _ in range(n)) for n in (1, 3, 5, 6, 7, 9, 12, 40)]
    df = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    got = df.select("a", "b", merged(sketch("a"), sketch("b")).alias("m"), sketch("a", fraction=1.0).alias("x"), sketch("b", fraction=1.0).alias("y"))
    for r in got.collect():
        every = sorted({*r.x, *r.y})
        assert r.m == ([h for h in every if h < 2**29] or every[:1])


def test_odd_texts(spark):
    long = " ".join(f"v{i}" for i in range(300_000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, "two words"), (7, long), (8, long), (9, "é ß 漢字 𝒳 a b")]
    df = spark.createDataFrame(rows, "id long, text string").select("id", sketch("text").alias("s"))
    got = {r.id: r for r in df.select("id", "s", fingerprint("s").alias("f")).collect()}
    assert [got[i].f for i in (1, 2, 3)] == ["", "", ""]
    assert got[4].f == got[5].f and len(got[4].f) == 8 != got[6].f
    assert got[7].f == got[8].f and abs(len(got[7].s) / 300_000 - 0.25) < 0.01
    assert all(got[i].s == sorted(set(got[i].s)) and got[i].s for i in range(4, 10))
    empty = F.array().cast("array<int>")
    pair = spark.range(1).select(likeness(empty, empty), likeness(empty, F.array(F.lit(1))), containment(empty, F.array(F.lit(1)))).first()
    assert tuple(pair) == (1.0, 0.0, 1.0)
    assert df.where("id < 0").collect() == []
