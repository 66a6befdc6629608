"""Whitening and hard negatives against plain numpy, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperlake.llm import hard_negatives
from paperlake.llm.hard_negatives import mine_hard_negatives
from paperlake.llm.vectors import usable_vectors
from paperlake.llm.whitening import fit_whitening, identity_error, whiten


def vectors_of(spark, x: np.ndarray):
    kind = "long" if x.dtype.kind == "i" else "double"
    return spark.createDataFrame([(row.tolist(),) for row in x], f"x array<{kind}>").repartition(3)


def covariance_of(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    return values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("offset", [0, 10**12])
@pytest.mark.parametrize("block", [1, 4])
def test_whitening_equals_eigenvectors_of_the_covariance(spark, offset, block):
    x = np.round(np.random.RandomState(3).standard_normal((200, 7)) * np.arange(3, 38, 5)).astype(int)
    values, directions = covariance_of(x)
    table = vectors_of(spark, x + offset)
    model = fit_whitening(table, components=5, block=block)
    assert model.n == 200 and np.allclose(model.variances, values[:5], rtol=1e-11)
    assert np.isclose(model.total_variance, values.sum(), rtol=1e-11)
    assert np.allclose(np.abs((model.components * directions[:, :5]).sum(axis=0)), 1, atol=1e-12)
    assert identity_error(table, model) < 1e-10
    turned = np.array([r.whitened for r in whiten(table, "x", model).collect()])
    assert turned.shape == (200, 5) and np.allclose(turned.T @ turned / 200, np.eye(5), atol=1e-10)


def test_whitening_finds_equal_variances_and_skips_empty_directions(spark):
    corners = np.array([[a, b, c, 0.0, 5.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)])
    model = fit_whitening(vectors_of(spark, corners), components=16, block=1)
    assert np.allclose(model.variances, [1, 1, 1]) and np.allclose(model.components[3:], 0)
    same = fit_whitening(vectors_of(spark, np.ones((4, 3))), components=16)
    assert len(same.variances) == 0 and [r.whitened for r in whiten(vectors_of(spark, np.ones((4, 3))), "x", same).collect()] == [[]] * 4
    assert fit_whitening(vectors_of(spark, np.ones((1, 3))).limit(0)) is None


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("inf")]), (6, []), (7, [3.0])]
    kept = usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "v")
    assert [r.id for r in kept.collect()] == [1]
    assert usable_vectors(kept.limit(0), "v").collect() == []


def brute_negatives(rows, every: int, positives: int, negatives: int, low: int, high: int):
    found = []
    for a, label, x in rows:
        if a % every:
            continue
        scored = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows if i != a)
        for p_score, p, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and low * -p_score <= 100 * -s[0] <= high * -p_score]
            found += [(a, p, k + 1, n, -p_score, -n_score) for k, (n_score, n, _) in enumerate(inside[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("at_once, block_rows", [(8192, 4096), (7, 40)])
def test_negatives_match_brute_force(spark, monkeypatch, at_once, block_rows):
    monkeypatch.setattr(hard_negatives, "AT_ONCE", at_once)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    random = np.random.RandomState(4)
    centres = random.randint(-60, 60, (6, 40))
    rows = [(i, int(i % 3), centres[random.randint(6)] + random.randint(-25, 25, 40)) for i in range(300)]
    rows += [(300 + i, int(i % 4), rows[0][2]) for i in range(60)]  # many equal vectors, so equal scores
    odd = [(900, None, [1.0] * 40), (950, 1, None), (955, 1, [float("nan")] * 40), (None, 1, [1.0] * 40)]
    table = [(i, label, (x / 8).tolist()) for i, label, x in rows] + odd + [(5, 9, (rows[5][2] / 8).tolist())]
    df = spark.createDataFrame(table, "vec_id long, label int, embedding array<double>").repartition(4)
    got = mine_hard_negatives(df, F.col("vec_id") % 5 == 0, scale=8)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_negatives(rows, 5, 5, 3, 50, 95)
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") % 5 == 0).collect() == []
