"""Whitening, compared with numpy's eigendecomposition of all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest

from tripleframes.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, EMBEDDING string, x int"


def table(spark, vectors, parts=5):
    return spark.createDataFrame([(i, v, "own", 0) for i, v in enumerate(vectors)],
                                 SCHEMA).repartition(parts)


def test_rank_one_steps_give_the_spectrum():
    random = np.random.default_rng(1)
    for size, rank in ((1, 1), (7, 7), (9, 4), (6, 0)):
        made = (random.normal(size=(200, rank)) * 900) @ random.normal(size=(rank, size))
        made = np.floor(made).astype(np.int64) + 100_000 if rank else np.full((200, size), 7)
        made[50:90] = made[3]
        parts = [whitening.Spectrum(size) for _ in range(3)]
        for i, vector in enumerate(made):
            parts[i % 3 if i else 2].add(vector)
        both = parts[0].combine(parts[1]).combine(parts[2]).combine(whitening.Spectrum(size))
        scatter = np.cov(made.T, bias=True).reshape(size, size) * 200
        assert both.n == 200 and (both.sums == made.sum(axis=0)).all()
        assert np.allclose(both.vectors.T @ both.vectors, np.eye(size), atol=1e-12)
        assert np.allclose((both.vectors * both.values) @ both.vectors.T, scatter,
                           atol=1e-9 * max(1, np.trace(scatter)))


def test_whitening_equals_one_decomposition(spark):
    random = np.random.default_rng(2)
    made = (random.normal(size=(600, 12)) * np.linspace(0.1, 2, 12)) @ random.normal(size=(12, 12))
    made = made.astype(np.float32)
    made[200:400] = made[5]
    odd = [None, [], [float("nan")] * 12, [float("inf")] * 12, [None] * 12, [1.0] * 3]
    rows = whitening.whiten(table(spark, made.tolist() + odd), components=8).collect()
    x = np.floor(made.astype(float) * 1024).astype(np.int64) + 100_000
    apart = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / 600)
    want = apart @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.zeros((600, 8))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
    assert len(rows) == 4800
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    exact = [sum(int(v) ** 2 for v in row) for row in 600 * x - x.sum(axis=0)]
    assert all(r.deviation == exact[r.vec_id] and r.n == 600 for r in rows)
    shares = {r.component: r.explained for r in rows}
    assert np.allclose([shares[i] for i in range(1, 9)], values[::-1][:8] / values.sum(), rtol=1e-9)
    assert len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-9


def test_large_deviations_are_exact_or_null(spark):
    made = [[2.0 ** 20], [-(2.0 ** 20)], [0.0]]
    rows = whitening.whiten(table(spark, made), components=2).orderBy("vec_id").collect()
    assert [r.deviation for r in rows] == [None, None, 0]
    rows = whitening.whiten(table(spark, [[2.0 ** 19], [-(2.0 ** 19)]])).collect()
    assert [r.deviation for r in rows] == [2 ** 60] * 2


@pytest.mark.parametrize("made, rows", [([], 0), ([None], 0), ([[1.0, 2.0]], 2),
                                        ([[1.0, 2.0]] * 9, 18)])
def test_vectors_without_variance(spark, made, rows):
    got = whitening.whiten(table(spark, made)).collect()
    assert len(got) == rows
    assert all((r.whitened, r.explained, r.deviation, r.identity_error) == (0, 0, 0, 0) for r in got)
