"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np

from rigroll.llm import embeddings


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    base = rng.standard_normal((40, 16))
    near = np.concatenate([base[:12] + 0.05 * rng.standard_normal((12, 16)) for _ in range(6)])
    x = np.concatenate([base, near, base[:3], 2 * base[3:5]]).astype(np.float32)
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [], [1.0, 2.0], [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500 + i, v) for i, v in enumerate(odd)]
    y = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = y @ y.T >= 0.9
    np.fill_diagonal(linked, False)
    least = np.arange(len(x))
    for _ in range(len(x)):
        least = np.minimum(least, np.where(linked, least, len(x)).min(axis=1))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for block in (7, 512):
        got = {r.vec_id: r for r in embeddings.near_vectors(table, recall=0.999999, block=block).collect()}
        assert len(got) == len(rows)
        assert [got[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
        assert [got[i].component_id for i in range(len(x))] == least.tolist()
        assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(500, 506))
        assert [(got[i].n_links, got[i].component_id) for i in (506, 507)] == [(1, 506), (1, 506)]


def test_mixed_lengths_and_missing_ids(spark):
    """Every link counts once, also where a long list holds vectors of several lengths."""
    rng = np.random.default_rng(4)
    rows = [(i, (np.ones(2 + i % 3) + 0.01 * rng.standard_normal(2 + i % 3)).tolist()) for i in range(48)]
    table = spark.createDataFrame([*rows, (None, rows[0][1]), (None, None)], "vec_id long, embedding array<double>")
    got = embeddings.near_vectors(table, recall=0.999999, block=16).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (15, i % 3) for i in range(48)} | {None: (0, None)}
    assert len(got) == 50


def test_recall_at_the_threshold():
    """Pairs that are only just similar enough share a table as often as planned."""
    planes, tables = embeddings.plan_tables(50_000)
    rng = np.random.default_rng(1)
    a, b = rng.standard_normal((2, 4000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    normals = rng.standard_normal((32, planes * tables))
    same = ((a @ normals > 0) == (b @ normals > 0)).reshape(4000, tables, planes).all(axis=2).any(axis=1)
    assert same.mean() > 0.95


def test_no_vectors(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
