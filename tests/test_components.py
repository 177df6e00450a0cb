"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from rigroll.operators.components import clusters, star_components


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_random_graph_and_odd_edges(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    pairs += [(1, 1), (None, 4), pairs[0], tuple(reversed(pairs[1]))]
    got = star_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == _components(pairs)


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    import rigroll.operators.components as module

    rounds = []
    state = module._state
    monkeypatch.setattr(module, "_state", lambda edges: rounds.append(1) or state(edges))
    pairs = [(i, i + 1) for i in range(2000)]
    got = star_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b")
    assert {r.component for r in got.collect()} == {0}
    assert len(rounds) <= 30


def test_no_edges(spark):
    assert star_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_clusters_link_through_shared_values(spark):
    rows = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3), ("d", 3)]
    got = {tuple(r) for r in clusters(spark.createDataFrame(rows, "n string, v int"), "n", "v").collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3)}


def test_joins_pass_nothing_through_the_driver(spark):
    members = spark.createDataFrame([(i, i // 3) for i in range(60)], "node long, via long")
    found = clusters(members, "node", "via")
    assert found.count() == 60
    rows = found.collect()
    assert {r.cluster_size for r in rows} == {3}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
