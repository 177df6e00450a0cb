"""Connected components of a graph given as an edge table.

Alternates two steps until the edges stop changing: *large-star* links every
node's greater neighbours to its least neighbour, *small-star* links its lesser
neighbours to the least of them.  Both keep components intact, and the edges
end as stars whose centre is the component's least node.  The number of rounds
grows with the logarithm of the graph, also for long chains, and no task ever
holds a node's whole neighbourhood: neighbourhoods meet only in aggregates and
in merge joins that adaptive execution may split, and nothing is broadcast.  Every round is written to the
shared checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigroll.session import stored


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("hi").agg(F.min("lo").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("hi", "lo").union(
        edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))
    )
    least = _least_neighbour(both).select("hi", F.least("least", "hi").alias("least"))
    return (
        both.where(F.col("lo") > F.col("hi"))
        .join(least.hint("merge"), "hi")
        .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = _least_neighbour(edges)
    moved = (
        edges.join(least.hint("merge"), "hi")
        .where(F.col("lo") != F.col("least"))
        .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    )
    return moved.union(least.select("hi", F.col("least").alias("lo"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest: equal for equal edge sets."""
    digest = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def star_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``component`` is the component's least node.  Self-loops, repeated edges
    and edges with a null end are ignored.
    """
    edges = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct(),
        "components",
    )
    before = _state(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "components")
        after = _state(edges)
        if after == before:
            break
        before = after
    centres = edges.select(F.col("lo").alias("node")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        centres.select("node", F.col("node").alias("component"))
    )


def clusters(members: DataFrame, node: str, via: str) -> DataFrame:
    """Clusters of two or more nodes linked through shared values of ``via``.

    Each value links its nodes to the least of them, so a value shared by very
    many nodes costs one edge per node.
    """
    members = stored(members.select(node, via).distinct(), "cluster-members")
    least = members.groupBy(via).agg(F.min(node).alias("_least"))
    labels = star_components(members.join(least.hint("merge"), via), node, "_least")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), "component").select(
        F.col("node").alias(node), F.col("component").alias("cluster_id"), "cluster_size"
    )
