"""Source mixing: targets against a plain loop, totals near them, whole copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rigroll.llm import mixing


def _targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, cap, share the excess again, until nothing is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > most * sizes[s]]
        if not above:
            return capped | share
        capped |= {s: most * sizes[s] for s in above}


def test_targets_follow_repeated_sharing(spark):
    sizes = {"a": 1000, "b": 5, "é": 40, "": 300, None: 20, "zz": 0, "c": 1}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(rows, (1, 2, 3), 3).collect()}
    assert got == pytest.approx(_targets(sizes))


def test_totals_meet_targets_and_reruns_agree(spark):
    rows = spark.range(3000).select(
        "id", F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        (F.pmod(F.xxhash64("id"), F.lit(90)) + 1).alias("size"),
    )
    joined = rows.join(mixing.mix_sources(rows), ["id", "source"])
    sums = joined.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(sums) == 8 and all(abs(r.taken - r.target) <= 45.5 for r in sums)
    again = mixing.mix_sources(rows.repartition(5))
    assert sorted(map(str, again.collect())) == sorted(map(str, mixing.mix_sources(rows).collect()))


def test_copies_keep_their_expectation(spark):
    """Over many seeds, a document is taken as often as its share says."""
    units = spark.createDataFrame([(i, "s", 10.0 + i, 0.3 * (10 + i)) for i in range(12)], "id long, source string, size double, mass double")
    taken = [0] * 12
    for seed in range(12):
        for r in mixing.round_copies(units, seed, fan_in=4).where("taken").collect():
            taken[r.id] += 1
    assert 0.15 < sum(taken) / 144 < 0.45 and sum(t > 0 for t in taken) >= 8


def test_equal_sizes_have_equal_chances(spark):
    """Over many sources, documents of every size are taken as often as their share says."""
    sizes = [100] + [50] * 30 + [20] * 30
    units = spark.createDataFrame(
        [(61 * s + i, f"s{s}", float(n), 0.3 * n) for s in range(600) for i, n in enumerate(sizes)],
        "id long, source string, size double, mass double",
    )
    taken = mixing.round_copies(units).join(units, ["id", "source"]).groupBy("size").agg(F.avg(F.col("taken").cast("int")).alias("share"))
    shares = {r["size"]: r.share for r in taken.collect()}
    assert abs(shares[100] - 0.3) < 0.08 and abs(shares[50] - 0.3) < 0.02 and abs(shares[20] - 0.3) < 0.02


def test_odd_rows(odd_docs, no_docs, odd_rows):
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.schema.simpleString() == odd_docs.schema.simpleString()
    rows = mixed.collect()
    assert {tuple(r) for r in rows} <= set(odd_rows)
    assert all((r.text or "").split() for r in rows)
    assert mixing.mixed_documents(no_docs).count() == 0
