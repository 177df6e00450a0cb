"""Near-duplicate embeddings by random-hyperplane signs, verified by exact cosine.

Each of several tables files a vector under the signs of its products with random
planes.  Vectors that share a table's key are compared by cosine in double precision.
The number of planes per table follows the number of vectors, so lists stay short, and
the number of tables follows from it: together they find a pair that is just similar
enough with probability ``RECALL`` at least, closer pairs almost surely.

Equal vectors are one entry that counts as often as it occurs.  Long lists are cut into
blocks, every two of which meet in a group of their own.  Lists put out one row per
vector (links found, and the least vector it is connected to there), never pairs; a pair
that shares several tables counts in the first.  Connected components join the lists.

Odd input: vectors that are null, zero, or hold null or non-finite parts link with
nothing, as do vectors without an id.  Vectors of different lengths never link.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigroll.operators.components import star_components
from rigroll.session import stored

LEAST_COSINE = 0.9
RECALL = 0.98
BLOCK = 512
LIST_LENGTH = 48


def plan_tables(n: int, least_cosine: float = LEAST_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """(planes per table, tables) for ``n`` vectors."""
    planes = min(30, max(4, round(math.log2(max(n, 1) / LIST_LENGTH)) if n > LIST_LENGTH else 4))
    meet = (1 - math.acos(least_cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _signs(planes: int, tables: int, seed: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            keys = np.zeros((len(batch), tables), np.int32)
            vectors = batch.column("vector")
            lengths = np.diff(vectors.offsets.to_numpy())
            flat = vectors.values.to_numpy(zero_copy_only=False)
            starts = vectors.offsets.to_numpy()[:-1]
            for length in np.unique(lengths):
                if length not in made:
                    made[length] = np.random.default_rng([seed, length]).standard_normal((length, planes * tables))
                own = np.flatnonzero(lengths == length)
                x = flat[starts[own][:, None] + np.arange(length)].astype(np.float64)
                bits = (x @ made[length] > 0).reshape(len(own), tables, planes)
                keys[own] = bits @ (1 << np.arange(planes))
            yield pa.record_batch(
                [*batch.columns, pa.array(list(keys), pa.list_(pa.int32()))], names=[*batch.schema.names, "keys"]
            )

    return run


def _compare(table: int, one_block: bool, ids, copies, own, keys, x, least_cosine: float):
    """Per vector of a list: its least connected vector, and links that count here."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= least_cosine
    np.fill_diagonal(near, False)
    # Pairs within one block meet again in each of its groups; only the block's own counts them.
    counts_here = near if one_block else near & (own[:, None] != own)
    links = np.zeros(len(ids), np.int64)
    for i in np.flatnonzero(counts_here.any(axis=1)):
        others = np.flatnonzero(counts_here[i])
        first_met = (keys[others] == keys[i]).argmax(axis=1) == table
        links[i] = copies[others][first_met].sum()
    root, open_ = np.arange(len(ids)), np.ones(len(ids), bool)
    for i in range(len(ids)):  # ids are in order, so a component's first vector is its least
        if open_[i]:
            group = np.zeros(len(ids), bool)
            edge = np.zeros(len(ids), bool)
            group[i] = edge[i] = True
            while edge.any():
                edge = near[edge].any(axis=0) & ~group
                group |= edge
            root[group], open_[group] = i, False
    return ids[root], links


def _lists(least_cosine: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, one_block, members in zip(*(batch.column(c).to_pylist() for c in ("table", "one_block")), batch.column("members")):
                part = members.values
                lengths = np.diff(part.field("vector").offsets.to_numpy())
                field = {k: part.field(k).to_numpy() for k in ("id", "copies", "own")}
                keys = np.stack(part.field("keys").to_numpy(zero_copy_only=False))
                for length in np.unique(lengths):
                    at = np.flatnonzero(lengths == length)
                    if len(at) < 2:
                        continue
                    at = at[np.argsort(field["id"][at])]
                    x = np.stack([part.field("vector")[int(i)].values.to_numpy() for i in at]).astype(np.float64)
                    ids = field["id"][at]
                    roots, links = _compare(table, one_block, ids, field["copies"][at], field["own"][at], keys[at], x, least_cosine)
                    some = (links > 0) | (roots != ids)
                    yield pa.record_batch([pa.array(v[some]) for v in (ids, roots, links)], names=["id", "root", "links"])

    return run


def near_vectors(
    rows: DataFrame, least_cosine: float = LEAST_COSINE, recall: float = RECALL, block: int = BLOCK, seed: int = 0
) -> DataFrame:
    """(vec_id, n_links, component_id) for ``rows`` of (vec_id, embedding).

    ``n_links`` counts other rows with a cosine of ``least_cosine`` or more;
    ``component_id`` is the least vec_id that links reach.
    """
    vector = F.col("embedding")
    usable = F.coalesce(
        F.col("vec_id").isNotNull()
        & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0),
        F.lit(False),
    )
    # Two 64-bit hashes name a vector.
    named = rows.select("vec_id", F.xxhash64(vector).alias("h1"), F.xxhash64(F.lit(1), vector).alias("h2"), vector.alias("vector"), usable.alias("usable"))
    entries = stored(
        named.where("usable").groupBy("h1", "h2")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")),
        "vectors",
    )
    planes, tables = plan_tables(entries.count(), least_cosine, recall)
    part = entries.schema["vector"].dataType.simpleString()
    signed = stored(
        entries.select("id", "copies", "vector").mapInArrow(
            _signs(planes, tables, seed), f"id long, copies long, vector {part}, keys array<int>"
        ),
        "vector-signs",
    )
    filed = signed.select("*", F.posexplode("keys").alias("table", "key"))
    lengths = filed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / F.lit(float(block))).cast("int")
    groups = (
        filed.join(lengths.hint("merge"), ["table", "key"])
        .withColumn("own", F.pmod(F.hash("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .groupBy("table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list(F.struct("id", "copies", "own", "keys", "vector")).alias("members"))
        .select("table", (F.col("low") == F.col("high")).alias("one_block"), "members")
    )
    found = stored(groups.mapInArrow(_lists(least_cosine), "id long, root long, links long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = star_components(found, "id", "root")
    known = (
        entries.select("h1", "h2", "id", "copies").join(links.hint("merge"), "id", "left")
        .join(components.hint("merge"), F.col("id") == F.col("node"), "left")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    n, k = named.select("vec_id", "h1", "h2", "usable").alias("n"), known.alias("k")
    same = (F.col("n.h1") == F.col("k.h1")) & (F.col("n.h2") == F.col("k.h2")) & F.col("usable")
    return n.join(k.hint("merge"), same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
