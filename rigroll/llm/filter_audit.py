"""How quality filters overlap: what each removes in every order of applying them.

The sets of filters already applied form a lattice: from every set, an edge per further
filter leads to the next set.  An order is a path from the empty set to the full one.
What a filter removes depends only on the edge, so documents are counted per edge and not
per order: an edge counts the documents that fail its filter and passed all before.

Counting paths forward from the empty set and backward from the full one tells how many
orders use an edge.  Removals weighted by that add up to a filter's Shapley value, and each
order's steps are read from the edges on its path.

Documents are first counted by which filters they fail, so everything after that works on at
most 2^n rows per part, whatever the number of documents.

Odd input: a null text is an empty one; a null source belongs to the part ''.  A document
without an id comes after all others, so it repeats every document with an id and the same
text.  Documents without a label count as neither good nor toxic.  An empty table has no parts.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigroll.session import stored

# What a document fails each filter for; the letters name the filters in reports.
FILTERS = {
    "A": "fewer than 50 words",
    "B": "fewer than 65 in 100 words distinct",
    "C": "more than 5 in 100 characters capital letters A-Z",
    "D": "holds one of # $ % & * |",
    "E": "repeats the text of a document with a smaller id",
}
_MARKS = re.compile(rb"[#$%&*|]")
_NOT_CAPITAL = bytes(b for b in range(256) if not 65 <= b <= 90)


def _fails(text: bytes) -> int:
    """Bits of the filters A to D that ``text`` fails."""
    words = text.split()
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * len(text.translate(None, _NOT_CAPITAL)) > 5 * len(text.decode())) << 2
        | bool(_MARKS.search(text)) << 3
    )


def document_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails): the filters that each document fails, as bits in the order of ``FILTERS``."""

    def look(batches):
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(map(_fails, texts), pa.int32()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())],
                ["doc_id", "part", "fails", "digest"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    seen = stored(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.col("text").cast("binary"))
        .mapInArrow(look, f"doc_id {key}, part string, fails int, digest binary"),
        "filter-audit",
    )
    first = seen.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    return seen.join(first, "digest", "left").select(
        "doc_id", "part", (F.col("fails") + F.when(repeats, 16).otherwise(0)).alias("fails")
    )


def lattice(n: int) -> list[tuple[int, int, int]]:
    """(set, filter, orders): every edge and how many of the n! orders use it.

    Sets and filters are bits.
    """
    full = (1 << n) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    steps = [(s, 1 << f) for s in range(full + 1) for f in range(n) if not s >> f & 1]
    for before, f in steps:  # a set comes after all sets that it holds
        reaching[before | f] += reaching[before]
    for before, f in reversed(steps):
        leaving[before] += leaving[before | f]
    return [(before, f, reaching[before] * leaving[before | f]) for before, f in steps]


def order_steps(names: str) -> list[tuple[str, int, int, int]]:
    """(order, step, set, filter): the edges on the path of every order of ``names``."""
    bit = {name: 1 << i for i, name in enumerate(names)}
    return [
        ("".join(order), i + 1, sum(bit[f] for f in order[:i]), bit[name])
        for order in permutations(names)
        for i, name in enumerate(order)
    ]


def audit(failures: DataFrame, names: str = "".join(FILTERS)) -> DataFrame:
    """A row per part, order and step from ``failures`` of (part, fails, good, toxic)."""
    spark = failures.sparkSession
    counts = failures.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    edges = F.array(*[
        F.struct(F.lit(s).alias("before"), F.lit(f).alias("filter"), F.lit(n).alias("orders")) for s, f, n in lattice(len(names))
    ])
    fails, before, filter_ = F.col("fails"), F.col("before"), F.col("filter")
    own, earlier = fails.bitwiseAND(filter_) != 0, fails.bitwiseAND(before) != 0

    def total(of: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(of)).otherwise(0))

    per_edge = (
        counts.select("*", F.inline(edges))
        .groupBy("part", "before", "filter", "orders")
        .agg(
            total("docs", ~own & ~earlier).alias("kept"),
            total("docs", own & ~earlier).alias("removed"),
            total("docs", own & earlier).alias("redundant"),
            total("docs", fails == filter_).alias("unique_fails"),
            total("good", own & ~earlier).alias("good_lost"),
            total("toxic", own & ~earlier).alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))
    )
    # n * n! rows, whatever the input.
    steps = spark.createDataFrame(order_steps(names), "filter_order string, step int, before int, filter int")
    return per_edge.join(F.broadcast(steps), ["before", "filter"]).select(
        "part", "filter_order", "step",
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
    )


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of ``docs`` (doc_id, source, text) with ``labels`` (doc_id, quality, toxic)."""
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    return audit(document_failures(docs).join(marks, "doc_id", "left"))
