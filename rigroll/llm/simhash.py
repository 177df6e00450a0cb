"""Near-duplicate documents by SimHash, through an index of byte positions.

A fingerprint has 64 bits: a bit is set if over half of the text's word shingles
hash to a value with that bit.  Two fingerprints that differ in at most four bits
differ in at most four of their eight bytes, so they share at least four bytes at
equal positions.  The search builds on that guaranteed minimum:

1. equal fingerprints are one entry, however many documents have them;
2. an inverted index lists fingerprints under every three positional bytes of the
   first seven (any pair with four shared bytes shares three of those);
3. within a list, shared positional bytes are tallied per pair, pairs below the
   minimum are dropped, and the others are verified by their differing bits.

A list does not put out its pairs, only enough links to connect what is near, so
a large group of near copies costs as many rows as it has members.  Long lists
are cut into blocks, and every two blocks meet in a group of their own; no task
holds a whole long list.  Connected components then join the groups.

Both sides of every join grow with the documents, so all are merge joins: a broadcast
would pass one side through the driver.

Odd input: text without words (null too) has fingerprint zero and is linked like
any other.  Rows without an id take part but never name a component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigroll.llm.words import lower_words
from rigroll.operators.components import star_components
from rigroll.session import stored

WIDTH = 4
MOST_BITS = 4
SEED = 42
BLOCK = 2048
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, width: int = WIDTH) -> int:
    """The 64-bit fingerprint of UTF-8 text, unsigned; 0 without words."""
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(words) - width + 1)
    starts = np.concatenate(([0], gaps[: n - 1] + 1))
    ends = np.concatenate((gaps[width - 1 :], [len(joined)]))
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        spans = map(slice, starts[at : at + _CHUNK].tolist(), ends[at : at + _CHUNK].tolist())
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


def _fingerprints(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            codes = np.fromiter((fingerprint(t.as_py(), width) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([batch.column(0), pa.array(codes.view(np.int64))], names=["id", "code"])

    return run


def _links(codes: np.ndarray, most_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect all near fingerprints of one list, and no others."""
    least_shared = 8 - most_bits
    rest, ends, starts = np.unique(codes), [], []
    while len(rest) > 1:
        root, rest = rest[:1], rest[1:]
        reached = [root]
        while reached and len(rest):
            differing = rest ^ reached.pop()
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (shared >= least_shared) & (np.bitwise_count(differing) <= most_bits)
            found, rest = rest[near], rest[~near]
            reached.extend(found[i : i + 1] for i in range(len(found)))
            ends.append(found)
            starts.append(np.repeat(root, len(found)))
    return starts, ends


def _link_lists(most_bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for codes in batch.column(0):
                a, b = _links(codes.values.to_numpy().view(np.uint64), most_bits)
                starts += a
                ends += b
            yield pa.record_batch(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (starts, ends)], names=["a", "b"]
            )

    return run


def near_codes(codes: DataFrame, most_bits: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """(a, b) links among distinct fingerprints in ``codes`` (code): those at most
    ``most_bits`` (4 or fewer) apart are connected through links, no others are."""
    if not 0 <= most_bits <= 4:
        raise ValueError("the index finds fingerprints up to four bits apart")
    byte = [F.shiftrightunsigned("code", 8 * i).bitwiseAND(F.lit(255)) for i in range(7)]
    keys = [
        (F.lit(k << 24) + byte[x] * 65536 + byte[y] * 256 + byte[z]).cast("int")
        for k, (x, y, z) in enumerate(combinations(range(7), 3))
    ]
    index = codes.select("code", F.explode(F.array(*keys)).alias("key"))
    lists = index.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / F.lit(float(block))).cast("int")
    groups = (
        index.join(lists.hint("merge"), "key")
        .withColumn("own", F.pmod(F.hash("code"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .groupBy("key", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("code").alias("codes"))
        .select("codes")
    )
    return groups.mapInArrow(_link_lists(most_bits), "a long, b long")


def _grouped(docs: DataFrame, width: int, most_bits: int) -> DataFrame:
    """(id, code, component) per row of ``docs``; ``id`` and ``component`` are (doc_id, digest).

    The digest tells texts apart that share a doc_id.  Components are null where no row has an id.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    named = docs.select(F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("id"), "text")
    rows = stored(
        named.mapInArrow(_fingerprints(width), f"id struct<doc_id:{id_type},digest:long>, code long"), "simhash"
    )
    known = F.when(F.col("id.doc_id").isNotNull(), F.col("id"))
    codes = stored(rows.groupBy("code").agg(F.min(known).alias("first")), "simhash-codes")
    groups = star_components(near_codes(codes.select("code"), most_bits), "a", "b")
    # Only fingerprints with near copies have a component to meet in.
    grouped = stored(codes.join(groups.hint("merge"), codes.code == groups.node).select("code", "first", "component"), "simhash-groups")
    least = grouped.groupBy("component").agg(F.min("first").alias("least"))
    found = grouped.join(least.hint("merge"), "component").select("code", "least")
    named = codes.join(found.hint("merge"), "code", "left").select("code", F.coalesce("least", "first").alias("component"))
    return rows.join(named.hint("merge"), "code").select("id", "code", "component")


def near_duplicates(docs: DataFrame, width: int = WIDTH, most_bits: int = MOST_BITS) -> DataFrame:
    """(id, code, component) per row of ``docs`` (doc_id, text).

    ``component`` is the least id that can be reached over near fingerprints.
    """
    return _grouped(docs, width, most_bits).select(
        F.col("id.doc_id").alias("id"), "code", F.col("component.doc_id").alias("component")
    )


def one_of_each(docs: DataFrame, width: int = WIDTH, most_bits: int = MOST_BITS) -> DataFrame:
    """Rows of ``docs`` without near duplicates: the least id of each group stays.

    Rows repeated with id and text stay once; rows without an id go only as such
    repeats.  Of texts that share an id, only those go that are copies.
    """
    copies = (
        _grouped(docs, width, most_bits).where("id.doc_id is not null and id != component")
        .select(F.col("id.doc_id").alias("copy_id"), F.col("id.digest").alias("copy_digest")).distinct()
    )
    rows = docs.select(
        F.col("doc_id").alias("key"), F.xxhash64("text").alias("digest"),
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
    )
    kept = rows.join(copies.hint("merge"), (F.col("key") == F.col("copy_id")) & (F.col("digest") == F.col("copy_digest")), "left_anti")
    return kept.dropDuplicates(["key", "digest"]).select("row.*")
