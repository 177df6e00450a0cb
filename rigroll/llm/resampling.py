"""Draw documents that resemble a target collection, by importance resampling.

Words, or runs of words, fall into a fixed number of buckets by hash.  A bucket's gain is the
logarithm of how much commoner it is in the target than in the documents; a document weighs
the mean gain of its features.  Weight plus a random number that a Gumbel distribution gives
is the document's score, and the highest scores are drawn: this draws without replacement
with chances in proportion to the exponential of the weight.

The lowest score that is drawn comes from a quickselect over the whole table: some random
keys are pivots, one pass counts the rows before, at and after each, and only the rows
between two pivots stay.  Only the winners are ever sorted.

Odd input: a null text has no words; such documents and short ones weigh in but are never
drawn.  Null ids come last among equal scores.  Of rows that are equal in id and score, as
many are drawn as there is room for.  An empty table gives an empty result, and an empty
target makes rare words gain.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigroll.session import stored

BUCKETS = 10_000
PIVOTS = 15
KNOWN_FEATURES = 1_000_000
# Words are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class _Buckets(dict):
    """The bucket of each feature seen lately."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= KNOWN_FEATURES:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.buckets
        return bucket

    def of(self, text: bytes | None, most_words: int) -> tuple[np.ndarray, int]:
        """(bucket of every feature, number of words) of a text."""
        words = features = (text or b"").translate(_FOLD).split()
        for n in range(2, most_words + 1):
            features = features + [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
        return np.fromiter(map(self.__getitem__, features), np.int64, len(features)), len(words)


def feature_counts(docs: DataFrame, buckets: int = BUCKETS, most_words: int = 1) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches):
        bucket, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(bucket.of(text.as_py(), most_words)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row per bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down."""
    more = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * more[0] / ((s + 1.0) * more[1]))) for s, t in zip(source.tolist(), target.tolist())
    ])


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel variable, rounded down, fixed by id and seed."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int, most_words: int = 1) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document."""

    def weigh(batches):
        bucket = _Buckets(len(gains))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found, n_words = bucket.of(text.as_py(), most_words)
                rows.append((n_words, len(found), int(gains[found].sum()) // len(found) if len(found) else 0))
            numbers = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, numbers.T)], ["doc_id", "n_words", "n_features", "weight"]
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        weigh, f"doc_id {key}, n_words long, n_features long, weight long"
    )
    return weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))


def least_key(keys: DataFrame, k: int, pivots: int = PIVOTS) -> Column | None:
    """The k-th least value of the struct column ``key``, as a literal; None if there are fewer."""
    kind, turn = keys.schema["key"].dataType, 0
    rest = keys.select("key")
    while True:
        turn += 1
        picked = {tuple(r.key) for r in rest.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(pivots).collect()}
        if not picked:
            return None
        literals = [F.struct(*map(F.lit, p)).cast(kind) for p in picked]
        counts = rest.agg(*[F.count_if(F.col("key") < p) for p in literals], *[F.count_if(F.col("key") == p) for p in literals]).first()
        below, equal = counts[: len(literals)], counts[len(literals) :]
        here = sorted(zip(below, equal, range(len(literals))))
        passed = 0
        for before, same, i in here:
            if before >= k:
                rest = rest.where(F.col("key") < literals[i])
                break
            if before + same >= k:
                return literals[i]
            passed, after = before + same, literals[i]
        if passed:
            rest = rest.where(F.col("key") > after)
            k -= passed
        rest = stored(rest, "quickselect")


def _ranked(winners: DataFrame, order: list[Column]) -> DataFrame:
    """``winners`` with their ``rank`` by ``order``, counted over range partitions."""
    placed = stored(
        winners.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "resampled",
    )
    # The number holds the partition above its lowest 33 bits, and the row's position in them.
    part, position = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.withColumn("part", part).join(starts, "part").select(
        *winners.columns, (F.col("before") + position + 1).alias("rank")
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
    buckets: int = BUCKETS, most_words: int = 1,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` is null unless drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down.
    """
    gains = bucket_gains(feature_counts(docs, buckets, most_words), feature_counts(target, buckets, most_words))
    # The order of drawing: highest score first, then the least id, null ids last.
    key = F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    rows = stored(scored(docs, gains, seed, most_words).withColumn("key", key), "resampling-scores")
    fit = F.col("n_words") >= least_words
    drawn = percent * rows.where(fit).count() // 100
    last = least_key(rows.where(fit), drawn) if drawn else None
    wins = F.lit(False) if last is None else fit & (F.col("key") <= last)
    kept = ["doc_id", "n_features", "weight", "score"]
    ranked = _ranked(rows.where(wins).select(*kept), [F.desc("score"), F.asc_nulls_last("doc_id")])
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).union(
        rows.where(~wins).select(*kept, F.lit(None).cast("long").alias("rank"))
    )
