"""Score text with a hierarchical Pitman-Yor language model.

Every context is a Chinese restaurant whose customers are the words that follow it;
its tables send one customer each to the restaurant that all contexts share.  A word's
context is the word before it (the end mark at the start of a text).  There are 65,536
restaurants, chosen by hash: frequent words nearly have one of their own, rare ones share.
That bounds what all tasks have to know, and the cells of any one word, on any corpus.

Gibbs sampling lifts all customers of one word out of one restaurant and seats them
again, one after another, later ones in groups of growing size.  Words live in buckets,
whose number grows with the corpus, and buckets only share the restaurants' numbers of
tables, which are brought up to date between rounds.  Predictive probabilities come from
the average of the last round's samples; those of all words and of any new word add up to
one in every context.  A word never seen in training has the probability of any new word.

Documents are encoded in shards.  A shard asks every bucket once for its different word
pairs, the answers come back to the shard, and its documents are scored there.  Pairs and
answers travel as packed arrays; no task holds more than one shard, or one bucket and one
shard's questions to it.  Words are known by a 64-bit hash.

Odd input: null and empty texts consist of the end mark.  Without training rows every
word is new.  Rows that share an id are scored each on their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigroll.llm.words import lower_words
from rigroll.session import stored

END = b"\n"  # no word holds a line break
SHARD_TOKENS = 4_000_000
BUCKET_BYTES = 16_000_000  # of text per bucket of words
CONTEXT_BITS = 16
CONTEXTS = 1 << CONTEXT_BITS
ROUNDS = ((1, 1), (1, 1), (2, 4))  # sweeps to settle, then sweeps to average
STRENGTH = 1.0
STEPS = 2048  # scores travel in this part of a decimal digit
MODEL = -1  # in place of a shard: the bucket's training counts

_PAIRS = "bucket int, shard long, first_cell int, words binary, sizes binary, contexts binary, counts binary"
_ENCODED = f"doc_id long, held_out boolean, n_tokens int, cells binary, {_PAIRS}"
_PAIR_FIELDS = [
    ("bucket", pa.int32()), ("shard", pa.int64()), ("first_cell", pa.int32()),
    ("words", pa.binary()), ("sizes", pa.binary()), ("contexts", pa.binary()), ("counts", pa.binary()),
]
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int32()), ("cells", pa.binary()), *_PAIR_FIELDS,
])


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers with bytes of equal weight together, which compresses well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _batch(schema: pa.Schema, n: int, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema
    )


@dataclass
class Pairs:
    """Word pairs of one bucket: words by hash, and for each its contexts with counts."""

    words: np.ndarray
    sizes: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Pairs:
        counts = _numbers(row["counts"]) if row["counts"] is not None else np.zeros(0, np.int64)
        return cls(np.frombuffer(row["words"], "<u8"), _numbers(row["sizes"]), np.frombuffer(row["contexts"], "<u2"), counts)

    def packed(self) -> dict[str, list[bytes]]:
        return {
            "words": [self.words.astype("<u8").tobytes()], "sizes": [_planes(self.sizes)],
            "contexts": [self.contexts.astype("<u2").tobytes()], "counts": [_planes(self.counts)],
        }

    def cells(self, place: np.ndarray) -> np.ndarray:
        """One number per pair, from its word's ``place`` and its context."""
        return np.repeat(place, self.sizes) << CONTEXT_BITS | self.contexts


def merged(parts: list[Pairs]) -> Pairs:
    """The sum of ``parts``, in order of words and contexts, without pairs that were never counted."""
    whole = Pairs(*(np.concatenate([getattr(p, k) for p in parts]) for k in ("words", "sizes", "contexts", "counts")))
    words, place = np.unique(whole.words, return_inverse=True)
    seen = whole.counts > 0
    cells, at = np.unique(whole.cells(place)[seen], return_inverse=True)
    sizes = np.bincount(cells >> CONTEXT_BITS, minlength=len(words))
    counts = np.bincount(at, whole.counts[seen], len(cells)).astype(np.int64)
    return Pairs(words[sizes > 0], sizes[sizes > 0], (cells & (CONTEXTS - 1)).astype(np.uint16), counts)


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and each value's place among them, in little memory.

    Sorts ``values`` in place.
    """
    order = np.argsort(values).astype(np.int32)
    values.sort()
    first = np.empty(len(values), bool)
    first[:1] = True
    np.not_equal(values[1:], values[:-1], out=first[1:])
    number = np.cumsum(first, dtype=np.int32)
    number -= 1
    place = np.empty(len(values), np.int32)
    place[order] = number
    return values[first], place


def _encode_shard(shard: int, buckets: int, ids: list, held: list, texts: list[np.ndarray], numbers: dict[bytes, int]):
    """Rows of one shard; ``numbers`` (of its words, in order) and ``texts`` are emptied to make room."""
    n_words = len(numbers)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, n_words)
    numbers.clear()
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((hashes, bucket))
    rank = np.empty(n_words, np.int64)
    rank[order] = np.arange(n_words)
    ends = np.cumsum([len(t) for t in texts])
    tokens = np.concatenate(texts)
    texts.clear()
    context = (hashes >> np.uint64(64 - CONTEXT_BITS)).astype(np.uint16)
    pairs = rank[tokens]
    pairs <<= CONTEXT_BITS
    pairs |= np.roll(context[tokens], 1)  # every text ends with the end mark
    del tokens
    cells, place = _numbered(pairs)
    del pairs
    train = np.repeat(~np.array(held, bool), np.diff(ends, prepend=0))
    counts = np.bincount(place[train], minlength=len(cells))
    for at in range(0, len(ids), 5000):
        part = slice(at, at + 5000)
        spans = zip(np.concatenate(([0], ends))[part], ends[part])
        blobs = [np.diff(np.sort(place[a:b]), prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in spans]
        yield _batch(
            _SCHEMA, len(blobs), shard=[shard] * len(blobs), doc_id=ids[part], held_out=held[part],
            n_tokens=np.diff(ends, prepend=0)[part], cells=blobs,
        )
    sizes = np.bincount(cells >> CONTEXT_BITS, minlength=n_words)
    first = np.concatenate(([0], np.cumsum(sizes)))
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        own = slice(first[a], first[b])
        pairs = Pairs(hashes[order[a:b]], sizes[a:b], cells[own] & (CONTEXTS - 1), counts[own])
        yield _batch(_SCHEMA, 1, shard=[shard], bucket=[bucket[order[a]]], first_cell=[first[a]], **pairs.packed())


def _encode(shard_tokens: int, buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, shards = TaskContext.get().partitionId(), count()
        numbers, ids, held, texts, size = defaultdict(count().__next__), [], [], [], 0
        for batch in batches:
            column = batch.column(1).cast(pa.large_binary())
            for i, (doc, out) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                words = [*lower_words(column[i].as_py()), END]
                texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                ids.append(doc)
                held.append(out)
                size += len(words)
                if size >= shard_tokens:
                    yield from _encode_shard(task << 32 | next(shards), buckets, ids, held, texts, numbers)
                    numbers, ids, held, texts, size = defaultdict(count().__next__), [], [], [], 0
        if ids:
            yield from _encode_shard(task << 32 | next(shards), buckets, ids, held, texts, numbers)

    return run


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the partition's bucket; what is held stays near the size of the result."""
    parts, size, limit, bucket = [], 0, 2_000_000, None
    for batch in batches:
        for row in batch.to_pylist():
            bucket = row["bucket"]
            parts.append(Pairs.read(row))
            size += len(parts[-1].contexts)
            if size > limit:
                parts = [merged(parts)]
                size = len(parts[0].contexts)
                limit = max(limit, 2 * size)
    if parts:
        yield _batch(pa.schema(_PAIR_FIELDS), 1, bucket=[bucket], shard=[MODEL], **merged(parts).packed())


@dataclass
class Restaurants:
    """What all buckets share: per context customers and tables, and the discounts."""

    customers: np.ndarray
    tables: np.ndarray
    n_words: int
    discount: float
    parent_discount: float

    def new_word(self) -> float:
        return (STRENGTH + self.parent_discount * self.n_words) / (STRENGTH + self.tables.sum())


def seat(customers: np.ndarray, to_new: np.ndarray, parent: np.ndarray, discount: float, rng) -> np.ndarray:
    """Tables that each group of customers takes when seated one after another.

    ``to_new`` is the restaurants' weight for a new table, ``parent`` the word's
    probability in the shared restaurant.  The first customer always opens a table.
    """
    tables, seated = np.ones(len(customers), np.int64), np.ones(len(customers), np.int64)
    open_ = np.flatnonzero((customers > 1) & (parent > 0))
    while len(open_):
        t, n = tables[open_], seated[open_]
        group = np.minimum(np.maximum(1, n // 8), customers[open_] - n)
        new = (to_new[open_] + discount * t) * parent[open_]
        tables[open_] = t + rng.binomial(group, new / (new + n - discount * t))
        seated[open_] = n + group
        open_ = open_[seated[open_] < customers[open_]]
    return tables


def sample(pairs: Pairs, at: Restaurants, sweeps: tuple[int, int]) -> np.ndarray:
    """Tables of each pair, averaged over the samples.  Equal arguments give equal tables.

    A single customer always has one table, so only the others are seated again.
    """
    rng = np.random.default_rng(len(pairs.words))
    many = np.flatnonzero(pairs.counts > 1)
    word, context, n = np.repeat(np.arange(len(pairs.words)), pairs.sizes)[many], pairs.contexts[many], pairs.counts[many]
    single = pairs.sizes - np.bincount(word, minlength=len(pairs.words))
    tables, total = np.ones(len(many), np.int64), np.zeros(len(many))
    settle, samples = sweeps
    for step in range(settle + samples):
        sent = (single + np.bincount(word, tables, len(single)))[word] - tables  # by the word's other contexts
        parent = np.maximum(sent - at.parent_discount, 0) / (STRENGTH + at.tables.sum())
        others = np.maximum(at.tables[context] - tables, 0)
        tables = seat(n, STRENGTH + at.discount * others, parent, at.discount, rng)
        if step >= settle:
            total += tables
    mean = np.ones(len(pairs.counts))
    mean[many] = total / samples
    return mean


def _context_sums(measure):
    """Sums by context of ``measure(pairs)``, a tuple of two arrays."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, CONTEXTS))
        for batch in batches:
            for row in batch.to_pylist():
                pairs = Pairs.read(row)
                sums += [np.bincount(pairs.contexts, values, CONTEXTS) for values in measure(pairs)]
        used = np.flatnonzero(sums[1])
        yield pa.record_batch([pa.array(used), pa.array(sums[0][used]), pa.array(sums[1][used])], names=["context", "customers", "tables"])

    return run


def _by_context(model: DataFrame, measure) -> np.ndarray:
    """Two rows of ``CONTEXTS`` numbers: a fixed size, whatever the corpus."""
    found = model.mapInArrow(_context_sums(measure), "context long, customers double, tables double").groupBy("context").agg(
        F.sum("customers").alias("customers"), F.sum("tables").alias("tables")
    ).toArrow()
    sums = np.zeros((2, CONTEXTS))
    sums[:, found["context"].to_numpy()] = found["customers"].to_numpy(), found["tables"].to_numpy()
    return sums


def _rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            pairs = Pairs.read(row)
            found = [len(pairs.words), *(int((v == k).sum()) for v in (pairs.sizes, pairs.counts) for k in (1, 2))]
            yield pa.record_batch([pa.array([v]) for v in found], names=["words", "word_once", "word_twice", "once", "twice"])


def _discount(once: int, twice: int) -> float:
    """The usual estimate from how many things were seen once and twice."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def learn(model: DataFrame) -> tuple[Restaurants, Restaurants]:
    """The state that the last round started from, and the state it led to."""
    kinds = ["words", "word_once", "word_twice", "once", "twice"]
    words, word_once, word_twice, once, twice = (
        v or 0 for v in model.mapInArrow(_rare, ", ".join(f"{k} long" for k in kinds)).agg(*[F.sum(k) for k in kinds]).first()
    )
    customers, tables = _by_context(model, lambda pairs: (pairs.counts, np.ones(len(pairs.counts))))
    after = Restaurants(customers, tables, words, _discount(once, twice), _discount(word_once, word_twice))
    for sweeps in ROUNDS:
        at = after
        tables = _by_context(model, lambda pairs, at=at, sweeps=sweeps: (pairs.counts, sample(pairs, at, sweeps)))[1]
        after = Restaurants(customers, tables, words, at.discount, at.parent_discount)
    return at, after


class Predictor:
    """Probabilities of one bucket's words after any context."""

    def __init__(self, pairs: Pairs, before: Restaurants, after: Restaurants):
        tables = sample(pairs, before, ROUNDS[-1])
        word = np.repeat(np.arange(len(pairs.words)), pairs.sizes)
        self.words, self.cells = pairs.words, pairs.cells(np.arange(len(pairs.words)))
        self.seated = np.append(pairs.counts - after.discount * tables, 0)
        # The last entry is that of a word never seen.
        self.n = np.append(np.bincount(word, pairs.counts, len(pairs.words)), 0).astype(np.int64)
        sent = np.bincount(word, tables, len(pairs.words))
        self.shared = np.append((sent - after.parent_discount) / (STRENGTH + after.tables.sum()), after.new_word())
        self.room = STRENGTH + after.customers
        self.back_off = (STRENGTH + after.discount * after.tables) / self.room

    @staticmethod
    def _find(known: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Places of ``asked`` in the sorted ``known``; its length where missing."""
        place = np.searchsorted(known, asked)
        inside = place < len(known)
        place[inside] = np.where(known[place[inside]] == asked[inside], place[inside], len(known))
        return place

    def __call__(self, asked: Pairs) -> tuple[np.ndarray, np.ndarray]:
        """How often each word was seen, and the probability of each pair."""
        word = self._find(self.words, asked.words)
        seated = self.seated[self._find(self.cells, asked.cells(word))]
        shared = np.repeat(self.shared[word], asked.sizes)
        return self.n[word], seated / self.room[asked.contexts] + self.back_off[asked.contexts] * shared


def _answer(before: Restaurants, after: Restaurants):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = None
        for batch in batches:
            for row in batch.to_pylist():
                pairs = Pairs.read(row)
                if row["shard"] == MODEL:
                    predict = Predictor(pairs, before, after)
                    continue
                seen, p = predict(pairs)
                scores = np.rint(-STEPS * np.log10(p)).clip(0, 65535).astype("<u2").tobytes()
                yield pa.record_batch(
                    [pa.array([row["shard"]]), pa.array([row["first_cell"]], pa.int32()), pa.array([row["sizes"]]),
                     pa.array([_planes(seen)]), pa.array([scores])],
                    names=["shard", "first_cell", "sizes", "seen", "scores"],
                )

    return run


def _score(n_train: int, n_words: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        rows = sorted(answers.to_pylist(), key=lambda row: row["first_cell"])
        scores = np.concatenate([np.frombuffer(row["scores"], "<u2") for row in rows])
        seen = np.concatenate([np.repeat(_numbers(row["seen"]), _numbers(row["sizes"])) for row in rows])
        base = np.log10((seen + 1) / (n_train + n_words + 1))
        out = []
        for blob in docs.column("cells"):
            planes = np.frombuffer(blob.as_buffer(), np.uint8).reshape(4, -1).T
            cells = np.cumsum(np.ascontiguousarray(planes).view("<u4").ravel(), dtype=np.int64)
            out.append((np.count_nonzero(seen[cells]), base[cells].sum(), -scores[cells].sum(dtype=np.int64) / STEPS))
        n_known, base_score, score = zip(*out)
        return pa.table({
            "doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"), "n_tokens": docs.column("n_tokens").cast(pa.int64()),
            "n_known": pa.array(n_known, pa.int64()), "base_score": pa.array(base_score, pa.float64()), "score": pa.array(score, pa.float64()),
        })

    return run


def count_pairs(encoded: DataFrame, buckets: int) -> DataFrame:
    """One row for each bucket: its words' training counts by context."""
    return encoded.repartitionById(buckets, "bucket").mapInArrow(_merge, _PAIRS)


def encode(docs: DataFrame, shard_tokens: int, buckets: int) -> DataFrame:
    """Documents as numbers of word pairs, and each shard's pairs by bucket."""
    return docs.select("doc_id", "text", "held_out").mapInArrow(_encode(shard_tokens, buckets), _ENCODED)


def score_documents(docs: DataFrame, shard_tokens: int = SHARD_TOKENS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity) for
    ``docs`` of (doc_id, text, held_out).

    The model learns from rows that are not held out.  ``score`` is the base-10 logarithm of
    the text's probability and ``perplexity`` the same per token, as the number of equally
    likely words; ``base_score`` is the score of single words with one added to each count,
    ``n_known`` the number of tokens seen in training.
    """
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bucket_bytes
    encoded = stored(encode(docs, shard_tokens, buckets), "lm-shards")
    asked = encoded.where("bucket is not null").select("bucket", "shard", "first_cell", "words", "sizes", "contexts", "counts")
    model = stored(count_pairs(asked, buckets), "lm-pairs")
    before, after = learn(model)
    n_train = int(after.customers.sum())
    questions = asked.withColumn("counts", F.lit(None).cast("binary")).unionByName(model)
    answers = questions.repartitionById(buckets, "bucket").sortWithinPartitions("shard").mapInArrow(
        _answer(before, after), "shard long, first_cell int, sizes binary, seen binary, scores binary"
    )
    texts = encoded.where("bucket is null").select(F.col("shard").alias("part"), "doc_id", "held_out", "n_tokens", "cells")
    scored = texts.groupBy("part").cogroup(answers.groupBy("shard")).applyInArrow(
        _score(n_train, after.n_words), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
