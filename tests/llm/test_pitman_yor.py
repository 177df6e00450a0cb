"""Language-model scores: exact counts, probabilities that add up, better than single words."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigroll.llm import pitman_yor


def _tokens(text):
    return [*(text or "").lower().split(), "\n"] if text != "no" else []


def test_counts_and_base_score(odd_docs, odd_rows):
    docs = odd_docs.select("doc_id", "text", (F.coalesce("doc_id", F.lit(0)) % 4 == 1).alias("held_out"))
    for size, bucket in ((50, 200), (4_000_000, 16_000_000)):
        got = pitman_yor.score_documents(docs, size, bucket).collect()
        assert len(got) == len(odd_rows)
        counts = Counter(w for r in odd_rows if (r[0] or 0) % 4 != 1 for w in _tokens(r[1]))
        n, v = sum(counts.values()), len(counts)
        texts = {r[0]: _tokens(r[1]) for r in odd_rows}
        for r in got:
            own = texts[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
            assert r.score < 0 and r.perplexity == pytest.approx(10 ** (-r.score / r.n_tokens))


def test_follows_what_came_before(spark):
    """After a word in x comes ``left``, after one in y ``right``: contexts must help."""
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(f"{w}x left" if s else f"{w}y right" for s, w in zip(rng.integers(0, 2, 40), rng.choice(list("abcd"), 40)))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", F.col("doc_id") % 5 == 0)
    held = pitman_yor.score_documents(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.75 * held[1]


def test_learns_pairs_of_words(spark):
    """The word before decides, although all words before end alike."""
    rng = np.random.default_rng(1)
    follows = {"ant": "north", "bat": "south", "cat": "east", "dot": "west"}
    rows = [(i, " ".join(f"{w} {follows[w]}" for w in rng.choice(list(follows), 40))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", F.col("doc_id") % 5 == 0)
    mean = pitman_yor.score_documents(docs).where("held_out").agg(F.sum("score") / F.sum("n_tokens")).first()[0]
    # Every other word is one of four, the words between are certain, and one token in 81 is an end.
    assert mean == pytest.approx(math.log10(1 / 4) / 2, abs=0.05)


def test_probabilities_add_up(spark, odd_docs):
    """Over all words and any new one, after frequent, rare and unused contexts."""
    docs = odd_docs.select("doc_id", "text", F.lit(False).alias("held_out"))
    encoded = pitman_yor.encode(docs, 1000, 1).where("bucket is not null")
    model = pitman_yor.count_pairs(encoded.drop("doc_id", "held_out", "n_tokens", "cells"), 1).cache()
    before, after = pitman_yor.learn(model)
    pairs = pitman_yor.Pairs.read(model.first().asDict())
    predict = pitman_yor.Predictor(pairs, before, after)
    n = len(pairs.words)
    unused = int(np.flatnonzero(after.customers == 0)[0])
    for context in (int(after.customers.argmax()), int(pairs.contexts[0]), unused):
        one = pitman_yor.Pairs(pairs.words, np.ones(n, np.int64), np.full(n, context), np.zeros(n, np.int64))
        new = after.new_word() * predict.back_off[context]
        assert predict(one)[1].sum() + new == pytest.approx(1)


def test_merging_keeps_counts():
    """Pairs are summed over parts; pairs and words without training counts go."""
    def part(*rows):
        words = sorted({w for w, _, _ in rows})
        rows = sorted(rows)
        sizes = [sum(r[0] == w for r in rows) for w in words]
        return pitman_yor.Pairs(np.array(words, np.uint64), *(np.array(v, np.int64) for v in (sizes, [r[1] for r in rows], [r[2] for r in rows])))

    whole = pitman_yor.merged([part((7, 1, 2), (7, 65535, 1), (2**63 + 1, 0, 0)), part((3, 5, 1), (7, 1, 4), (7, 2, 0))])
    assert whole.words.tolist() == [3, 7] and whole.sizes.tolist() == [1, 2]
    assert whole.contexts.tolist() == [5, 1, 65535] and whole.counts.tolist() == [1, 6, 1]
    assert pitman_yor.Pairs.read({k: v[0] for k, v in whole.packed().items()}).counts.tolist() == [1, 6, 1]


def test_seating():
    rng = np.random.default_rng(0)
    customers = np.repeat([1, 2, 50, 100_000], 500)
    tables = pitman_yor.seat(customers, np.full(2000, 20.0), np.full(2000, 0.1), 0.5, rng).reshape(4, -1)
    assert (tables[0] == 1).all() and (tables.min(axis=1) >= 1).all() and (tables <= customers.reshape(4, -1)).all()
    # The second customer opens a table with weight (20 + 0.5) * 0.1 against 1 - 0.5.
    assert tables[1].mean() - 1 == pytest.approx(2.05 / 2.55, abs=0.06)
    assert tables[2].mean() < tables[3].mean()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", True), (2, None, True)], "doc_id long, text string, held_out boolean")
    assert {(r.doc_id, r.n_known, r.base_score) for r in pitman_yor.score_documents(docs).collect()} == {(1, 0, 0.0), (2, 0, 0.0)}
    assert pitman_yor.score_documents(docs.limit(0)).count() == 0


def test_numbering_word_pairs_takes_little_memory():
    values = np.random.default_rng(4).integers(0, 1000, 1_000_000)
    known, size = values.copy(), values.nbytes
    tracemalloc.start()
    different, place = pitman_yor._numbered(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (different[place] == known).all() and peak < 2 * size
