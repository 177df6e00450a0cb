"""Toxicity grades on held-out texts; insults are invented words."""

from __future__ import annotations

import random

import numpy as np

from rigroll.llm import toxicity

BAD = ("grobnik", "zlunder", "quarpse")


def _texts(rng, n):
    for i in range(n):
        words = ["".join(rng.choice("abcde") for _ in range(5)) for _ in range(rng.randint(3, 80))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(rng.randint(1, 6)):
                words.insert(rng.randrange(len(words)), rng.choice(BAD) + rng.choice(["", "s", "ing", ","]))
        yield i, " ".join(words), int(toxic)


def test_held_out_texts_are_told_apart(spark):
    rows = list(_texts(random.Random(0), 1500))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:1000]] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert model.thresholds == sorted(model.thresholds)
    right = [(model.severity(t) >= toxicity.REJECT_FROM) == bool(y) for _, t, y in rows[1000:]]
    assert np.mean(right) > 0.99
    assert model.severity("grobnik zlunder quarpse") > model.severity("grobnik")


def test_few_labels_and_a_rare_language(spark):
    """Marks seen in a handful of texts are learnt, alone and among many others."""
    rng = random.Random(4)
    common = [(t, y) for _, t, y in _texts(rng, 1500)]
    rare = [(" ".join("".join(rng.choice("vwxyz") for _ in range(5)) for _ in range(30)) + " šmurgl" * (i % 5 == 0), int(i % 5 == 0)) for i in range(40)]
    for texts, insults in ((common[:40], " ".join(BAD)), (common + rare, "šmurgl")):
        rows = [(i, t, y) for i, (t, y) in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
        model = toxicity.train(docs.drop("toxic"), docs.drop("text"))
        assert model.severity(f"vwxyz {insults}") >= toxicity.REJECT_FROM > model.severity("vwxyz abcde")


def test_odd_rows_and_no_labels(spark, odd_docs, no_docs, odd_rows):
    none = toxicity.train(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    for model in (none, toxicity.OrdinalModel({"text": 9.0}, [1.0, 2.0, 3.0])):
        kept = toxicity.not_toxic(odd_docs, model)
        assert kept.schema.simpleString() == odd_docs.schema.simpleString()
        assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, odd_rows))
    assert toxicity.not_toxic(no_docs, none).count() == 0
    assert toxicity.not_toxic(odd_docs, toxicity.OrdinalModel({"id": 9.0}, [1.0])).count() == len(odd_rows) - 1
