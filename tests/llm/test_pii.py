"""Personal data: strict spans against plain patterns; all data here is made up."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from rigroll.llm import pii
from rigroll.llm.boosting import boost


def _digits(text):
    return re.sub("[^0-9]", "", text)


def _luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


PLAIN = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m[0])) <= 19 and _luhn(_digits(m[0]))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m[0])) <= 15),
)


def _plain(text):
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(PLAIN) for m in re.finditer(p, text) if ok(m))


def test_strict_spans_match_plain_patterns():
    rng = random.Random(6)
    parts = ["@", ".", "a", "b-c", "_", "é", " ", "-", "+", "(", "1", "255", "4111 1111 1111 1111", "378282246310005", "+49 (30) 123456", "0007", "x@y.z", "9" * 30]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert pii.strict_spans(text) == _plain(text), text


def test_trees_learn_a_joint_rule():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 16, (4000, 5))
    y = ((x[:, 1] > 7) & (x[:, 3] < 5)).astype(float)
    model = boost(x[:3000], y[:3000])
    assert ((model.chance(x[3000:]) > 0.5) == y[3000:]).mean() > 0.99


def test_like_numbers_are_added(spark):
    """Numbers grouped like known phone numbers are found without their plus sign."""
    rng = random.Random(1)

    def number(plus):
        return f"call {plus}{rng.randint(10, 99)} {rng.randint(100, 999)} {rng.randint(1000, 9999)} {rng.randint(10, 99)} now"

    texts = [number("+") for _ in range(600)] + [f"part {rng.randint(10**7, 10**8)}" for _ in range(600)] + [number("")]
    rows = spark.createDataFrame([(t, (i,)) for i, t in enumerate(texts)], "text string, row struct<id:int>")
    got = {r.row.id: r for r in pii.personal_data(rows).collect()}
    assert [s.kind for s in got[1200].spans] == [3] and not got[1200].strict
    assert all(len(got[i].strict) == 1 == len(got[i].spans) for i in range(600))
    assert not any(got[i].spans for i in range(600, 1200))


def test_common_variants_are_found(spark):
    """A third of the numbers lacks the plus sign, a third of the addresses is spelt out."""
    rng = random.Random(5)
    texts = []
    for i in range(600):
        sign, at, dot = ("", " (at) ", " (dot) ") if i % 3 == 0 else ("+", "@", ".")
        texts.append(f"call {sign}{rng.randint(10, 99)} {rng.randint(100, 999)} {rng.randint(1000, 9999)} {rng.randint(10, 99)} now")
        texts.append(f"write to user{rng.randint(10, 99)}{at}mail{dot}org today")
        texts.append(f"part {rng.randint(10**7, 10**8)} is @ home. Then")
    rows = spark.createDataFrame([(t, (i,)) for i, t in enumerate(texts)], "text string, row struct<id:int>")
    got = {r.row.id: [s.kind for s in r.spans] for r in pii.personal_data(rows).collect()}
    assert [sum(got[i] == kinds for i in range(k, 1800, 3)) for k, kinds in enumerate(([3], [0], []))] == [600, 600, 600]


def test_few_numbers_among_very_many_candidates_count(spark):
    """A form that one candidate in thousands has is learnt like any other."""
    rng = random.Random(8)

    def number(plus):
        return f"call {plus}{rng.randint(10, 99)} {rng.randint(100, 999)} {rng.randint(1000, 9999)} {rng.randint(10, 99)} now"

    parts = [" ".join(f"part {rng.randint(10**7, 10**8 - 1)}" for _ in range(1000)) for _ in range(400)]
    texts = [number("") for _ in range(20)] + [number("+") for _ in range(60)] + parts
    rows = spark.createDataFrame([(t, (i,)) for i, t in enumerate(texts)], "text string, row struct<id:int>")
    got = {r.row.id: [s.kind for s in r.spans] for r in pii.personal_data(rows).collect()}
    assert [got[i] for i in range(len(texts))] == [[3]] * 80 + [[]] * 400


def test_examples_are_added_up_alike_in_one_or_many_tasks(spark):
    x = np.random.default_rng(9).integers(0, 16, (900, 13))
    x[:, 0] %= 4
    rows = [([(bool(f[2] > 9), f.tolist())],) for f in x]
    found = spark.createDataFrame(rows, "candidates array<struct<strict:boolean,features:array<int>>>")
    (here, low), (there, other) = pii.learn(found), pii.learn(found, few=200)
    assert len(here.trees) == 40 and np.allclose(here.chance(x), there.chance(x)) and np.allclose(low, other)


def test_odd_rows(odd_docs, no_docs, odd_rows):
    for docs, n in ((odd_docs, len(odd_rows)), (no_docs, 0)):
        found = pii.personal_data(docs.select("text", F.struct("doc_id", "row").alias("row")))
        assert [r.spans for r in found.collect()] == [[]] * n
