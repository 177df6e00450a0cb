"""Resampling against scores from plain loops and a full sort."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rigroll.llm import resampling


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _features(text, most):
    words = _words(text)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 50 for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def _expected(docs, target, percent, least, seed, most):
    source = Counter(b for _, t in docs for b in _features(t, most))
    wanted = Counter(b for t in target for b in _features(t, most))
    gain = {
        b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 50) / ((source[b] + 1) * (wanted.total() + 50))))
        for b in range(50)
    }
    rows = []
    for doc_id, text in docs:
        found = _features(text, most)
        weight = math.floor(sum(gain[b] for b in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, len(_words(text)) >= least))
    fit = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = [(*r[:4], i + 1) for i, r in enumerate(fit[: percent * len(fit) // 100])]
    rest = fit[len(drawn) :] + [r for r in rows if not r[4]]
    return sorted(drawn + [(*r[:4], None) for r in rest], key=str)


@pytest.mark.parametrize("percent,most", [(10, 1), (55, 2), (0, 1), (100, 1)])
def test_draws_the_highest_scores(spark, odd_docs, odd_rows, percent, most):
    target = ["ab cd de", None, "Éab a b c " * 9]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(odd_docs, table, percent, 3, 7, 50, most)
    docs = [(r[0], r[1]) for r in odd_rows]
    assert sorted(map(tuple, got.collect()), key=str) == _expected(docs, target, percent, 3, 7, most)


def test_likeness_raises_the_chance(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "red green blue").otherwise("one two three").alias("text")
    )
    got = resampling.resample(docs, docs.where("doc_id % 2 = 0").limit(50), 20, 1)
    drawn = [r.doc_id for r in got.where("rank is not null").collect()]
    assert len(drawn) == 600 and sum(d % 2 == 0 for d in drawn) > 350


def test_quickselect_finds_every_place(spark):
    values = [5, 5, 5, 1, 9, 9, 2, 7, None, 5]
    keys = spark.createDataFrame([((v is None, v),) for v in values], "key struct<none: boolean, v: int>")
    order = sorted(((v is None, v or 0), v) for v in values)
    for k in (1, 4, 7, 10):
        key = resampling.least_key(keys, k, pivots=2)
        assert spark.range(1).select(key.alias("k")).first().k.v == order[k - 1][1]
    assert resampling.least_key(keys, 11, pivots=2) is None


def test_no_documents(spark, no_docs):
    assert resampling.resample(no_docs, no_docs).count() == 0
