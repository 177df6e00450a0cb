"""Passage search against a plain scan of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from rigroll.llm import decontaminate
from rigroll.llm.fm_index import FmIndex, suffix_order

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _hits(text, tests, width):
    words, hit, items = _words(text), set(), set()
    for item, test in tests:
        own = _words(test)
        for k in range(max(1, len(own) - width + 1) if own else 0):
            window = own[k : k + width]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    items.add(str(item))
    return words, hit, sorted(items)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(0)
    for size in (1, 2, 5, 30, 400):
        text = np.append(rng.integers(0, 4, size), 0)
        assert sorted(suffix_order(text).tolist()) == list(range(len(text)))
        index = FmIndex(text)
        patterns = np.array([[a, b, c] for a in (1, 2, 3) for b in (1, 2, 3) for c in (1, 2, 3)])
        found = {tuple(p): [] for p in patterns.tolist()}
        for w, low, high in zip(*index.search(patterns)):
            found[tuple(patterns[w].tolist())] = sorted(index.locate(np.arange(low, high)).tolist())
        for p, places in found.items():
            assert places == [i for i in range(len(text) - 2) if tuple(text[i : i + 3].tolist()) == p]


def test_documents_match_plain_scan(spark, odd_docs, odd_rows):
    rng = random.Random(9)
    letters = [(i, " ".join(rng.choice("ab") for _ in range(rng.randint(0, 30)))) for i in range(100, 140)]
    rows = [(r[0], r[1]) for r in odd_rows if len(r[1] or "") < 5000] + letters
    tests = [(1, "a b a a, B b"), (2, "b b"), (3, ""), (4, None), (5, "nothing like it"), (2, "a a a a a a"), (7, odd_rows[3][1]), (8, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("text", F.struct("doc_id").alias("row"))
    items = spark.createDataFrame(tests, "item_id long, text string")
    for options in ({}, {"shard_words": 50}, {"block_bytes": 100}):
        got = decontaminate.find_passages(docs, items, width=4, **options).collect()
        assert len(got) == len(rows)
        by_id = {r.row.doc_id: r for r in got}
        for doc_id, text in rows:
            words, hit, found = _hits(text, tests, 4)
            r = by_id[doc_id]
            assert (r.n_words, r["items"]) == (len(words), found)
            assert {i for s in r.spans for i in range(s.start, s.end)} == hit


def test_cut_texts_hold_no_window(spark, odd_docs, no_docs, odd_rows):
    # Cutting the middle phrase brings the outer words together as the same phrase.
    tests = [(1, "red green blue"), (2, odd_rows[3][1])]
    items = spark.createDataFrame(tests, "item_id long, text string")
    docs = spark.createDataFrame([(1, "So red green red GREEN blue, blue! end", 39), (2, "red green blue", 14)], "doc_id long, text string, n_chars int")
    assert [tuple(r) for r in decontaminate.without_passages(docs, items).collect()] == [(1, "So ! end", 8)]
    kept = decontaminate.without_passages(odd_docs, items)
    assert kept.schema.simpleString() == odd_docs.schema.simpleString()
    assert kept.count() == len([r for r in odd_rows if r[1] != odd_rows[3][1]])
    assert decontaminate.without_passages(no_docs, items).count() == 0
    assert decontaminate.without_passages(odd_docs, items.limit(0)).count() == len(odd_rows)


def test_blocks_of_tests_act_as_one(spark):
    """Overlapping hits of different blocks count once, and a cut by one block opens no window of another."""
    tests = [(i, t) for i, t in enumerate(["b c d", "c d e", "d e f", "a x y", "red blue", "green"])]
    items = spark.createDataFrame(tests, "item_id long, text string")
    text = "a b c d e f x y end red green blue last"
    rows = spark.createDataFrame([(text, (1,))], "text string, row struct<id:int>")
    for size in (64 << 20, 70):
        found = decontaminate.find_passages(rows, items, width=3, block_bytes=size).first()
        assert [tuple(s) for s in found.spans] == [(1, 6), (10, 11)]
        clean = decontaminate.without_passages(spark.createDataFrame([(1, text)], "doc_id int, text string"), items, 3, size)
        assert clean.first().text.split() == ["end", "last"]


def test_tests_without_an_id_are_searched(spark):
    items = spark.createDataFrame([(None, "red green blue"), (2, "one two")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so red green blue end")], "doc_id int, text string")
    found = decontaminate.find_passages(docs.select("text", F.struct("doc_id").alias("row")), items).first()
    assert ([tuple(s) for s in found.spans], found["items"]) == ([(1, 4)], [])
    assert decontaminate.without_passages(docs, items).first().text.split() == ["so", "end"]
