"""Filter interactions against applying the filters document by document, in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from rigroll.llm import filter_audit


def _failed(text, repeats):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        name
        for name, fails in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": repeats,
        }.items()
        if fails
    }


def _expected(docs, labels):
    """{(part, order, step): the seven counts}, from plain loops."""
    failed = []
    for i, (doc_id, source, text) in enumerate(docs):
        repeats = any(
            (t or "") == (text or "") and d is not None and (doc_id is None or d < doc_id)
            for j, (d, _, t) in enumerate(docs) if j != i
        )
        failed.append((source or "", _failed(text or "", repeats), labels.get(doc_id, (0, 0))))
    out, shapley = {}, Counter()
    for part in {p for p, _, _ in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [(f, marks) for p, f, marks in failed if p == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                shapley[part, name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(name in f for f, _ in everyone) - len(gone),
                    sum(f == {name} for f, _ in everyone), sum(m[0] for _, m in gone), sum(m[1] for _, m in gone),
                ]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def _rows(result):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in result.collect()}


def test_counts_match_plain_loops(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [plain, plain, plain + " #1", "few words", "few words", "SHOUT " * 60, "same " * 70, None, "", plain.upper()]
    docs = [(i, "ab"[i % 2] if i != 3 else None, t) for i, t in enumerate(texts)]
    labels = {0: (1, 0), 1: (1, 1), 3: (0, 1), 9: (1, 0)}
    got = filter_audit.filter_interactions(
        spark.createDataFrame(docs, "doc_id long, source string, text string"),
        spark.createDataFrame([(d, *m) for d, m in labels.items()], "doc_id long, quality int, toxic int"),
    )
    assert _rows(got) == _expected(docs, labels)


def test_odd_rows(spark, odd_docs, no_docs, odd_rows):
    labels = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = [(r[0], r[3], r[1]) for r in odd_rows]
    assert _rows(filter_audit.filter_interactions(odd_docs, labels)) == _expected(docs, {1: (1, 1)})
    assert filter_audit.filter_interactions(no_docs, labels).count() == 0


def test_every_edge_counts_its_orders():
    for n in (1, 3, 5):
        steps = Counter((before, f) for _, _, before, f in filter_audit.order_steps("ABCDE"[:n]))
        assert {(s, f): orders for s, f, orders in filter_audit.lattice(n)} == steps
