"""SimHash groups against all pairs of plainly computed fingerprints."""

from __future__ import annotations

import random
import re

import xxhash

from rigroll.llm import simhash


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    spans = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(codes, most_bits=4):
    """Least id reachable for each id, comparing all pairs."""
    least = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= most_bits and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_documents_match_all_pairs(odd_docs, odd_rows):
    codes = {r[0]: _fingerprint(r[1]) for r in odd_rows if r[0] is not None}
    got = simhash.near_duplicates(odd_docs).where("id is not null").collect()
    assert len(got) == len(odd_rows) - 1
    assert {r.id: r.code % 2**64 for r in got} == codes
    assert {r.id: r.component for r in got} == _components(codes)


def test_links_at_every_distance_and_in_blocks(spark):
    rng = random.Random(1)
    codes = {0}
    for _ in range(40):
        base = rng.getrandbits(64)
        codes.add(base)
        for bits in (1, 3, 4, 5):
            codes.add(base ^ sum(1 << b for b in rng.sample(range(64), bits)))
    codes |= {sum(1 << b for b in rng.sample(range(8), 3)) for _ in range(30)}
    signed = [(c - 2**64 if c >= 2**63 else c,) for c in codes]
    expected = _components({c: c for c in codes})
    for block in (5, 2048):
        edges = simhash.near_codes(spark.createDataFrame(signed, "code long"), block=block).collect()
        least = {c: c for c in codes}
        for _ in range(len(codes)):
            for a, b in ((e.a % 2**64, e.b % 2**64) for e in edges):
                least[a] = least[b] = min(least[a], least[b])
        assert least == expected


def test_one_document_of_each_group_stays(odd_docs, no_docs, odd_rows):
    kept = simhash.one_of_each(odd_docs)
    assert kept.schema.simpleString() == odd_docs.schema.simpleString()
    least = _components({r[0]: _fingerprint(r[1]) for r in odd_rows if r[0] is not None})
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(least.values()))
    assert kept.where("doc_id is null").count() == 1
    assert simhash.one_of_each(no_docs).count() == 0


def test_texts_that_share_an_id_go_only_as_copies(spark):
    long = " ".join(f"word{i}" for i in range(40))
    rows = [(1, long), (2, long), (2, "another text that nothing else is like"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, map(tuple, simhash.one_of_each(docs).collect()))) == sorted(map(str, {rows[0], rows[2], rows[3]}))


def test_joins_pass_nothing_through_the_driver(odd_docs):
    for found in (simhash.near_duplicates(odd_docs), simhash.one_of_each(odd_docs)):
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
