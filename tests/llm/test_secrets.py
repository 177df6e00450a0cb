"""Secret scanning against plain patterns; all credentials here are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rigroll.llm import secrets

PLAIN = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def _plain(text):
    found = [
        (m.start(), k, m.end()) for k, (p, ok) in enumerate(PLAIN.values()) for m in re.finditer(p, text or "", re.ASCII) if ok(m)
    ]
    return ",".join(f"{list(PLAIN)[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_base_spans_match_plain_patterns(spark):
    rng = random.Random(2)
    parts = ["é𝄞", " ", "token=", "token: ", "Password = '", "secret:abcdef", "abc", "AKIA", "AKIA" + "Q7" * 9, "0a" * 13, "f" * 23, "api_key", "=", '"', "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(400)] + [None, "", "token=token:abcdefgh"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = secrets.with_secrets(rows).select("id", secrets.as_text(secrets.base_parts(F.col("secrets"))).alias("s")).collect()
    assert {r.id: r.s for r in got} == {i: _plain(t) for i, t in enumerate(texts)}


def test_weak_parts_count_only_together(spark):
    name, value, place = "login=build-bot", "Zx81QmPl0aWv77Ty", "redis://cache.local:6379"
    cases = {
        name: set(), value: set(), place: set(), f"{name} {place}": set(),
        f"{name}\n{value}": {"ident", "opaque"},
        f"{name} at {place} with {value}": {"ident", "opaque", "endpoint"},
        f"{name} {'. ' * 200} {value}": set(),
        f"{place} password=hunter22 user=ann": {"assign", "ident", "endpoint"},
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    kinds = F.transform("secrets", lambda s: secrets.kind_name(s["rank"]))
    assert {r.text: set(r.k) for r in secrets.with_secrets(rows).select("text", kinds.alias("k")).collect()} == cases


def test_scopes_match_a_plain_version(spark):
    """Parts of any length link when no stretch of ``GAP`` characters between them is free of parts."""
    rng = random.Random(5)
    words = ["login=build-bot", "Zx81QmPl0aWv77Ty", "q7Rt" * 1250, "redis://cache.local:6379", "password=hunter22", "AKIA" + "B7" * 9]
    texts = [f"user=ann {'q7Rt' * 1250}"] + [
        " ".join(rng.choice(words) + " " + ". " * rng.choice([0, 3, 60, 98, 99, 100, 130]) for _ in range(rng.randint(1, 6))) for _ in range(150)
    ]
    patterns = [re.compile(p) for p in secrets.PATTERNS.values()]
    names = list(secrets.PATTERNS)

    def plain(text):
        account = patterns[1].search(text) or patterns[3].search(text)
        parts = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) if k < 4 or account for m in p.finditer(text))
        scopes, end = [], None
        for part in parts:
            if end is None or part[0] - end >= secrets.GAP:
                scopes.append([])
            scopes[-1].append(part)
            end = max(part[2], end or 0)
        kept = []
        for scope in scopes:
            kinds = {names[k] for _, k, _ in scope}
            account, secret = kinds & {"access", "ident"}, kinds & {"assign", "hex", "opaque"}
            needs = {"ident": secret, "opaque": account, "endpoint": account and secret}
            kept += [p for p in scope if needs.get(names[p[1]], True)]
        return ",".join(f"{names[k]}:{a}:{b}" for a, k, b in kept)

    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.s for r in secrets.with_secrets(rows).select("id", secrets.as_text(F.col("secrets")).alias("s")).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert got[0] == "ident:0:8,opaque:9:5009"


def test_redaction_and_odd_rows(spark, odd_docs, no_docs, odd_rows):
    docs = spark.createDataFrame([(1, "é token=abcdef0123456789abcdef0123 and AKIA" + "A1" * 8, 62)], "doc_id long, text string, n_chars int")
    assert tuple(secrets.redacted(docs).first()) == (1, "é [secret] and [secret]", 23)
    out = secrets.redacted(odd_docs)
    assert out.schema.simpleString() == odd_docs.schema.simpleString()
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, odd_rows))
    assert secrets.redacted(no_docs).count() == 0
