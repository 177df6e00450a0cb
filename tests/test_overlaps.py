"""Overlapping files against comparing all pairs row by row; all files are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from rigroll.functions.csvtext import parse_csv_body
from rigroll.functions.text import NA_TOKENS
from rigroll.operators.landed import parse_files
from rigroll.operators.overlaps import overlapping_files


def _file(rng, rows, columns):
    names = rng.sample(columns, len(columns))
    return "\n".join([",".join(names), *(",".join(r.get(n, "") for n in names) for r in rows)]).encode()


def _expected(files):
    rows = {}
    for name, data in files.items():
        header, cells, _ = parse_csv_body(data)
        keys = [tuple(sorted((h, c) for h, c in zip(header, r) if c not in NA_TOKENS)) for r in cells]
        rows[name] = Counter(k for k in keys if k)
    out = set()
    for a, b in combinations(sorted(n for n in rows if rows[n]), 2):
        shared = (rows[a] & rows[b]).total()
        least = min(rows[a].total(), rows[b].total())
        if 2 * shared > least:
            out.add((a, b, rows[a].total(), rows[b].total(), shared, shared / least))
    return out


def test_pairs_match_all_comparisons(spark):
    rng = random.Random(3)
    common = [{"host": "h", "lane": str(i), "status": "PASS"} for i in range(4)]
    pool = [{"host": "h", "lane": str(i), "bits": str(i * i), "status": rng.choice(["PASS", "NA", "FAIL"])} for i in range(60)]
    columns, files = ["host", "lane", "bits", "status", "notes"], {}
    for i in range(45):
        rows = common + rng.sample(pool[: rng.choice([12, 60])], rng.randint(0, 10)) + rng.choices(pool[:5], k=rng.randint(0, 4))
        files[f"f{i:02}.csv"] = _file(rng, rows, columns)
    files["copy.csv"] = files["f03.csv"]
    files["reordered.csv"] = _file(rng, common[:2] + pool[:9], columns[::-1])
    files["again.csv"] = _file(rng, (common[:2] + pool[:9])[::-1], [*columns, "empty"])
    files |= {"none.csv": b"host,lane\n", "blank.csv": b"host,lane\n,NA\n", "bad.csv": b'host\n"open'}
    table = spark.createDataFrame([(n, bytearray(d)) for n, d in files.items()], "file_name string, content binary")
    got = {tuple(r) for r in overlapping_files(parse_files(table)).collect()}
    expected = _expected({n: d for n, d in files.items() if n != "bad.csv"})
    assert got == expected
    assert {("copy.csv", "f03.csv"), ("again.csv", "reordered.csv")} <= {r[:2] for r in got}


def test_no_files(spark):
    assert overlapping_files(parse_files(spark.createDataFrame([], "file_name string, content binary"))).count() == 0
