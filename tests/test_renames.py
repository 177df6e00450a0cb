"""Planted header renames are found, and unlike columns are not paired; all files are made up."""

from __future__ import annotations

import random

from rigroll.operators.landed import parse_files
from rigroll.operators.renames import header_renames

RENAMED = {"status": "Test Status", "bit_errors": "bit_err", "host": "hostname", "duration_s": "duration"}


def test_planted_renames(spark):
    rng, files = random.Random(4), []
    for i in range(60):
        columns = {
            "host": lambda: f"rig-{rng.randint(0, 9):02}", "lane": lambda: str(rng.randint(0, 7)), "status": lambda: rng.choice(["PASS", "FAIL"]),
            "bits_tested": lambda: str(rng.randint(10**12, 10**13)), "bit_errors": lambda: str(rng.randint(0, 40)),
            "duration_s": lambda: f"{rng.uniform(20, 90):.2f}", "timestamp": lambda: f"2026-05-{rng.randint(1, 28):02}T10:00:00",
        }
        names = {c: RENAMED.get(c, c) if i % 6 == 0 else c for c in columns}
        # Unlike anything known: by its values, by its name, and because the real column stands beside it.
        extra = {"statuses": lambda: rng.choice("xyz") * 30, "colour": lambda: rng.choice(["PASS", "FAIL"]), "lanes": lambda: str(rng.randint(0, 7))}
        rows = [",".join(f() for f in (columns | extra).values()) for _ in range(8)]
        files.append((f"f{i}.csv", bytearray("\n".join([",".join([*names.values(), *extra]), *rows]).encode())))
    parsed = parse_files(spark.createDataFrame(files, "file_name string, content binary"))
    got = {r.header_name: (r.column_header, r.files) for r in header_renames(parsed).collect()}
    # Known columns stand beside unknown ones in other files only.
    assert got == {new: (old, 10) for old, new in RENAMED.items()}
    assert header_renames(parsed.limit(0)).count() == 0
