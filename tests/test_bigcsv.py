"""One large CSV file, cut anywhere, against parsing it whole."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rigroll.functions.csvtext import parse_csv_body
from rigroll.sources import bigcsv

# Made up for the tests: cells with every character that matters to the format.
CELLS = ["a", "", '"x, y"', '"two\nlines"', '"say ""hi"""', '""', '"""\n"""', 'inch 5" wide', "é\U0001f600", '"\r\n"', "NA", '""""']


def _text(rng: random.Random, rows: int) -> str:
    lines = ["h1,h2,h3", *(",".join(rng.choice(CELLS) for _ in range(rng.randint(2, 3))) for _ in range(rows))]
    return "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines)


def _record_starts(data: bytes) -> set[int]:
    """Places after a line feed outside quoted cells, by walking over all bytes."""
    inside, cell_start, i, out = False, True, 0, set()
    while i < len(data):
        c = data[i : i + 1]
        if inside:
            if c == b'"':
                if data[i + 1 : i + 2] == b'"':
                    i += 1
                else:
                    inside = False
            cell_start = False
        elif c == b'"' and cell_start:
            inside = True
        else:
            cell_start = c in b",\r\n"
            if c == b"\n":
                out.add(i + 1)
        i += 1
    return out


def test_every_split_finds_its_first_record():
    rng = random.Random(1)
    for _ in range(60):
        data = _text(rng, 12).encode()
        expected, size = _record_starts(data), rng.randint(1, 40)
        is_open, found = False, set()
        for start in range(0, len(data), size):
            end, lead = min(start + size, len(data)), min(start, 1)
            more = end
            while data[more - 1 : more + 1] == b'""':
                more += 1
            part = np.frombuffer(data[start - lead : more], np.uint8)
            if_closed, if_open, a, b = bigcsv.scan_split(part, lead, end - start + lead)
            first = b if is_open else a
            own = [s for s in expected if start < s <= end]
            assert (None if first is None else start + first) == (min(own) if own else None)
            is_open = if_open if is_open else if_closed


def _read(spark, scratch, data: bytes, split: int):
    path = f"{scratch}/one-{split}-{len(data)}.csv"
    with open(path, "wb") as f:
        f.write(data)
    return bigcsv.read_large_file(spark, f"file://{path}", split)


@pytest.mark.parametrize("split", [97, 1000, 1 << 20])
def test_rows_are_those_of_the_whole_file(spark, scratch, split):
    data = ("﻿" + _text(random.Random(split), 150)).encode()
    header, rows, reason = parse_csv_body(data)
    assert reason is None
    file = _read(spark, scratch, data, split)
    assert (file.header, file.malformed) == (header, None)
    assert [(r.record_idx, r.cells) for r in sorted(file.rows.collect())] == list(enumerate(rows))
    second = [r[0] for r in file.rows.select(file.cell("h2"), "record_idx").orderBy("record_idx").collect()]
    assert second == [r[1] if r[1] not in ("", "NA") else None for r in rows]
    assert file.rows.select(file.cell("none")).where("none is not null").count() == 0


@pytest.mark.parametrize(
    "data",
    [b"a,b\n1,2\n\xff,3\n" * 3, b'a,b\n1,2\n"never closed,3\n4,5\n', b"a,b\n1,2\n1,2,3\n4,5\n", b"", b"\n\n", b"a,b\n", b"a,b\n1\n"],
)
def test_malformed_files_are_dropped_whole(spark, scratch, data):
    header, rows, reason = parse_csv_body(data)
    file = _read(spark, scratch, data, 7)
    assert (file.header, file.malformed) == (header, reason)
    assert [r.cells for r in sorted(file.rows.collect())] == ([] if reason else rows)
