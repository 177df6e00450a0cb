"""Landing-folder consolidation against a plain-Python brute force.

The brute force re-derives every report from the landed files one by one,
with ordinary loops and dictionaries, and the Spark queries must agree.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import duck, normalise, table_root
from rigroll.functions.csvtext import parse_csv_body
from rigroll.functions.text import NA_TOKENS
from rigroll.operators import landed as L
from rigroll.plans import collect_sql
from rigroll.plans import landed as P
from rigroll.sources import landing

WINNER_BYTES_SQL = (
    "WITH "
    + collect_sql.COLLECTION_CTE
    + """
SELECT w.landed_name, b.content FROM (
  SELECT *, row_number() OVER (PARTITION BY landed_name ORDER BY last_req_pos DESC, att_pos DESC) AS rn
  FROM writes
) w JOIN attachment_bodies b USING (uri) WHERE rn = 1
"""
)


def _strip(s):
    return s.strip()


def _system(host):
    if host is None or host in NA_TOKENS or _strip(host) == "":
        return None
    return _strip(host)


def _firmware(name):
    for pat in (r"erisc_v\d+_\d+_\d+", r"v\d+_\d+_\d+"):
        m = re.search(pat, name)
        if m:
            return m.group(0)
    return None


def _kind(test_type, name):
    if test_type == "TestType.SERDES_PRBS":
        return "PRBS"
    if test_type == "TestType.SIMPLE_PACKET":
        return "DATA"
    if "prbs_test" in name.lower():
        return "PRBS"
    if "data_test" in name.lower():
        return "DATA"
    return None


def _cell(row, header, name):
    if name not in header:
        return None
    i = header.index(name)
    return row[i] if i < len(row) else None


def _value(v):
    return None if v is None or v in NA_TOKENS else v


def _type_of(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "double"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in vals):
        return "bigint"
    num = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|infinity|nan)"
    if all(re.fullmatch(num, v, re.I) for v in vals):
        return "double"
    if all(v.lower() in ("true", "false") for v in vals):
        return "boolean"
    return "string"


def landed_bytes(root):
    _, rows = duck(root, WINNER_BYTES_SQL)
    return {name: bytes(content) for name, content in rows}


class Brute:
    def __init__(self, files):
        self.files = files
        self.scanned = {
            n: b for n, b in self.files.items()
            if n.endswith(".csv") and not n.startswith(("_", ".")) and len(b) > 0
        }
        self.parsed = {n: parse_csv_body(b) for n, b in self.scanned.items()}
        self.catalog = {}
        for n, (header, rows, _) in self.parsed.items():
            first = rows[0] if rows else []
            system = _system(_cell(first, header, "host")) if rows else None
            fw = _firmware(n)
            kind = _kind(_cell(first, header, "test_type") if rows else None, n)
            reason = "no_host" if system is None else "no_firmware" if fw is None else "no_kind" if kind is None else None
            self.catalog[n] = (system, fw, kind, reason)
        self.admitted = {n: c for n, c in self.catalog.items() if c[3] is None}
        self.good = {n: c for n, c in self.admitted.items() if self.parsed[n][2] is None}

    def compiled(self):
        out, counters = [], Counter()
        for n in sorted(self.good):
            system, fw, kind, _ = self.good[n]
            header, rows, _ = self.parsed[n]
            for i, row in enumerate(rows):
                key = (system, fw, kind)
                out.append((system, fw, kind, counters[key], n, i,
                            _value(_cell(row, header, "host")), _value(_cell(row, header, "test_type")),
                            _value(_cell(row, header, "status"))))
                counters[key] += 1
        return out

    def cells(self, names):
        for n in names:
            header, rows, reason = self.parsed[n]
            if reason is not None:
                continue
            for i, row in enumerate(rows):
                for j, col in enumerate(header):
                    yield n, i, j, col, (row[j] if j < len(row) else None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = table_root(request.param)
    return root, Brute(landed_bytes(root))


def _same(df, expected):
    assert normalise(df.collect()) == normalise(expected)


def test_scan_and_skipped(spark, case):
    root, b = case
    _same(P.scan_files(spark, root), [(n, len(x)) for n, x in b.scanned.items()])
    skipped = []
    for n, x in b.files.items():
        if n in b.scanned:
            continue
        reason = "extension_case" if not n.endswith(".csv") else "hidden_name" if n.startswith(("_", ".")) else "zero_bytes"
        skipped.append((n, reason))
    _same(P.case_skipped_landings(spark, root), skipped)


def test_probe_and_catalog(spark, case):
    root, b = case
    probe = []
    for n, (header, rows, _) in b.parsed.items():
        first = rows[0] if rows else []
        probe.append((n, header, bool(rows), _cell(first, header, "host"), _cell(first, header, "test_type")))
    _same(P.probe_first_row(spark, root), probe)
    _same(P.file_catalog(spark, root), [(n, *c) for n, c in b.catalog.items()])
    _same(P.admit_files(spark, root), [(n, *c[:3]) for n, c in b.admitted.items()])


def test_quarantine_and_groups(spark, case):
    root, b = case
    bad = [(n, b.parsed[n][2]) for n in b.admitted if b.parsed[n][2] is not None]
    _same(P.skip_bad_files(spark, root), bad)
    groups = defaultdict(lambda: ([], []))
    for n, (system, fw, kind, _) in b.admitted.items():
        groups[(system, fw)][0 if kind == "PRBS" else 1].append(n)
    _same(P.group_files(spark, root), [(s, f, sorted(p), sorted(d)) for (s, f), (p, d) in groups.items()])


def test_read_results_and_compile(spark, case):
    root, b = case
    _same(P.read_results(spark, root), [(n, i, j, c, _value(v)) for n, i, j, c, v in b.cells(b.scanned)])
    _same(P.compile_results(spark, root), b.compiled())


def test_types_conflicts_and_tokens(spark, case):
    root, b = case
    by_kind, by_file = defaultdict(list), defaultdict(list)
    for n, i, j, col, v in b.cells(b.good):
        kind = b.good[n][2]
        by_kind[(kind, col)].append(_value(v))
        by_file[(kind, n, col)].append(_value(v))
    _same(P.infer_types(spark, root), [(k, c, _type_of(v)) for (k, c), v in by_kind.items()])
    types = defaultdict(set)
    files = Counter()
    for (kind, n, col), vals in by_file.items():
        if any(v is not None for v in vals):
            types[(kind, col)].add(_type_of(vals))
            files[(kind, col)] += 1
    _same(
        P.type_conflicts(spark, root),
        [(k, c, sorted(t), files[(k, c)]) for (k, c), t in types.items() if len(t) > 1],
    )
    cells, token_files = Counter(), defaultdict(set)
    for n, i, j, col, v in b.cells(b.scanned):
        if v is not None and v in NA_TOKENS:
            cells[(col, v)] += 1
            token_files[(col, v)].add(n)
    _same(P.null_token_audit(spark, root), [(c, t, k, len(token_files[(c, t)])) for (c, t), k in cells.items()])


def test_header_drift(spark, case):
    root, b = case
    by = defaultdict(list)
    for n, (header, _, _) in b.parsed.items():
        by[tuple(header)].append(n)
    _same(P.header_drift_report(spark, root), [(list(h), len(ns), min(ns), len(h)) for h, ns in by.items()])


def test_row_numbers_continue_across_ranges(spark):
    from rigroll.operators.landed import compiled_rows

    # One big group spread over every range partition, plus a small second group.
    files = [(f"f{i:03d}.csv", "s1", "v1_0_0", "PRBS", ["host"], [["h"]] * (i % 5 + 1), 0, None) for i in range(60)]
    files += [("g.csv", "s2", "v1_0_0", "DATA", ["host"], [["h"], ["h"]], 0, None)]
    df = spark.createDataFrame(
        files,
        "file_name string, system string, firmware string, kind string, header array<string>, "
        "rows array<array<string>>, start long, malformed string",
    )
    got = sorted((r.system, r.row_no, r.file_name, r.row_idx) for r in compiled_rows(df).collect())
    expected, counters = [], {}
    for name, system, *_rest in sorted(files):
        for j in range(len(_rest[3])):
            n = counters.get(system, 0)
            expected.append((system, n, name, j))
            counters[system] = n + 1
    assert got == sorted(expected)


def test_files_in_pieces_give_the_same_reports(spark):
    """Labels, rows, row numbers and types do not depend on how many pieces a file is parsed into."""
    from rigroll.operators import landed as L

    body = "host,lane,note\nrig1,0,\n" + "".join(f"other,{i},{'NA' if i % 3 else i / 2}\n" for i in range(1, 300))
    files = [(f"v1_0_{i}_prbs_test_{j}.csv", body.encode()) for i in range(2) for j in range(2)]
    files += [("v1_0_0_prbs_test_bad.csv", (body + "1,2,3,4\n").encode()), ("v1_0_0_data_test.csv", b"host,lane\nrig1,x\n")]
    table = spark.createDataFrame(files, "file_name string, content binary")

    def reports(piece_chars):
        parsed = L.parse_files(table, piece_chars)
        admitted = L.admitted_files(parsed)
        found = (
            L.file_catalog(parsed), L.skip_bad_files(admitted), L.read_results(parsed), L.compiled_rows(admitted, ("host", "lane")),
            L.infer_types(admitted), L.type_conflicts(admitted), L.landed_group_summary(admitted), L.header_drift_report(parsed),
        )
        return parsed.count(), [normalise(f.collect()) for f in found]

    (few, whole), (many, pieces) = reports(L.PIECE_CHARS), reports(500)
    assert few == len(files) and many > 5 * few
    assert whole == pieces


def test_a_worker_holds_a_few_megabytes_of_cells(spark):
    content = b"host,status\n" + b"rig1,PASS\n" * 400_000
    files = spark.createDataFrame([("a.csv", bytearray(content))], "file_name string, content binary")
    pieces = L.parse_files(files).select("start", F.size("rows").alias("n")).orderBy("start").collect()
    assert sum(p.n for p in pieces) == 400_000
    assert max(p.n for p in pieces) * 10 < 2_000_000


def test_many_small_files_are_read_in_few_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "TASKS_PER_CORE", 1)
    # Spark by itself puts about 32 small files into a task.
    names = [f"f{i}.csv" for i in range(100 * spark.sparkContext.defaultParallelism)]
    for name in names:
        (Path(scratch) / name).write_text(f"n\n{name}\n")
    files = landing.scan_folder(spark, f"file://{scratch}")
    assert files.select("file_name").rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    rows = L.parse_files(files).select("file_name", F.col("rows")[0][0].alias("cell"), "n_rows").collect()
    assert sorted(map(tuple, rows)) == sorted((name, name, 1) for name in names)


@pytest.mark.parametrize("piece_chars", [10, 1000])
def test_pieces_count_their_rows(spark, piece_chars):
    data = [("a.csv", b"n,t\n1,x\n2,yy\n3,zzz\n4,x\n"), ("none.csv", b"n,t\n"), ("wide.csv", b"n\n1\n1,2\n")]
    pieces = L.parse_files(spark.createDataFrame(data, "file_name string, content binary"), piece_chars)
    assert pieces.where(F.col("n_rows") != F.size("rows")).count() == 0
    counts = {r.file_name: r.n for r in pieces.groupBy("file_name").agg(F.sum("n_rows").alias("n")).collect()}
    assert counts == {"a.csv": 4, "none.csv": 0, "wide.csv": 0}
