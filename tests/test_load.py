"""Typed loading of landed files and what is built on it, against plain Python."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from compare import normalise, table_root
from rigroll.operators import typed
from rigroll.plans import collect as C
from rigroll.plans import landed as LP
from rigroll.plans import load
from rigroll.plans.results import NothingSelected
from rigroll.sources import versions
from test_landed import Brute, landed_bytes, _cell, _value

LIMIT = {"int": 2**31, "bigint": 2**63}


def _convert(text: str, kind: str):
    if kind == "string":
        return text
    if kind in LIMIT:
        number = int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None
        return number if number is not None and -LIMIT[kind] <= number < LIMIT[kind] else None
    if kind == "double":
        form = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))"
        return float(text) if re.fullmatch(form, text) else None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def _expected(files: dict) -> list[dict]:
    out = []
    for name, (header, rows, malformed) in files.items():
        for i, row in enumerate(rows if malformed is None else []):
            record, bad = {"file_name": name, "row_idx": i}, 0
            for column, (title, kind) in typed.COLUMNS.items():
                text = _value(_cell(row, header, title))
                record[column] = None if text is None else _convert(text, kind)
                bad += text is not None and record[column] is None
            out.append(record | {"bad_cells": bad})
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    root = table_root(request.param)
    return root, Brute(landed_bytes(root))


def test_rows_are_typed_by_header(spark, case):
    root, brute = case
    got = load.load_landed_results(spark, root).collect()
    assert normalise(got) == normalise([tuple(r.values()) for r in _expected(brute.parsed)])


def test_tickets_are_retested_across_files(spark, case):
    root, brute = case
    owner = {r.landed_name: r.issue_key for r in C.land_winners(spark, root).collect()}
    last, failed = {}, {}
    for r in _expected(brute.parsed):
        link, status = (r["chip"], r["port"], r["lane"]), (r["status"] or "").strip().upper()
        if r["file_name"] not in brute.admitted or None in (*link, r["test_ts"]) or status not in ("PASS", "FAIL"):
            continue
        system, _, kind, _ = brute.admitted[r["file_name"]]
        link = (system, kind, *link)
        last[link] = max(last.get(link, ()), (r["test_ts"], r["file_name"].encode(), r["row_idx"], status))
        if status == "FAIL":
            failed.setdefault(owner[r["file_name"]], set()).add(link)
    expected = {
        key: (len(links), sum(last[x][3] == "PASS" for x in links), sum(last[x][3] == "FAIL" for x in links))
        for key, links in failed.items()
    }
    got = load.ticket_retest_report(spark, root).collect()
    assert {r.issue_key: tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_files_load_once_and_again_when_they_change(spark, scratch):
    """Made-up files: one good, one with bad cells, one malformed; then one changes."""
    def files(**texts):
        rows = [(f"{n}.csv", len(t), t.encode()) for n, t in texts.items()]
        return spark.createDataFrame(rows, "file_name string, bytes bigint, content binary")

    first = {"a": "host,lane,extra\nr1,1,x\n", "b": "lane,timestamp\n1.5,2024-02-30 00:00:00\n7,2024-02-29T01:02:03.5\n", "c": 'host\n"r'}
    assert load.load_results(files(**first), scratch).count() == 3
    bad = {(r.file_name, r.row_idx, r.column_name, r.text) for r in load.read_loaded(spark, scratch, "bad_cells").collect()}
    assert bad == {("b.csv", 0, "lane", "1.5"), ("b.csv", 0, "test_ts", "2024-02-30 00:00:00")}
    assert [r.file_name for r in load.read_loaded(spark, scratch, "quarantine").collect()] == ["c.csv"]
    assert [tuple(r) for r in load.read_loaded(spark, scratch, "unknown_headers").collect()] == [("a.csv", "extra")]
    before = {r.file_name: r.run for r in load.loaded_files(spark, scratch).collect()}
    got = load.load_results(files(**first | {"a": "host\nr2\nr3\n", "d": "host\nr4\n"}), scratch)
    assert sorted((r.file_name, r.host) for r in got.collect() if r.host) == [("a.csv", "r2"), ("a.csv", "r3"), ("d.csv", "r4")]
    after = {r.file_name: r.run for r in load.loaded_files(spark, scratch).collect()}
    assert got.count() == 5 and {n for n in after if after[n] == before.get(n)} == {"b.csv", "c.csv"}


def test_selected_systems_replace_only_their_output(spark, scratch):
    """Made-up files of two systems."""
    import os

    os.makedirs(f"{scratch}/landing")
    for system in ("rig1", "rig2"):
        with open(f"{scratch}/landing/T-1_erisc_v1_2_3_{system}.csv", "w") as f:
            f.write(f"host,test_type,lane,status\n{system},TestType.SERDES_PRBS,3,PASS\n")

    def run(*names):
        wanted = spark.createDataFrame([(n,) for n in names], "system string")
        groups = LP.run_consolidation(spark, f"{scratch}/landing", f"{scratch}/out", wanted)
        systems = {r.system for r in groups.collect()}
        return systems, {r.system: r.folder for r in LP.current_output(spark, f"{scratch}/out").collect()}

    systems, first = run()
    assert systems == {"rig1", "rig2"} == set(first)
    systems, second = run("rig2", "rig2", "nobody", "")
    assert systems == {"rig2"} and second["rig1"] == first["rig1"] and second["rig2"] != first["rig2"]
    assert spark.read.parquet(f"{second['rig2']}/raw/kind=PRBS").count() == 1
    missing = spark.read.parquet(f"{second['rig2']}/missing_systems").collect()
    assert {r.system for r in missing} == {"nobody", ""}
    with pytest.raises(NothingSelected):
        run("RIG1")
    assert versions.read_latest(spark, f"{scratch}/out/finished").count() == 2
