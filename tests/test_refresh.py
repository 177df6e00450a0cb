"""Reports that are refreshed group by group equal those made from scratch."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from compare import TABLES, normalise, table_root
from rigroll.plans import refresh as P
from rigroll.sources import outputs
from test_landed import Brute, landed_bytes

# Result files made up for this test: (name, host, test type, body rows).
PRBS, DATA = "TestType.SERDES_PRBS", "TestType.SIMPLE_PACKET"
FIRST = {
    "a_v1_0_0.csv": ("rig1", PRBS, "1,PASS\n2,FAIL"),
    "b_v1_0_0.csv": ("rig1", DATA, "1,PASS"),
    "c_v1_0_0.csv": ("rig2", PRBS, "1,PASS"),
    "d_v1_0_0.csv": ("rig3", PRBS, "1,NA"),
    "e_v1_0_0.csv": ("rig5", PRBS, "1,PASS"),
}
SECOND = {
    "b_v1_0_0.csv": ("rig1", PRBS, "5,PASS"),
    "d_v1_0_0.csv": ("rig4", DATA, "1,PASS\n1,PASS"),
    "e_v1_0_0.csv": ("rig5", PRBS, "1,PASS,too,wide"),
}


def _land(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, (host, test_type, rows) in files.items():
        lines = [f"{host},{test_type},{row}" for row in rows.split("\n")]
        with open(f"{folder}/{name}", "w") as f:
            f.write("\n".join(["host,test_type,lane,Status", *lines]))


def _reports(spark, out):
    found = {}
    for dataset in ("raw", "summary"):
        for kind in P.KINDS:
            df = outputs.read_current(spark, out, dataset, kind)
            found[dataset, kind] = normalise(df.select(sorted(df.columns)).collect())
    return found


def test_refreshed_reports_equal_reports_from_scratch(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    assert P.refresh(spark, landing, out).isEmpty() and not os.path.exists(out)
    _land(landing, FIRST)
    assert {r.change for r in P.refresh(spark, landing, out).collect()} == {"added"}
    assert {r.change for r in P.refresh(spark, landing, out).collect()} == {"same"}
    _land(landing, SECOND)
    changes = P.refresh(spark, landing, out)
    got = {r.system: (r.change, r.prbs_rows, r.data_rows) for r in P.report_sizes(spark, out, changes).collect()}
    assert got == {
        "rig1": ("changed", 3, 0), "rig2": ("same", 1, 0), "rig3": ("removed", 0, 0),
        "rig4": ("added", 0, 2), "rig5": ("changed", 0, 0),
    }
    runs = {r.system: r.run for r in outputs.current_manifest(spark, out).collect()}
    assert runs["rig2"] < runs["rig1"] == runs["rig4"]
    P.refresh(spark, landing, f"{scratch}/fresh")
    reports = _reports(spark, out)
    assert reports == _reports(spark, f"{scratch}/fresh") and len(reports["raw", "PRBS"]) == 4


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_match_plain_comparison_of_landed_files(spark, scratch, scale):
    root = table_root(scale)
    recent = f"(SELECT max(requested_at) - INTERVAL 720 HOUR FROM '{root}/ticket_requests.parquet')"
    early = {"ticket_requests": f"WHERE requested_at < {recent}", "issues": f"WHERE updated_at < {recent}"}
    for t in TABLES:
        duckdb.sql(f"COPY (FROM '{root}/{t}.parquet' {early.get(t, '')}) TO '{scratch}/{t}.parquet'")
    first = landed_bytes(scratch)
    before, after = Brute(first), Brute(first | landed_bytes(root))

    def groups(brute):
        found = {}
        for name, (system, firmware, _, _) in brute.admitted.items():
            found.setdefault((system, firmware), set()).add((name, brute.files[name]))
        return found

    old, new = groups(before), groups(after)
    rows = Counter((system, firmware, kind) for system, firmware, kind, *_ in after.compiled())
    expected = []
    for g in old.keys() | new.keys():
        change = "added" if g not in old else "removed" if g not in new else "same" if old[g] == new[g] else "changed"
        expected.append((*g, change, rows[*g, "PRBS"], rows[*g, "DATA"]))
    assert normalise(P.refresh_reports(spark, root).collect()) == normalise(expected)
