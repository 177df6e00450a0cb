"""Jobs that run again: added input, replaced output, exact exports, tables of many files."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import normalise, table_root
from rigroll.operators import results as R
from rigroll.plans import collect as C
from rigroll.plans import consolidate as K
from rigroll.plans import landed as LP
from rigroll.sources import outputs

ROOT = table_root("sf0.001")
GROUP = ["system", "firmware"]


def _rows(spark):
    return spark.read.parquet(f"{ROOT}/result_rows.parquet")


def test_rows_landed_between_runs_are_applied(spark, scratch):
    rows = _rows(spark)
    middle = rows.selectExpr("percentile_approx(unix_micros(landed_at), 0.5)").first()[0]
    early = rows.where(F.unix_micros("landed_at") <= middle)
    K.run_incremental_consolidation(spark, early, f"{scratch}/inc", batches=2)
    inc = K.run_incremental_consolidation(spark, rows, f"{scratch}/inc", batches=2)
    full = K.run_result_consolidation(spark, rows, f"{scratch}/full")
    assert normalise(inc.collect()) == normalise(full.collect())


def test_requests_added_between_runs_are_collected(spark, scratch):
    inp = C.load_inputs(spark, ROOT)
    first = C.CollectionInputs(inp.requests.where("req_pos % 1000 < 9 and req_pos < 10"), inp.current, inp.outcomes, inp.bodies)
    C.run_collection_resumable(first, scratch, batches=2)
    got = C.run_collection_resumable(inp, scratch, batches=3)
    assert normalise(got.collect()) == normalise(C.results_of(inp).collect())


def test_a_second_run_replaces_what_it_covers(spark, scratch):
    rows = _rows(spark)
    K.run_result_consolidation(spark, rows, scratch)
    labelled = R.labelled_rows(rows)
    systems = [r[0] for r in labelled.where("kind = 'DATA'").groupBy("system").count().orderBy("system").collect()]
    prbs = R.current_rows(rows).join(labelled.where("kind = 'PRBS'").select("file_name").distinct(), "file_name", "left_semi")
    wanted = spark.createDataFrame([(1, systems[0])], "sel_pos long, system string")
    if not labelled.where((F.col("kind") == "PRBS") & (F.col("system") == systems[0])).isEmpty():
        K.run_result_consolidation(spark, prbs, scratch, wanted=wanted)
        left = {r[0] for r in K.read_raw(spark, scratch, "DATA").select("system").distinct().collect()}
        assert left == set(systems[1:])
    K.run_result_consolidation(spark, prbs, scratch)
    assert outputs.current_manifest(spark, scratch).where("kind = 'DATA'").isEmpty()
    expected = labelled.where("kind = 'PRBS'").count()
    assert K.read_raw(spark, scratch, "PRBS").count() == expected


def test_exported_cells_come_back_unchanged(spark, scratch):
    """Notes and statuses made up to hold everything that CSV files have trouble with."""
    odd = [" FAIL", "a\tb ", 'say "hi"', '"', "x,y", "two\nlines", "cr\r\nlf", "back\\slash", '\\"', None, "é", "#", "'"]
    labelled = R.labelled_rows(_rows(spark)).where("kind = 'PRBS'").limit(200)
    pick = F.get(F.lit([o or "" for o in odd]), F.pmod("row_id", F.lit(len(odd))).cast("int"))
    rows = K._persist(
        labelled.withColumn("notes", F.when(F.pmod("row_id", F.lit(len(odd))) != odd.index(None), pick)).withColumn("status", F.col("notes")),
        f"{scratch}/rows",
    )
    K.export_groups(rows, f"{scratch}/out", fmt="csv")
    columns = [*GROUP, "file_name", "row_idx", "notes", "status"]
    back = K.read_raw(spark, f"{scratch}/out", "PRBS", fmt="csv").select(columns)
    expected = sorted(map(str, (tuple(map(str, r)) for r in rows.select(columns).collect())))
    assert sorted(map(str, (tuple(map(str, r)) for r in back.collect()))) == expected


def test_landed_files_consolidate_again_and_join_header_cases(spark, scratch):
    """Two made-up files of one group that write a header in different letter case."""
    body = "host,test_type,lane,{},notes\nrig1,TestType.SERDES_PRBS,3,{},x\n"
    files = [("T-1_erisc_v1_2_3_a.csv", body.format("Status", "PASS")), ("T-1_erisc_v1_2_3_b.csv", body.format("status", "FAIL"))]
    import os

    os.makedirs(f"{scratch}/landing")
    for name, text in files:
        with open(f"{scratch}/landing/{name}", "w") as f:
            f.write(text)
    for _ in range(2):
        assert LP.run_consolidation(spark, f"{scratch}/landing", f"{scratch}/out").count() == 1
    folder = LP.current_output(spark, f"{scratch}/out").first().folder
    summary = spark.read.parquet(f"{folder}/summary/kind=PRBS")
    assert {(r.status, r.rows) for r in summary.where("not status_total").collect()} == {("PASS", 1), ("FAIL", 1)}
