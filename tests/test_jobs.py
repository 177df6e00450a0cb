"""Writing jobs: group replacement, restarts, streams and the end-to-end job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, normalise, table_root
from rigroll.functions.labels import KINDS
from rigroll.operators import results as R
from rigroll.plans import collect as C
from rigroll.plans import collect_sql
from rigroll.plans import consolidate as K
from rigroll.plans import landed as LP
from rigroll.plans import results_sql
from rigroll.plans.results import NothingSelected
from rigroll.sources import outputs, versions
from rigroll.streaming import tickets as ST


def _rows(spark, scale="sf0.01"):
    return spark.read.parquet(f"{table_root(scale)}/result_rows.parquet")


def _current_outputs(spark, out_dir):
    got = {}
    for dataset in ("raw", "summary"):
        for kind in KINDS:
            if os.path.isdir(f"{out_dir}/{dataset}"):
                if dataset == "raw":
                    df = K.read_raw(spark, out_dir, kind)
                else:
                    df = outputs.read_current(spark, out_dir, dataset, kind)
                got[(dataset, kind)] = (sorted(df.columns), normalise(df.select(sorted(df.columns)).collect()))
    return got


def test_rewriting_one_group_leaves_others(spark, scratch):
    labelled = R.labelled_rows(_rows(spark))
    K.export_groups(labelled, scratch)
    before = _current_outputs(spark, scratch)
    # Pick a group that has both kinds and rewrite it with its DATA rows gone.
    both = labelled.groupBy("system", "firmware").agg(F.count_distinct("kind").alias("k")).where("k = 2")
    g = both.orderBy("system", "firmware").first()
    target = spark.createDataFrame([(g.system, g.firmware)], "system string, firmware string")
    mine = labelled.join(target, ["system", "firmware"], "left_semi").where(F.col("kind") == "PRBS")
    K.export_groups(mine, scratch, rewritten=target)
    after = _current_outputs(spark, scratch)
    data_raw = outputs.read_current(spark, scratch, "raw", "DATA")
    assert data_raw.where((F.col("system") == g.system) & (F.col("firmware") == g.firmware)).isEmpty()
    others = labelled.join(target, ["system", "firmware"], "left_anti")
    expected_data = others.where(F.col("kind") == "DATA")
    assert data_raw.count() == expected_data.count()
    assert after[("raw", "PRBS")] == before[("raw", "PRBS")]
    assert after[("summary", "PRBS")] == before[("summary", "PRBS")]


def test_summaries_equal_pivot_over_raw(spark, scratch):
    labelled = R.labelled_rows(_rows(spark))
    K.export_groups(labelled, scratch)
    stored = [
        outputs.read_current(spark, scratch, "summary", k).withColumn("kind", F.lit(k)) for k in KINDS
    ]
    stored = stored[0].unionByName(stored[1])
    cols = ["system", "firmware", "kind", "lane", "status", "status_total", "rows"]
    assert_same(stored.select(cols), table_root("sf0.01"), results_sql.PIVOT_SUMMARY_SQL, cols)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_with_stop_equals_full_run(spark, scratch, scale):
    rows = _rows(spark, scale)
    full = K.run_result_consolidation(spark, rows, f"{scratch}/full")
    assert K.run_incremental_consolidation(spark, rows, f"{scratch}/inc", batches=5, stop_after=2) is None
    inc = K.run_incremental_consolidation(spark, rows, f"{scratch}/inc", batches=5)
    assert normalise(inc.collect()) == normalise(full.collect())
    assert _current_outputs(spark, f"{scratch}/inc") == _current_outputs(spark, f"{scratch}/full")
    assert_same(inc, table_root(scale), results_sql.GROUP_REPORT_SQL)


def test_selected_systems(spark, scratch):
    rows = _rows(spark)
    wanted = spark.read.parquet(f"{table_root('sf0.01')}/wanted_systems.parquet")
    got = K.run_result_consolidation(spark, rows, f"{scratch}/a", wanted=wanted)
    assert_same(got, table_root("sf0.01"), results_sql.SELECTED_GROUP_REPORT_SQL)
    missing = versions.read_latest(spark, f"{scratch}/a/missing_systems")
    assert_same(missing, table_root("sf0.01"), results_sql.MISSING_SYSTEMS_SQL)
    nobody = spark.createDataFrame([(1, "no-such-host")], "sel_pos long, system string")
    with pytest.raises(NothingSelected):
        K.run_result_consolidation(spark, rows, f"{scratch}/b", wanted=nobody)
    empty = spark.createDataFrame([], "sel_pos long, system string")
    everything = K.run_result_consolidation(spark, rows, f"{scratch}/c", wanted=empty)
    assert_same(everything, table_root("sf0.01"), results_sql.GROUP_REPORT_SQL)


def _stage_by_time(df, folder, pieces, column):
    """Split a table into ``pieces`` Parquet files in time order (a stand-in for arrivals)."""
    lo, hi = df.agg(F.min(F.unix_micros(column)), F.max(F.unix_micros(column))).first()
    step = (hi + 1 - lo) // pieces + 1
    paths = []
    for i in range(pieces):
        part = df.where((F.unix_micros(column) >= lo + i * step) & (F.unix_micros(column) < lo + (i + 1) * step))
        path = f"{folder}/part-{i:03d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, source):
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(f"{p}/{f}", f"{source}/{os.path.basename(p)}-{f}")


def test_collect_stream_matches_batch(spark, scratch):
    root = table_root("odd")
    requests = spark.read.parquet(f"{root}/ticket_requests.parquet")
    staged = _stage_by_time(requests, f"{scratch}/staged", 3, "requested_at")
    source = f"{scratch}/source"
    _move_in(staged[:1], source)
    inp = C.load_inputs(spark, root)

    def stream():
        return spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(source)

    ST.run_collection_stream(stream(), inp, f"{scratch}/out")
    _move_in(staged[1:], source)
    results = ST.run_collection_stream(stream(), inp, f"{scratch}/out")
    assert_same(results, root, collect_sql.TICKET_RESULTS_SQL)
    _, winners = duck(root, collect_sql.LAND_ATTACHMENTS_SQL)
    assert sorted(os.listdir(f"{scratch}/out/landing")) == sorted(w[0] for w in winners)


def test_landing_folder_consolidation(spark, scratch):
    from test_landed import Brute, landed_bytes

    root = table_root("odd")
    C.run_collection(C.load_inputs(spark, root), f"{scratch}/collect")
    groups = LP.run_consolidation(spark, f"{scratch}/collect/landing", f"{scratch}/out")
    b = Brute(landed_bytes(root))
    per = {}
    for g in {(s, f) for s, f, _, _ in b.admitted.values()}:
        per[g] = [0, 0, set(), set()]
    for system, fw, kind, _, name, *_ in b.compiled():
        i = 0 if kind == "PRBS" else 1
        per[(system, fw)][i] += 1
        per[(system, fw)][2 + i].add(name)
    expected = [
        (s, f, f"{s}_{f}", p, d, len(pf), len(df), p + d > 0) for (s, f), (p, d, pf, df) in per.items()
    ]
    assert normalise(groups.collect()) == normalise(expected)
    compiled = sum(1 for _ in b.compiled())
    out = LP.current_output(spark, f"{scratch}/out").first().folder
    raw_rows = sum(
        spark.read.parquet(f"{out}/raw/kind={k}").count() for k in KINDS if os.path.isdir(f"{out}/raw/kind={k}")
    )
    assert raw_rows == compiled


def test_consolidation_fails_without_files(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(LP.NothingToConsolidate):
        LP.run_consolidation(spark, f"{scratch}/empty", f"{scratch}/out")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_summaries_equal_whole_input_pivot(spark, scale):
    root = table_root(scale)
    assert_same(K.refresh_summaries(spark, root), root, results_sql.REFRESHED_SUMMARIES_SQL)
