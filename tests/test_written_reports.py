"""Reports that are written: what is stored equals the report, and replaces earlier output."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same, normalise
from rigroll.operators import results as R
from rigroll.plans import consolidate as K
from rigroll.plans import results_sql as S
from rigroll.sources import versions
from rigroll.sources.tables import read_table


def test_stored_summaries_equal_the_reports(spark, small_root):
    assert_same(K.pivot_summary(spark, small_root), small_root, S.PIVOT_SUMMARY_SQL)
    assert_same(K.pivot_measures(spark, small_root), small_root, S.PIVOT_MEASURES_SQL)


def test_kind_tables_hold_only_their_columns(spark, small_root, scratch):
    labelled = R.labelled_rows(read_table(spark, small_root, "result_rows"))
    filled = K.write_kind_tables(labelled, scratch)
    assert_same(filled, small_root, S.SPLIT_BY_KIND_SQL)
    for kind in ("PRBS", "DATA"):
        table = versions.read_latest(spark, f"{scratch}/{kind}")
        wanted = {r.column_name for r in filled.where(F.col("kind") == kind).collect()}
        assert set(table.columns) == wanted | {"row_id", "file_name", "row_idx", "system", "firmware"}
        assert table.count() == labelled.where(F.col("kind") == kind).count()


def test_debug_reports_leave_no_stale_system(spark, small_root, scratch):
    labelled = R.labelled_rows(read_table(spark, small_root, "result_rows")).persist()
    first = K.write_debug_reports(labelled, scratch)
    assert_same(first, small_root, S.DEBUG_REPORT_SQL)
    system = first.first().system
    # Made up for the test: everything passes on one system.
    mended = labelled.withColumn("status", F.when(F.col("system") == system, "PASS").otherwise(F.col("status")))
    second = K.write_debug_reports(mended, scratch)
    kept = first.where(F.col("system") != system).collect()
    assert kept and normalise(second.collect()) == normalise(kept)


def test_few_repeats_cause_no_shuffle_of_all_rows(spark, small_root, monkeypatch):
    # Made up for the test: every tenth row landed twice in its place.
    log = read_table(spark, small_root, "result_rows")
    log = log.unionByName(log.where("row_id % 10 = 0").withColumn("row_id", F.col("row_id") + 10_000_000))
    want = normalise(R.labelled_rows(log).collect())
    for most, shuffled in ((K.FEW_REPEATS, False), (0, True)):
        monkeypatch.setattr(K, "FEW_REPEATS", most)
        labelled = R.labelled_rows(log, repeats=K.found_repeats(log))
        plan = labelled._jdf.queryExecution().executedPlan().toString()
        by_position = [line for line in plan.splitlines() if "hashpartitioning(file_name" in line and "row_idx" in line.split("hashpartitioning")[1]]
        assert bool(by_position) == shuffled
        assert normalise(labelled.collect()) == want
