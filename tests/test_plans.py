"""Physical plan checks: row paths stay in the JVM and scans read only needed columns."""

from __future__ import annotations

from compare import table_root
from rigroll.plans import collect as C
from rigroll.plans import landed as L
from rigroll.plans import results as P

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_result_reports_have_no_python_nodes(spark):
    root = table_root("sf0.01")
    for job in (P.pivot_summary, P.prbs_ber_summary, P.daily_pass_rate, P.lane_failure_streaks, P.compile_stats):
        plan = _plan(job(spark, root))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_ticket_reports_have_no_python_nodes(spark):
    root = table_root("sf0.01")
    for job in (C.ticket_results, C.collection_totals, C.fetch_attachments, C.landed_name_collisions):
        plan = _plan(job(spark, root))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_scans_read_only_needed_columns(spark):
    root = table_root("sf0.01")
    plan = _plan(P.daily_pass_rate(spark, root))
    assert "notes" not in plan and "bits_tested" not in plan and "packets_sent" not in plan


def test_ticket_scans_skip_attachment_bytes_until_landing(spark):
    root = table_root("sf0.01")
    plan = _plan(C.ticket_results(spark, root))
    assert "content_type" not in plan and "fetched_at" not in plan


def test_each_landed_file_is_parsed_once(spark, small_root):
    whole = (L.skip_bad_files, L.read_results, L.infer_types, L.type_conflicts, L.null_token_audit,
             L.reject_reason_summary, L.ticket_result_lineage)
    heads = (L.probe_first_row, L.file_catalog, L.admit_files, L.group_files, L.header_drift_report)
    for job in (*whole, *heads):
        df = job(spark, small_root)
        df.collect()
        assert _plan(df).split("== Initial Plan ==")[0].count("MapInArrow") == 1, job.__name__
    assert "MapInArrow" not in _plan(L.compile_results(spark, small_root))
