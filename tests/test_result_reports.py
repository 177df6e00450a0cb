"""Result-row reports against their reference SQL, plus tolerance checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, table_root
from rigroll.operators import results as R
from rigroll.plans import results as P
from rigroll.plans import results_sql as S
from rigroll.sources.tables import read_table

CASES = [
    ("current_result_rows", S.CURRENT_RESULT_ROWS_SQL, None),
    ("extract_firmware", S.EXTRACT_FIRMWARE_SQL, None),
    ("classify_kind", S.CLASSIFY_KIND_SQL, None),
    ("extract_system", S.EXTRACT_SYSTEM_SQL, None),
    ("label_rows", S.LABEL_ROWS_SQL, None),
    ("split_by_kind", S.SPLIT_BY_KIND_SQL, None),
    ("compile_stats", S.COMPILE_STATS_SQL, None),
    ("filter_systems", S.FILTER_SYSTEMS_SQL, None),
    ("missing_systems", S.MISSING_SYSTEMS_SQL, None),
    ("run_totals", S.RUN_TOTALS_SQL, None),
    ("pivot_summary", S.PIVOT_SUMMARY_SQL, None),
    ("prbs_ber_summary", S.PRBS_BER_SUMMARY_SQL, None),
    ("packet_loss_summary", S.PACKET_LOSS_SUMMARY_SQL, None),
    ("firmware_ber_comparison", S.FIRMWARE_BER_COMPARISON_SQL, None),
    ("firmware_regressions", S.FIRMWARE_REGRESSIONS_SQL, None),
    ("worst_lanes_topk", S.WORST_LANES_TOPK_SQL, None),
    ("daily_pass_rate", S.DAILY_PASS_RATE_SQL, None),
    ("lane_failure_streaks", S.LANE_FAILURE_STREAKS_SQL, None),
    ("stray_host_rows", S.STRAY_HOST_ROWS_SQL, None),
    ("reloaded_files", S.RELOADED_FILES_SQL, None),
    ("late_landings", S.LATE_LANDINGS_SQL, None),
    ("group_report", S.GROUP_REPORT_SQL, None),
    ("weekly_link_ber", S.WEEKLY_LINK_BER_SQL, None),
    ("system_firmware_matrix", S.SYSTEM_FIRMWARE_MATRIX_SQL, None),
    ("pivot_measures", S.PIVOT_MEASURES_SQL, None),
    ("debug_report", S.DEBUG_REPORT_SQL, None),
    ("failure_patterns", S.FAILURE_PATTERNS_SQL, None),
    ("first_fail_after_upgrade", S.FIRST_FAIL_AFTER_UPGRADE_SQL, None),
]


@pytest.mark.parametrize("name,sql,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, sql, columns, scale):
    root = table_root(scale)
    assert_same(getattr(P, name)(spark, root), root, sql, columns)


def test_quantiles_within_rank_tolerance(spark, mid_root):
    got = {(r.system, r.firmware): r for r in P.approx_ber_quantiles(spark, mid_root).collect()}
    _, exact = duck(mid_root, S.APPROX_BER_SAMPLES_SQL)
    assert {(s, f): n for s, f, n in exact} == {k: r.samples for k, r in got.items()}
    labelled = R.labelled_rows(read_table(spark, mid_root, "result_rows"))
    values = (
        labelled.where((F.col("kind") == "PRBS") & F.col("ber").isNotNull())
        .groupBy("system", "firmware")
        .agg(F.sort_array(F.collect_list("ber")).alias("v"))
        .collect()
    )
    for r in values:
        v, n = r.v, len(r.v)
        q = got[(r.system, r.firmware)]
        for p, val in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            assert val in v
            lo = v.index(val) + 1
            hi = n - v[::-1].index(val)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_links_within_error(spark, mid_root):
    got = {r.firmware: r for r in P.approx_distinct_links(spark, mid_root).collect()}
    _, exact = duck(mid_root, S.EXACT_DISTINCT_LINKS_SQL)
    for firmware, links, rows in exact:
        assert got[firmware].rows == rows
        assert abs(got[firmware].links - links) <= 0.05 * links + 1
