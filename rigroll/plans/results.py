"""Reports over the loaded result rows, runnable as ``job(spark, table_root)``.

Each job reads ``result_rows`` (and ``wanted_systems`` where a host list
is needed) from the table root, builds the current labelled rows and
returns one report.  None of them writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigroll.operators import changes, cofailing, failures, regressions, retests
from rigroll.operators import results as R
from rigroll.sources.tables import RESULT_ROWS, WANTED_SYSTEMS, read_table


class NothingSelected(ValueError):
    """A non-empty host list matched no group."""


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RESULT_ROWS)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return R.current_rows(_rows(spark, root))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return R.labelled_rows(_rows(spark, root))


def current_result_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current content of the landing log: latest landing per file name."""
    return _current(spark, root)


def extract_firmware(spark: SparkSession, root: str) -> DataFrame:
    return R.extract_firmware(_rows(spark, root))


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return R.current_files(_rows(spark, root)).drop("landed_at")


def classify_kind(spark: SparkSession, root: str) -> DataFrame:
    return _labels(spark, root).select("file_name", "kind")


def extract_system(spark: SparkSession, root: str) -> DataFrame:
    return _labels(spark, root).select("file_name", "system")


def label_rows(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).select("row_id", "file_name", "system", "firmware", "kind")


def split_by_kind(spark: SparkSession, root: str) -> DataFrame:
    return R.split_by_kind(_labelled(spark, root))


def compile_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.compile_stats(_labelled(spark, root))


def selected_groups(spark: SparkSession, root: str) -> DataFrame:
    """Admitted groups restricted to the wanted host list (all when it is empty).

    Raises ``NothingSelected`` when a non-empty list matches no group.
    """
    labels = _labels(spark, root)
    wanted = read_table(spark, root, WANTED_SYSTEMS)
    keep_all = wanted.isEmpty()
    out = R.filter_systems(R.admitted(labels), wanted, keep_all)
    if not keep_all and out.isEmpty():
        raise NothingSelected("no group matches the requested systems")
    return out


def filter_systems(spark: SparkSession, root: str) -> DataFrame:
    return selected_groups(spark, root)


def missing_systems(spark: SparkSession, root: str) -> DataFrame:
    labels = _labels(spark, root)
    wanted = read_table(spark, root, WANTED_SYSTEMS)
    return R.missing_systems(R.admitted(labels), wanted)


def run_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.run_totals(_labels(spark, root), _labelled(spark, root))


def pivot_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.pivot_summary(_labelled(spark, root))


def pivot_measures(spark: SparkSession, root: str) -> DataFrame:
    return R.pivot_measures(_labelled(spark, root))


def debug_report(spark: SparkSession, root: str) -> DataFrame:
    return failures.debug_report(_labelled(spark, root))


def failure_patterns(spark: SparkSession, root: str) -> DataFrame:
    return failures.failure_patterns(_labelled(spark, root))


def link_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady failure rate in every link's history."""
    return changes.link_change_points(_labelled(spark, root))


def co_failing_links(spark: SparkSession, root: str) -> DataFrame:
    return cofailing.co_failing_links(_labelled(spark, root))


def significant_regressions(spark: SparkSession, root: str) -> DataFrame:
    return regressions.significant_regressions(_labelled(spark, root))


def retest_plan(spark: SparkSession, root: str) -> DataFrame:
    """Retest sessions that together reproduce every position failing now."""
    return retests.retest_plan(failures.debug_report(_labelled(spark, root)))


def first_fail_after_upgrade(spark: SparkSession, root: str) -> DataFrame:
    return failures.first_fail_after_upgrade(_labelled(spark, root))


def system_firmware_matrix(spark: SparkSession, root: str) -> DataFrame:
    return R.system_firmware_matrix(_labelled(spark, root))


def prbs_ber_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.prbs_ber_summary(_labelled(spark, root))


def packet_loss_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.packet_loss_summary(_labelled(spark, root))


def firmware_ber_comparison(spark: SparkSession, root: str) -> DataFrame:
    return R.firmware_ber_comparison(_labelled(spark, root))


def firmware_regressions(spark: SparkSession, root: str) -> DataFrame:
    return R.firmware_regressions(_labelled(spark, root))


def worst_lanes_topk(spark: SparkSession, root: str) -> DataFrame:
    return R.worst_lanes_topk(_labelled(spark, root), k=10)


def daily_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_pass_rate(_labelled(spark, root))


def lane_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return R.lane_failure_streaks(_labelled(spark, root))


def stray_host_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.stray_host_rows(_labelled(spark, root))


def reloaded_files(spark: SparkSession, root: str) -> DataFrame:
    return R.reloaded_files(_rows(spark, root))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    return R.late_landings(_current(spark, root))


def approx_ber_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_ber_quantiles(_labelled(spark, root))


def approx_distinct_links(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_links(_labelled(spark, root))


def group_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-group row and file counts of each kind (no outputs written)."""
    return R.group_summary(_labelled(spark, root), R.admitted(_labels(spark, root)))


def weekly_link_ber(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_link_ber(_labelled(spark, root))
