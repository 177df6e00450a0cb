"""Reports of a landing folder, kept up to date group by group.

Layout under an output folder: ``raw``, ``summary`` and ``manifest`` as ``sources.outputs``
describes them, and ``files``, the grouped files that the current reports were made from.
A run compares the landing folder with those and reads whole only the files of groups that
are new or changed.  Cells are stored as text under their column names, so one group's
report never depends on another group's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigroll.functions.labels import KINDS
from rigroll.operators import landed as L
from rigroll.operators import results as R
from rigroll.plans import collect as C
from rigroll.session import run_dir, stored
from rigroll.sources import landing, outputs, versions
from rigroll.sources.outputs import GROUP
from rigroll.sources.tables import ATTACHMENT_BODIES, ISSUES, TICKET_REQUESTS, read_table


def group_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Per group of either table of files (system, firmware, file_name, digest): what became of it.

    ``change`` is added, removed, changed (other names or bytes) or same.
    """
    files = before.withColumn("is_now", F.lit(False)).unionByName(now.withColumn("is_now", F.lit(True)))
    per_file = files.groupBy(*GROUP, "file_name", "digest").agg(
        F.bool_or(~F.col("is_now")).alias("was"), F.bool_or("is_now").alias("stays")
    )
    change = (
        F.when(~F.bool_or("was"), "added")
        .when(~F.bool_or("stays"), "removed")
        .when(F.bool_and(F.col("was") & F.col("stays")), "same")
        .otherwise("changed")
    )
    return per_file.groupBy(*GROUP).agg(change.alias("change"))


def _cell(name: str) -> Column:
    """The cell under ``name``, or else under that name in other letter case or padding."""
    same = F.map_filter("cells", lambda key, text: (F.lower(F.trim(key)) == name) & text.isNotNull())
    return F.coalesce(F.try_element_at("cells", F.lit(name)), F.get(F.map_values(same), 0)).alias(name)


def refresh(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Bring the reports under ``out_dir`` in line with the landing folder.

    Writes raw rows and the lane-by-status summary of added and changed groups; output of
    removed groups and of kinds that a group no longer has stops being current, and that
    of other groups stays as it is.  The reports then equal those of a first run over the
    same landing folder.  Returns (system, firmware, change).
    """
    files = landing.scan_folder(spark, landing_dir).where(L.scan_rule())
    heads = L.parse_heads(files.withColumn("digest", F.sha2("content", 256)), "digest")
    now = stored(L.admitted_files(heads).select(*GROUP, "file_name", "digest"), "refresh-files")
    before = versions.read_latest(spark, f"{out_dir}/files")
    changes = stored(group_changes(now.limit(0) if before is None else before, now), "refresh-changes")
    rewritten = changes.where("change != 'same'")
    if rewritten.isEmpty():
        return changes
    names = now.join(rewritten, GROUP, "left_semi").select("file_name")
    parsed = L.admitted_files(stored(L.parse_files(files.join(names, "file_name", "left_semi")), "refresh-parsed"))
    sizes = parsed.groupBy(*GROUP, "kind").agg(F.sum(L.compiled_count()).alias("rows")).where("rows > 0")
    run = outputs.new_run_id()
    rows = stored(L.text_rows(parsed), "refresh-rows")
    outputs.append_group_data(rows, f"{out_dir}/raw", run, sizes=sizes)
    summary = R.pivot_summary(rows.select(*GROUP, "kind", _cell("lane"), _cell("status")))
    outputs.append_group_data(summary, f"{out_dir}/summary", run, by_group=False)
    entries = sizes.withColumn("columns", F.array(F.lit("cells")))
    gone = outputs.tombstones(rewritten, sizes, KINDS)
    outputs.append_manifest(spark, out_dir, entries.unionByName(gone), run)
    versions.write_version(now, f"{out_dir}/files")
    return changes


def report_sizes(spark: SparkSession, out_dir: str, changes: DataFrame) -> DataFrame:
    """``changes`` with the rows that each group's current report has per kind."""
    if changes.isEmpty():
        return changes.select("*", *[F.lit(0).cast("bigint").alias(f"{k.lower()}_rows") for k in KINDS])
    rows = outputs.current_manifest(spark, out_dir).groupBy(*GROUP).agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("rows"))).alias(f"{k.lower()}_rows") for k in KINDS]
    )
    return changes.join(rows, GROUP, "left").na.fill(0, [f"{k.lower()}_rows" for k in KINDS])


def refresh_reports(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Which reports the last ``days`` of requests and issue updates change.

    Collects and consolidates what was there before, then everything, into the same folders.
    """
    requests, issues, bodies = (read_table(spark, root, t) for t in (TICKET_REQUESTS, ISSUES, ATTACHMENT_BODIES))
    last = requests.agg(F.unix_micros(F.max("requested_at"))).first()[0]
    cutoff = F.timestamp_micros(F.lit(None if last is None else last - days * 86_400_000_000).cast("bigint"))
    earlier = (requests.where(F.col("requested_at") < cutoff), issues.where(F.col("updated_at") < cutoff))
    out = run_dir(spark, "refresh-reports")
    for asked, known in (earlier, (requests, issues)):
        C.run_collection(C.prepare(asked, known, bodies), f"{out}/collect")
        changes = refresh(spark, f"{out}/collect/landing", f"{out}/reports")
    return report_sizes(spark, f"{out}/reports", changes)
