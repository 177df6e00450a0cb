"""Consolidation jobs over loaded result rows: export, summaries, audits.

Outputs go to an output folder through ``rigroll.sources.outputs``: raw
rows and lane-by-status summaries per kind, partitioned by group, plus a
manifest that says which run holds each group's current output.  Jobs
rewrite only the groups they are asked to; others keep their output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigroll.functions.labels import KINDS, report_name
from rigroll.operators import failures
from rigroll.operators import results as R
from rigroll.plans.results import NothingSelected
from rigroll.session import run_dir, stored
from rigroll.sources import buckets as B
from rigroll.sources import outputs, versions
from rigroll.sources.tables import RESULT_ROWS, WANTED_SYSTEMS, read_table

GROUP = ["system", "firmware"]
SUMMARIES = {"summary": R.pivot_summary}
# So few repeated row positions go to every task instead of all rows being shuffled to meet them.
FEW_REPEATS = 50_000


def _persist(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _publish(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the table's next version and continue from the written copy."""
    return df.sparkSession.read.parquet(versions.write_version(df, table))


def found_repeats(rows: DataFrame) -> DataFrame:
    """The log's repeated row positions, found once, for ``R.labelled_rows``."""
    repeats = stored(R.repeated_positions(rows), "repeats")
    return repeats.hint("broadcast" if repeats.count() <= FEW_REPEATS else "merge")


def export_groups(
    labelled: DataFrame,
    out_dir: str,
    run_id: str | None = None,
    rewritten: DataFrame | None = None,
    fmt: str = "parquet",
    summaries: dict[str, Callable[[DataFrame], DataFrame]] = SUMMARIES,
) -> DataFrame:
    """Write raw rows and summaries of the groups in ``labelled``.

    ``summaries`` names each summary's folder and the report that fills it.

    Raw files keep every payload column, so runs that rewrite different
    groups share one schema; the manifest records which columns each group
    and kind fills, and ``read_raw`` shows a kind only its filled columns.  ``rewritten`` lists groups
    whose earlier output is replaced; any kind such a group no longer has
    gets a zero-row manifest entry, so no stale output stays current.
    Returns the manifest entries written (system, firmware, kind, rows,
    files, columns).
    """
    spark = labelled.sparkSession
    run_id = run_id or outputs.new_run_id()
    entries = labelled.groupBy(*GROUP, "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_name").alias("files"),
        *[F.count(c).alias(f"_n_{c}") for c in R.PAYLOAD_COLUMNS],
    )
    filled = F.array_compact(
        F.array(*[F.when(F.col(f"_n_{c}") > 0, F.lit(c)) for c in R.PAYLOAD_COLUMNS])
    )
    entries = entries.select(*GROUP, "kind", "rows", "files", filled.alias("columns"))
    entries = _persist(entries, f"{out_dir}/_work/entries-{run_id}")
    raw = labelled.select(*GROUP, "kind", "file_name", "row_idx", *R.PAYLOAD_COLUMNS)
    outputs.append_group_data(raw, f"{out_dir}/raw", run_id, fmt, sizes=entries)
    for name, report in summaries.items():
        outputs.append_group_data(report(labelled), f"{out_dir}/{name}", run_id, by_group=False)
    entries_all = entries.select(*GROUP, "kind", "rows", "columns")
    if rewritten is not None:
        entries_all = entries_all.unionByName(outputs.tombstones(rewritten, entries, KINDS))
    outputs.append_manifest(spark, out_dir, entries_all, run_id)
    return entries


def read_raw(
    spark: SparkSession, out_dir: str, kind: str, fmt: str = "parquet", payload_all: bool = False
) -> DataFrame:
    """Current raw rows of one kind, with only the payload columns that kind fills.

    ``payload_all`` keeps every payload column (the stored schema).
    """
    payload = None if payload_all else R.PAYLOAD_COLUMNS
    return outputs.read_current(spark, out_dir, "raw", kind, fmt, payload=payload)


def manifest_view(entries: DataFrame) -> DataFrame:
    return entries.select(
        *GROUP, "kind", report_name("system", "firmware").alias("report_name"), "rows"
    )


def run_result_consolidation(
    spark: SparkSession,
    rows: DataFrame,
    out_dir: str,
    wanted: DataFrame | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Label, group, compile and export loaded result rows; returns group rows.

    Writes the catalog of files with reject reasons, per-group raw rows and
    summaries, the group report and run totals.  With ``wanted`` only the
    listed systems are consolidated; unmatched names are written as
    warnings and a non-empty list that matches nothing is an error.

    A later run into the same folder replaces the output of the groups it
    covers: all groups, or those of the listed systems.  The catalog, the group
    report and the totals are versioned tables whose newest version is the last
    run's (``rigroll.sources.versions``).
    """
    earlier = outputs.written_groups(spark, out_dir)
    files = _publish(R.current_files(rows), f"{out_dir}/_work/files")
    catalog = _publish(files.drop("landed_at"), f"{out_dir}/catalog")
    admitted = R.admitted(files)
    if wanted is not None:
        keep_all = wanted.isEmpty()
        versions.write_version(R.missing_systems(admitted, wanted), f"{out_dir}/missing_systems")
        selected = R.filter_systems(admitted, wanted, keep_all)
        if not keep_all and selected.isEmpty():
            raise NothingSelected("no group matches the requested systems")
        admitted = admitted.join(selected.select(*GROUP), GROUP, "left_semi")
        earlier = R.filter_systems(earlier, wanted, keep_all).select(*GROUP)
    labelled = _publish(R.labelled_rows(rows, admitted, found_repeats(rows)), f"{out_dir}/_work/labelled")
    rewritten = _publish(earlier.union(admitted.select(*GROUP)).distinct(), f"{out_dir}/_work/rewritten")
    entries = export_groups(labelled, out_dir, rewritten=rewritten, fmt=fmt)
    groups = _publish(group_report_from_entries(entries, admitted), f"{out_dir}/groups")
    versions.write_version(run_totals_from_entries(entries, catalog), f"{out_dir}/run_totals")
    return groups


def group_report_from_entries(entries: DataFrame, admitted: DataFrame) -> DataFrame:
    """Per-group report from the per-(group, kind) entries; every admitted group appears."""
    zero = F.lit(0).cast("bigint")

    def of(kind: str, measure: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(measure))), zero)

    per = entries.groupBy(*GROUP).agg(
        of("PRBS", "rows").alias("prbs_rows"),
        of("DATA", "rows").alias("data_rows"),
        of("PRBS", "files").alias("prbs_files"),
        of("DATA", "files").alias("data_files"),
    )
    out = admitted.select(*GROUP).distinct().join(per, GROUP, "left")
    return out.select(
        *GROUP,
        report_name("system", "firmware").alias("report_name"),
        *[F.coalesce(c, zero).alias(c) for c in ("prbs_rows", "data_rows", "prbs_files", "data_files")],
        (F.coalesce("prbs_rows", zero) + F.coalesce("data_rows", zero) > 0).alias("generated"),
    )


def run_totals_from_entries(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run totals from the per-(group, kind) entries and the file catalog."""
    per_group = (
        R.admitted(catalog)
        .select(*GROUP)
        .distinct()
        .join(entries.groupBy(*GROUP).agg(F.sum("rows").alias("_rows")), GROUP, "left")
        .select(F.lit(True).alias("_group"), "_rows", F.lit(None).cast("boolean").alias("_admitted"))
    )
    per_file = catalog.select(
        F.lit(False).alias("_group"),
        F.lit(None).cast("bigint").alias("_rows"),
        F.col("reject_reason").isNull().alias("_admitted"),
    )
    g = F.col("_group")
    return per_group.unionByName(per_file).agg(
        F.count_if(g).alias("groups_processed"),
        F.count_if(g & (F.col("_rows") > 0)).alias("groups_generated"),
        F.count_if(g & ~(F.coalesce(F.col("_rows"), F.lit(0)) > 0)).alias("groups_failed"),
        F.count_if(~g & F.col("_admitted")).alias("files_admitted"),
        F.count_if(~g & ~F.col("_admitted")).alias("files_rejected"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_compiled"),
    )


# ---------------------------------------------------------------------------
# (spark, table_root) jobs
# ---------------------------------------------------------------------------


def consolidate_result_rows(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "consolidate")
    return run_result_consolidation(spark, read_table(spark, root, RESULT_ROWS), out)


def consolidate_selected_systems(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "consolidate-selected")
    return run_result_consolidation(
        spark,
        read_table(spark, root, RESULT_ROWS),
        out,
        wanted=read_table(spark, root, WANTED_SYSTEMS),
    )


def export_by_system(spark: SparkSession, root: str) -> DataFrame:
    """Export every group's raw rows per kind; returns the written manifest.

    The current rows are written once and the export's passes (entries, raw
    rows, summaries) read that copy instead of recomputing it.
    """
    out = run_dir(spark, "export")
    labelled = _labelled_once(read_table(spark, root, RESULT_ROWS), f"{out}/_work")
    return manifest_view(export_groups(labelled, out, fmt="csv"))


def read_summaries(spark: SparkSession, out_dir: str, name: str = "summary") -> DataFrame:
    """The current summary rows of all kinds."""
    prbs, data = [
        outputs.read_current(spark, out_dir, name, kind).withColumn("kind", F.lit(kind)) for kind in KINDS
    ]
    return prbs.unionByName(data)


def pivot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write every group's raw rows and lane-by-status summary; returns the summaries."""
    out = run_dir(spark, "pivot-summary")
    export_groups(_labelled_once(read_table(spark, root, RESULT_ROWS), f"{out}/_work"), out)
    return read_summaries(spark, out).select(
        *GROUP, "kind", "lane", "status", "status_total", "rows"
    )


def pivot_measures(spark: SparkSession, root: str) -> DataFrame:
    """Write every group's raw rows and summary of measures; returns the summaries."""
    out = run_dir(spark, "pivot-measures")
    labelled = _labelled_once(read_table(spark, root, RESULT_ROWS), f"{out}/_work")
    export_groups(labelled, out, summaries=SUMMARIES | {"measures": R.pivot_measures})
    return read_summaries(spark, out, "measures").select(
        *GROUP, "kind", "lane", "lane_total", "measure", "samples", "total", "mean", "least", "greatest"
    )


def split_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Write one table per kind; returns the columns that each one has."""
    out = run_dir(spark, "split-by-kind")
    return write_kind_tables(_labelled_once(read_table(spark, root, RESULT_ROWS), f"{out}/_work"), out)


def write_kind_tables(labelled: DataFrame, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/<kind>``: labelled rows with only the columns that the kind fills.

    Returns how many rows fill each column.
    """
    filled = _publish(R.split_by_kind(labelled), f"{out_dir}/filled_columns")
    columns = filled.select("kind", "column_name").collect()  # at most every payload column per kind
    for kind in KINDS:
        mine = {c.column_name for c in columns if c.kind == kind}
        versions.write_version(
            labelled.where(F.col("kind") == kind).select(
                "row_id", "file_name", "row_idx", *GROUP, *[c for c in R.PAYLOAD_COLUMNS if c in mine]
            ),
            f"{out_dir}/{kind}",
        )
    return filled


def debug_report(spark: SparkSession, root: str) -> DataFrame:
    """Write each system's report of links that fail now; returns all of them."""
    out = run_dir(spark, "debug-report")
    return write_debug_reports(_labelled_once(read_table(spark, root, RESULT_ROWS), f"{out}/_work"), out)


def write_debug_reports(labelled: DataFrame, out_dir: str) -> DataFrame:
    """Write ``debug_report``, a table with a folder per system.

    The new version replaces all earlier reports, so a system without failing links
    has none left.
    """
    report = failures.debug_report(labelled)
    spread = report.repartitionByRange("system", "kind", *R.LINK)
    path = versions.write_version(spread, f"{out_dir}/debug_report", "system")
    # With the report's own schema, system folder names stay text.
    return labelled.sparkSession.read.schema(report.schema).parquet(path).select(*report.columns)


def _labelled_once(rows: DataFrame, path: str) -> DataFrame:
    """Labelled current rows, written once so several passes read the copy."""
    return _persist(R.labelled_rows(rows, repeats=found_repeats(rows)), f"{path}/labelled")


def changed_groups(labelled: DataFrame, since) -> DataFrame:
    """Groups with a current row landed at or after ``since``."""
    return labelled.where(F.col("landed_at") >= since).select(*GROUP).distinct()


def refresh_groups(spark: SparkSession, labelled: DataFrame, changed: DataFrame, out_dir: str) -> DataFrame:
    """Rewrite raw rows and summaries of the changed groups only."""
    mine = labelled.join(changed, GROUP, "left_semi")
    return export_groups(mine, out_dir, rewritten=changed)


def refresh_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Store outputs as of a week before the last landing, then refresh changed groups.

    The changed groups are those with a current row landed within the last
    seven days of the log (plus the earlier groups of files landed again in
    that window).  Returns the refreshed groups' new summaries.
    """
    rows = read_table(spark, root, RESULT_ROWS)
    last = rows.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    columns = [*GROUP, "kind", "lane", "status", "status_total", "rows"]
    if last is None:
        return R.pivot_summary(R.labelled_rows(rows)).select(*columns)
    # In microseconds, so that a change of clocks in the window does not move its start.
    since = F.timestamp_micros(F.lit(last - 7 * 86_400_000_000))
    out = run_dir(spark, "refresh")
    before = _labelled_once(rows.where(F.col("landed_at") < since), f"{out}/_work/before")
    export_groups(before, out)
    now = _labelled_once(rows, f"{out}/_work/now")
    relanded = now.where(F.col("landed_at") >= since).select("file_name").distinct()
    changed = changed_groups(now, since).unionByName(
        before.join(relanded, "file_name", "left_semi").select(*GROUP).distinct()
    ).distinct()
    changed = _persist(changed, f"{out}/_work/changed")
    if changed.isEmpty():  # nothing that landed in the window can be grouped
        return R.pivot_summary(now.limit(0)).select(*columns)
    refresh_groups(spark, now, changed, out)
    return read_summaries(spark, out).join(changed, GROUP, "left_semi").select(*columns)


# ---------------------------------------------------------------------------
# Incremental consolidation with restart
# ---------------------------------------------------------------------------


class IncrementalConsolidation:
    """Apply batches of newly landed rows to a current-rows table and outputs.

    The current rows and the per-file labels are kept in hash buckets of
    file_name (``sources.buckets``).  A batch rewrites only the buckets its files
    fall in, so the cost of a batch follows its size, not the table's.
    After the batch's outputs are written, the job's state is written as the
    progress record's next version: last batch, buckets, extra table.  A recorded
    batch is never applied twice; an unrecorded attempt's folders are never read.
    """

    def __init__(self, spark: SparkSession, out_dir: str, rows_per_bucket: int = B.ROWS_PER_BUCKET):
        self.spark = spark
        self.out_dir = out_dir
        self.rows_per_bucket = rows_per_bucket
        self.progress = f"{out_dir}/_progress"

    def _last(self):
        """The state after the last recorded batch, or None."""
        state = versions.read_latest(self.spark, self.progress)
        return None if state is None else state.first()

    def _buckets(self, last) -> B.Buckets:
        return B.Buckets() if last is None else B.Buckets(**last.buckets.asDict())

    def _read(self, table: str, template: DataFrame, buckets: B.Buckets) -> DataFrame:
        return B.read_buckets(self.spark, f"{self.out_dir}/{table}", template.schema, buckets)

    def _write(self, df: DataFrame, table: str, run: str, count: int, spread: str) -> None:
        B.write_buckets(df, f"{self.out_dir}/{table}", run, "file_name", count, spread)

    def current(self, template: DataFrame) -> DataFrame:
        """All current rows (every bucket's current version)."""
        return self._read("current", template, self._buckets(self._last()))

    def labels(self, template: DataFrame) -> DataFrame:
        return self._read("labels", R.file_labels(template.limit(0)), self._buckets(self._last()))

    def applied_until(self) -> tuple[int, int | None]:
        """(next batch number, greatest landed_at applied in microseconds)."""
        last = self._last()
        return (0, None) if last is None else (last.batch + 1, last.until)

    def apply(
        self, batch: int, new_rows: DataFrame, export: bool = True, extra=None, until: int | None = None
    ) -> bool:
        """Apply one batch; returns False when it was already applied.

        Batches come in ascending order.  ``until`` is the greatest landed_at that the batch covers, in microseconds.

        ``export`` rewrites the affected groups' outputs.  ``extra`` is an
        optional callable ``(prev_touched, next_touched, last_extra, path)``
        that writes a derived table for this batch at ``path`` from the
        labelled rows of the touched files before and after the batch.
        """
        last = self._last()
        if last is not None and batch <= last.batch:
            return False
        run = f"b{batch:09d}-{uuid.uuid4().hex[:12]}"
        touched = _persist(
            new_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")), f"{self.out_dir}/_work/touched-{run}"
        )
        files = touched.select("file_name")
        buckets = self._buckets(last)
        landed = touched.agg(F.sum("rows")).first()[0] or 0
        count, hit, old = buckets.touched(files, "file_name", landed, self.rows_per_bucket)
        label_template = R.file_labels(new_rows.limit(0))
        prev = self._read("current", new_rows, old)
        prev_labels = self._read("labels", label_template, old)
        kept = prev.join(files, "file_name", "left_anti")
        redo = R.current_rows(prev.join(files, "file_name", "left_semi").unionByName(new_rows))
        self._write(kept.unionByName(redo), "current", run, count, spread="row_id")
        rewritten = self._read("current", new_rows, B.Buckets(count, 0, {b: run for b in hit}))
        buckets = buckets.rewritten(count, hit, run, rewritten.count() - prev.count())
        new_file_labels = _persist(
            R.file_labels(rewritten.join(files, "file_name", "left_semi")), f"{self.out_dir}/_work/labels-{run}"
        )
        self._write(
            prev_labels.join(files, "file_name", "left_anti").unionByName(new_file_labels),
            "labels",
            run,
            count,
            spread="file_name",
        )
        next_touched = R.label_rows(rewritten.join(files, "file_name", "left_semi"), new_file_labels)
        if export:
            before = R.admitted(prev_labels.join(files, "file_name", "left_semi")).select(*GROUP)
            after = R.admitted(new_file_labels).select(*GROUP)
            groups = _persist(before.unionByName(after).distinct(), f"{self.out_dir}/_work/groups-{run}")
            # A group's new output is its previous output without the touched
            # files' rows, plus the touched files' rows that now label into it.
            columns = [*GROUP, "kind", "file_name", "row_idx", *R.PAYLOAD_COLUMNS]
            kept_rows = self._group_output(groups, next_touched.select(*columns)).join(
                files, "file_name", "left_anti"
            )
            fresh = next_touched.join(groups, GROUP, "left_semi").select(*columns)
            output = _persist(kept_rows.unionByName(fresh), f"{self.out_dir}/_work/output-{run}")
            export_groups(output, self.out_dir, rewritten=groups)
        extra_path = None
        if extra is not None:
            extra_path = f"{self.out_dir}/extra/{run}"
            prev_touched = R.label_rows(
                prev.join(files, "file_name", "left_semi"),
                prev_labels.join(files, "file_name", "left_semi"),
            )
            extra(prev_touched, next_touched, None if last is None else last.extra, extra_path)
        if until is None and last is not None:
            until = last.until
        state = [(batch, (buckets.count, buckets.rows, buckets.runs), extra_path, until)]
        schema = f"batch long, buckets {B.SCHEMA}, extra string, until long"
        versions.write_version(self.spark.createDataFrame(state, schema), self.progress)
        return True

    def _group_output(self, groups: DataFrame, template: DataFrame) -> DataFrame:
        """Current raw output rows of the given groups (none before the first export)."""
        try:
            self.spark.read.parquet(f"{self.out_dir}/manifest").schema
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return template.limit(0)
            raise
        try:
            parts = [
                read_raw(self.spark, self.out_dir, kind, payload_all=True).withColumn("kind", F.lit(kind))
                for kind in KINDS
            ]
        except Exception as err:
            # Exports so far wrote no rows at all.
            if "UNABLE_TO_INFER_SCHEMA" not in str(err) and "PATH_NOT_FOUND" not in str(err):
                raise
            return template.limit(0)
        out = parts[0].unionByName(parts[1]).join(groups, GROUP, "left_semi")
        return out.select(*[F.col(f.name).cast(f.dataType) for f in template.schema.fields])

    def last_extra(self) -> str | None:
        last = self._last()
        return None if last is None else last.extra

    def group_report(self, template: DataFrame) -> DataFrame:
        current = self.current(template)
        labels = self.labels(template)
        return R.group_summary(R.label_rows(current, labels), R.admitted(labels))


def landed_at_batches(rows: DataFrame, batches: int):
    """Equal landed_at ranges covering every row, as (index, filter, last landed_at)."""
    lo, hi = rows.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).first()
    if lo is None:
        return []
    step = max(1, -(-(hi + 1 - lo) // batches))
    t = F.unix_micros("landed_at")
    return [
        (b, (t >= lo + b * step) & (t < lo + (b + 1) * step), min(hi, lo + (b + 1) * step - 1))
        for b in range(-(-(hi + 1 - lo) // step))
    ]


def run_incremental_consolidation(
    spark: SparkSession, rows: DataFrame, out_dir: str, batches: int = 6, stop_after: int | None = None
) -> DataFrame | None:
    """Consolidate landing batches in landed_at order; resumable after a stop.

    A run starts after the last landing that was applied, so it continues a
    stopped run and takes in what has landed since a finished one.
    """
    job = IncrementalConsolidation(spark, out_dir)
    first, until = job.applied_until()
    new = rows if until is None else rows.where(F.unix_micros("landed_at") > until)
    for b, cond, last in landed_at_batches(new, batches):
        if stop_after is not None and b >= stop_after:
            return None
        job.apply(first + b, new.where(cond), until=last)
    return job.group_report(rows)


def consolidate_restart(spark: SparkSession, root: str) -> DataFrame:
    """Incremental consolidation stopped after two batches, if there are more, then resumed."""
    out = run_dir(spark, "consolidate-restart")
    rows = read_table(spark, root, RESULT_ROWS)
    run_incremental_consolidation(spark, rows, out, stop_after=2)
    return run_incremental_consolidation(spark, rows, out)


def current_result_rows_table(spark: SparkSession, root: str) -> DataFrame:
    """Current rows maintained as a table: the log's first half, then the rest merged in."""
    out = run_dir(spark, "current-rows")
    job = IncrementalConsolidation(spark, out)
    rows = read_table(spark, root, RESULT_ROWS)
    for b, cond, _ in landed_at_batches(rows, 2):
        job.apply(b, rows.where(cond), export=False)
    current = job.current(rows)
    return current.select(*R.ROW_KEY_COLUMNS, *[c for c in current.columns if c not in R.ROW_KEY_COLUMNS])
