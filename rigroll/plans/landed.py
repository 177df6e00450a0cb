"""Consolidation over raw landed CSV files.

The landing folder's content is either listed from a real folder (the
writing jobs) or derived from the collection's inputs without writing
(the ``(spark, table_root)`` reports): landed name, winning bytes.  Files
are scanned by the name rule, parsed once, labelled, quarantined when
malformed, and compiled by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigroll.operators import landed as L
from rigroll.operators import overlaps, renames
from rigroll.operators import results as R
from rigroll.plans import collect as C
from rigroll.plans.results import NothingSelected
from rigroll.session import run_dir, stored
from rigroll.sources import landing, versions
from rigroll.sources.outputs import new_run_id
from rigroll.sources.tables import WANTED_SYSTEMS, read_table


class NothingToConsolidate(ValueError):
    """No file was scanned, or no scanned file could be grouped."""


def _scanned(spark: SparkSession, root: str) -> DataFrame:
    return C.landed_files(C.load_inputs(spark, root)).where(L.scan_rule())


def _heads(spark: SparkSession, root: str) -> DataFrame:
    """Header and first row of every scanned file."""
    return L.parse_heads(_scanned(spark, root))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    """Every scanned file, parsed whole."""
    return L.parse_files(_scanned(spark, root))


# ---------------------------------------------------------------------------
# Reports over the landing folder derived from the tables
# ---------------------------------------------------------------------------


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    return _scanned(spark, root).select("file_name", "bytes")


def case_skipped_landings(spark: SparkSession, root: str) -> DataFrame:
    files = C.landed_files(C.load_inputs(spark, root))
    reason = L.skipped_reason("file_name", "bytes")
    return files.select(F.col("file_name").alias("landed_name"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def probe_first_row(spark: SparkSession, root: str) -> DataFrame:
    return L.probe_first_row(_heads(spark, root))


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    return L.file_catalog(_heads(spark, root))


def admit_files(spark: SparkSession, root: str) -> DataFrame:
    return L.admitted_files(_heads(spark, root)).select("file_name", "system", "firmware", "kind")


def skip_bad_files(spark: SparkSession, root: str) -> DataFrame:
    return L.skip_bad_files(L.admitted_files(_parsed(spark, root)))


def read_results(spark: SparkSession, root: str) -> DataFrame:
    return L.read_results(_parsed(spark, root))


def group_files(spark: SparkSession, root: str) -> DataFrame:
    return L.group_files(L.file_catalog(_heads(spark, root)))


def infer_types(spark: SparkSession, root: str) -> DataFrame:
    return L.infer_types(L.admitted_files(_parsed(spark, root)))


def type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return L.type_conflicts(L.admitted_files(_parsed(spark, root)))


def compile_results(spark: SparkSession, root: str) -> DataFrame:
    return L.compiled_rows(L.admitted_files(stored(_parsed(spark, root), "compile-parsed")))


def overlapping_result_files(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of landed files that hold mostly the same rows."""
    return overlaps.overlapping_files(_parsed(spark, root))


def header_rename_proposals(spark: SparkSession, root: str) -> DataFrame:
    """Unknown header names that are likely renamed columns of the results table."""
    return renames.header_renames(stored(_parsed(spark, root), "rename-parsed"))


def header_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return L.header_drift_report(_heads(spark, root))


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected and quarantined files per reason, per ticket and per firmware."""
    files = L.labelled(_parsed(spark, root).where("start = 0")).select(
        "file_name", "firmware", F.coalesce("reject_reason", "malformed").alias("reason")
    )
    owners = C.land_winners(spark, root).select(F.col("landed_name").alias("file_name"), "issue_key")
    return L.reject_reason_summary(files.where("reason is not null").join(owners, "file_name"))


def null_token_audit(spark: SparkSession, root: str) -> DataFrame:
    return L.null_token_audit(_parsed(spark, root))


def ticket_result_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per found requested issue: landed files, admitted files, compiled rows, groups."""
    inp = C.load_inputs(spark, root)
    files = C.landed_files(inp)
    return lineage(inp, files, L.admitted_files(L.parse_files(files.where(L.scan_rule()))))


def lineage(inp: C.CollectionInputs, files: DataFrame, labelled_files: DataFrame) -> DataFrame:
    found = (
        inp.requests.join(
            inp.current.select(F.col("issue_key").alias("ticket_key")), "ticket_key", "left_semi"
        )
        .select(F.col("ticket_key").alias("issue_key"))
        .distinct()
    )
    owner = files.select("file_name", "issue_key")
    admitted = labelled_files.groupBy("file_name", "system", "firmware").agg(F.sum(L.compiled_count()).alias("_rows"))
    per_file = owner.join(admitted, "file_name", "left")
    per_issue = per_file.groupBy("issue_key").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count("system").alias("admitted"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("compiled_rows"),
        F.count_distinct(F.when(F.col("system").isNotNull(), F.struct("system", "firmware"))).alias(
            "groups"
        ),
    )
    zero = F.lit(0).cast("bigint")
    return found.join(per_issue, "issue_key", "left").select(
        "issue_key",
        *[F.coalesce(c, zero).alias(c) for c in ("landed", "admitted", "compiled_rows", "groups")],
    )


# ---------------------------------------------------------------------------
# The consolidation job over a real landing folder
# ---------------------------------------------------------------------------


def run_consolidation(
    spark: SparkSession, landing_dir: str, out_dir: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Consolidate a landing folder into per-group outputs and audits.

    Writes the catalog of scanned files with reject reasons, the quarantine
    of malformed files, compiled rows per kind with a folder per system, the
    lane-by-status summary per group and kind, and the run totals.  Returns
    one row per group.  Fails when nothing is scanned or nothing admitted.

    With ``wanted`` (system), unless it is empty, only the listed systems' files are
    compiled; names without a file are written to ``missing_systems``, and a list that
    matches nothing is an error.

    Every run writes to a folder of its own under ``out_dir`` and is recorded
    once it is complete.  It replaces the earlier output of the systems it covers:
    ``current_output`` says which folder holds a system's.
    """
    home, out_dir = out_dir, f"{out_dir}/run={new_run_id()}"
    files = landing.scan_folder(spark, landing_dir)
    parsed_path = f"{out_dir}/_work/parsed"
    L.parse_files(files.where(L.scan_rule())).write.mode("errorifexists").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    catalog = L.file_catalog(parsed)
    catalog.write.mode("errorifexists").parquet(f"{out_dir}/catalog")
    catalog = spark.read.parquet(f"{out_dir}/catalog")
    if catalog.isEmpty():
        raise NothingToConsolidate(f"no result file found in {landing_dir}")
    if catalog.where(F.col("reject_reason").isNull()).isEmpty():
        raise NothingToConsolidate("no scanned file carries system, firmware and kind")
    labelled_files = L.admitted_files(parsed)
    selects = wanted is not None and not wanted.isEmpty()
    if selects:
        R.missing_systems(R.admitted(catalog), wanted).write.parquet(f"{out_dir}/missing_systems")
        labelled_files = labelled_files.join(wanted.select("system").distinct(), "system", "left_semi")
        if labelled_files.isEmpty():
            raise NothingSelected("no group matches the requested systems")
    L.skip_bad_files(labelled_files).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    layout = L.column_layout(labelled_files).collect()  # the tables' schema: a row per column
    for kind in sorted({c.kind for c in layout}):
        mine = sorted((c for c in layout if c.kind == kind), key=lambda c: tuple(c.first_seen))
        names = L.output_names([c.column_name for c in mine])
        columns = [(c.column_name, c.spark_type, n) for c, n in zip(mine, names)]
        table = L.kind_table(labelled_files, kind, columns)
        sizes = (
            labelled_files.where((F.col("kind") == kind) & F.col("malformed").isNull())
            .groupBy("system")
            .agg(F.sum("n_rows").alias("rows"))
        )
        write_by_system(table, sizes, f"{out_dir}/raw/kind={kind}")
        # Read back with the table's own schema so the system folder names stay text.
        raw = spark.read.schema(table.schema).parquet(f"{out_dir}/raw/kind={kind}").withColumn("kind", F.lit(kind))
        counted = raw.select("system", "firmware", "kind", *[_by_header(columns, h) for h in ("lane", "status")])
        R.pivot_summary(counted).write.mode("errorifexists").parquet(f"{out_dir}/summary/kind={kind}")
    L.landed_group_summary(labelled_files).write.mode("errorifexists").parquet(f"{out_dir}/groups")
    groups = spark.read.parquet(f"{out_dir}/groups")
    groups.agg(
        F.count(F.lit(1)).alias("groups_processed"),
        F.count_if("generated").alias("groups_generated"),
        F.count_if(~F.col("generated")).alias("groups_failed"),
    ).write.mode("errorifexists").parquet(f"{out_dir}/run_totals")
    finished = groups.select("system", F.lit(out_dir).alias("folder")).distinct()
    earlier = current_output(spark, home)
    if selects and earlier is not None:
        finished = finished.union(earlier.join(wanted, "system", "left_anti").select("system", "folder"))
    versions.write_version(finished, f"{home}/finished")
    return groups


def _by_header(columns: list[tuple[str, str, str]], header: str):
    """The cell under ``header``, in whatever letter case a row's file writes it.

    ``columns`` is (header name, Spark type, output name).
    """
    same = sorted((c for c in columns if c[0].strip().lower() == header), key=lambda c: c[0] != header)
    cells = [F.col(f"`{name}`") for _, _, name in same]
    if len({kind for _, kind, _ in same}) > 1:
        cells = [c.cast("string") for c in cells]
    return F.coalesce(*cells, F.lit(None)).alias(header) if cells else F.lit(None).cast("string").alias(header)


def current_output(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """(system, folder): the run folder under ``out_dir`` that holds each system's current output."""
    return versions.read_latest(spark, f"{out_dir}/finished")


def write_by_system(table: DataFrame, sizes: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write compiled rows with one folder per system, sorted by firmware and row_no.

    ``sizes`` (system, rows) splits each system into ceil(rows /
    rows_per_file) buckets, so small systems become one file and a system
    with a large share of all rows is written by many tasks.
    """
    sizes = sizes.select(
        "system", F.ceil(F.col("rows") / F.lit(rows_per_file)).cast("int").alias("_buckets")
    )
    bucket = F.pmod(F.xxhash64("file_name", "row_idx"), F.greatest(F.col("_buckets"), F.lit(1)))
    (
        table.join(sizes, "system")
        .withColumn("_bucket", bucket)
        .repartition("system", "_bucket")
        .drop("_buckets", "_bucket")
        .sortWithinPartitions("system", "firmware", "row_no")
        .write.mode("errorifexists")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy("system")
        .parquet(path)
    )


def consolidate_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Collect into a fresh folder, then consolidate that landing folder."""
    out = run_dir(spark, "consolidate-landed")
    C.run_collection(C.load_inputs(spark, root), f"{out}/collect")
    return run_consolidation(spark, f"{out}/collect/landing", f"{out}/consolidate")


def consolidate_selected_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Collect into a fresh folder, then consolidate the wanted systems' files only."""
    out = run_dir(spark, "consolidate-selected-landed")
    C.run_collection(C.load_inputs(spark, root), f"{out}/collect")
    wanted = read_table(spark, root, WANTED_SYSTEMS)
    return run_consolidation(spark, f"{out}/collect/landing", f"{out}/consolidate", wanted)


def collect_then_consolidate(spark: SparkSession, root: str) -> DataFrame:
    """End to end: ticket keys to landed files to per-system reports."""
    out = run_dir(spark, "collect-then-consolidate")
    C.run_collection(C.load_inputs(spark, root), f"{out}/collect")
    return run_consolidation(spark, f"{out}/collect/landing", f"{out}/consolidate")
