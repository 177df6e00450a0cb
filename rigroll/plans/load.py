"""Load landed CSV files into the typed results table, each content once.

Layout under an output folder: ``results``, ``bad_cells``, ``quarantine`` and
``unknown_headers``, each with a folder per run, and ``files``, which says which run
loaded a file last and what its bytes were.  A run's entries in ``files`` are written
last, so a run that fails is never read; a file landed again with other bytes is loaded
again and replaces its earlier rows, and one landed again empty has none.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigroll.functions.text import norm_status
from rigroll.operators import failures, typed
from rigroll.operators import landed as L
from rigroll.operators.asof import latest_version
from rigroll.plans import collect as C
from rigroll.session import run_dir, stored
from rigroll.sources.outputs import new_run_id
from rigroll.sources.tables import ISSUES, read_table

_FILES = "file_name string, digest string, run string"


def loaded_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """(file_name, digest, run) of every loaded file's last load."""
    try:
        files = spark.read.schema(_FILES).parquet(f"{out_dir}/files")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _FILES)
    last = files.groupBy("file_name").agg(F.max_by(F.struct("digest", "run"), "run").alias("last"))
    return last.select("file_name", "last.*")


def read_loaded(spark: SparkSession, out_dir: str, table: str = "results") -> DataFrame:
    """Rows of one of the tables that belong to the files' last loads."""
    rows = spark.read.parquet(f"{out_dir}/{table}")
    current = loaded_files(spark, out_dir).select("file_name", "run")
    return rows.join(current, ["file_name", "run"], "left_semi").drop("run")


def load_results(files: DataFrame, out_dir: str) -> DataFrame:
    """Load what is new among ``files`` (file_name, bytes, content); returns all loaded rows."""
    spark = files.sparkSession
    scanned = files.where(L.scan_rule())
    new = stored(
        scanned.select("file_name", F.sha2("content", 256).alias("digest")).join(
            loaded_files(spark, out_dir).drop("run"), ["file_name", "digest"], "left_anti"
        ),
        "load-files",
    )
    known = loaded_files(spark, out_dir).where("digest is not null").select("file_name")
    emptied = files.where(~L.scan_rule()).join(known, "file_name", "left_semi").select("file_name", F.lit(None).cast("string").alias("digest"))
    run = new_run_id()
    parsed = stored(L.parse_files(scanned.join(new, "file_name", "left_semi")), "load-parsed")
    quarantined = parsed.where("malformed is not null").select("file_name", F.col("malformed").alias("reason"))
    for name, table in {
        "results": typed.typed_rows(parsed),
        "bad_cells": typed.bad_cells(parsed),
        "quarantine": quarantined,
        "unknown_headers": typed.unknown_headers(parsed),
        "files": new.union(emptied),
    }.items():
        table.write.parquet(f"{out_dir}/{name}/run={run}")
    return read_loaded(spark, out_dir)


def load_landed_results(spark: SparkSession, root: str) -> DataFrame:
    """Load everything that the collection lands into a fresh table."""
    files = C.landed_files(C.load_inputs(spark, root))
    return load_results(files, run_dir(spark, "load")).select("file_name", "row_idx", *typed.COLUMNS, "bad_cells")


def ticket_retest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per collected ticket: links that failed in its files, and which of them pass by now."""
    inputs = C.load_inputs(spark, root)
    files = C.landed_files(inputs)
    parsed = stored(L.parse_files(files.where(L.scan_rule())), "retest-parsed")
    labels = L.file_catalog(parsed).where("reject_reason is null").select("file_name", "system", "kind")
    owners = C.winners_of(inputs).select(F.col("landed_name").alias("file_name"), "issue_key")
    return failures.ticket_retests(typed.typed_rows(parsed).join(labels, "file_name"), owners, inputs.current)


def ticket_status_at_failure(spark: SparkSession, root: str) -> DataFrame:
    """Every failure in the collected files with the status that its ticket had at that time."""
    inputs = C.load_inputs(spark, root)
    files = C.landed_files(inputs)
    parsed = stored(L.parse_files(files.where(L.scan_rule())), "status-parsed")
    admitted = L.file_catalog(parsed).where("reject_reason is null").select("file_name")
    owners = C.winners_of(inputs).select(F.col("landed_name").alias("file_name"), "issue_key")
    failed = typed.typed_rows(parsed).where(norm_status("status") == "FAIL").select("file_name", "row_idx", "test_ts")
    return failure_statuses(failed.join(admitted, "file_name").join(owners, "file_name"), read_table(spark, root, ISSUES))


def failure_statuses(failed: DataFrame, issues: DataFrame) -> DataFrame:
    """``failed`` (file_name, row_idx, issue_key, test_ts) with the ticket's status then, and since when it had it.

    Of an issue's versions with the same time, the one with the most attachments counts, then
    the one with the first status.
    """
    attachments = F.coalesce(F.array_size("attachments"), F.lit(0))
    versions = issues.groupBy("issue_key", F.col("updated_at").alias("version_at")).agg(
        F.min(F.struct((-attachments).alias("fewer"), "status"))["status"].alias("ticket_status")
    )
    return latest_version(failed, versions, "issue_key", "test_ts", "version_at").select(
        "file_name", "row_idx", "issue_key", "test_ts", "version.ticket_status", "version.version_at"
    )
