"""Collection jobs: requested ticket keys to landed CSV files and run reports.

``job(spark, table_root)`` functions read ``ticket_requests``, ``issues``
and ``attachment_bodies`` from the table root.  The ``run_*`` functions are
the writing jobs; they take DataFrames and an output folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigroll.operators import components
from rigroll.operators import tickets as T
from rigroll.session import run_dir
from rigroll.sources import landing, versions
from rigroll.sources.tables import ATTACHMENT_BODIES, ISSUES, TICKET_REQUESTS, read_table


@dataclass
class CollectionInputs:
    requests: DataFrame  # normalised: req_pos, ticket_key
    current: DataFrame  # newest issue versions
    outcomes: DataFrame  # CSV attachments with fetch outcome and digest
    bodies: DataFrame  # uri -> content, read only where bytes are needed


def prepare(requests_raw: DataFrame, issues_raw: DataFrame, bodies_raw: DataFrame) -> CollectionInputs:
    current = T.current_issues(issues_raw)
    outcomes = T.fetch_outcomes(T.csv_attachments(current), T.body_facts(bodies_raw))
    return CollectionInputs(
        requests=T.normalize_keys(requests_raw),
        current=current,
        outcomes=outcomes,
        bodies=bodies_raw.select("uri", "content"),
    )


def load_inputs(spark: SparkSession, root: str) -> CollectionInputs:
    return prepare(
        read_table(spark, root, TICKET_REQUESTS),
        read_table(spark, root, ISSUES),
        read_table(spark, root, ATTACHMENT_BODIES),
    )


def results_of(inp: CollectionInputs, requests: DataFrame | None = None) -> DataFrame:
    summary = T.issue_summary(inp.current, inp.outcomes)
    return T.ticket_results(inp.requests if requests is None else requests, summary)


def winners_of(inp: CollectionInputs, requests: DataFrame | None = None) -> DataFrame:
    writes = T.landing_writes(inp.requests if requests is None else requests, inp.outcomes)
    return T.land_winners(writes)


def landed_files(inp: CollectionInputs) -> DataFrame:
    """What the landing folder holds after collection, without writing it.

    file_name, bytes, content plus the winning writer (issue_key, att_pos).
    Only winners' bodies are joined in, never every attachment's.
    """
    win = winners_of(inp)
    return win.join(inp.bodies, "uri").select(
        F.col("landed_name").alias("file_name"),
        F.col("content_bytes").alias("bytes"),
        "content",
        "issue_key",
        "att_pos",
    )


# ---------------------------------------------------------------------------
# Reports, as (spark, table_root) jobs
# ---------------------------------------------------------------------------


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    return T.normalize_keys(read_table(spark, root, TICKET_REQUESTS))


def lookup_tickets(spark: SparkSession, root: str) -> DataFrame:
    inp = load_inputs(spark, root)
    return T.lookup_tickets(inp.requests, inp.current)


def csv_attachments(spark: SparkSession, root: str) -> DataFrame:
    return T.csv_attachments(T.current_issues(read_table(spark, root, ISSUES)))


def landed_names(spark: SparkSession, root: str) -> DataFrame:
    return T.landed_names(T.csv_attachments(T.current_issues(read_table(spark, root, ISSUES))))


def fetch_attachments(spark: SparkSession, root: str) -> DataFrame:
    return load_inputs(spark, root).outcomes.select(
        "issue_key", "att_pos", "uri", "fetch_ok", "content_bytes"
    )


def ticket_results(spark: SparkSession, root: str) -> DataFrame:
    return results_of(load_inputs(spark, root))


def collection_totals(spark: SparkSession, root: str) -> DataFrame:
    return T.collection_totals(results_of(load_inputs(spark, root)))


def error_report(spark: SparkSession, root: str) -> DataFrame:
    return T.error_report(results_of(load_inputs(spark, root)))


def landed_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    inp = load_inputs(spark, root)
    return T.landed_name_collisions(T.landing_writes(inp.requests, inp.outcomes))


def fetch_failures_by_status(spark: SparkSession, root: str) -> DataFrame:
    return T.fetch_failures_by_status(load_inputs(spark, root).outcomes)


def duplicate_attachment_content(spark: SparkSession, root: str) -> DataFrame:
    return T.duplicate_attachment_content(load_inputs(spark, root).outcomes)


def duplicate_content_ticket_clusters(spark: SparkSession, root: str) -> DataFrame:
    edges = T.shared_content_edges(load_inputs(spark, root).outcomes)
    return components.clusters(edges, "issue_key", "content_sha256")


def land_winners(spark: SparkSession, root: str) -> DataFrame:
    """Landed names and their winning writer, without writing files."""
    return winners_of(load_inputs(spark, root)).select(
        "landed_name", "issue_key", "att_pos", "uri", "content_bytes"
    )


# ---------------------------------------------------------------------------
# Writing jobs
# ---------------------------------------------------------------------------


def land(inp: CollectionInputs, winners: DataFrame, folder: str) -> int:
    """Write the winners' bodies into the landing folder; returns files written.

    Receipts are kept next to the folder; a name that is not safe as a file name
    is refused and has a receipt without bytes.
    """
    return land_files(winners.join(inp.bodies, "uri").select("landed_name", "content"), folder)


def land_files(files: DataFrame, folder: str) -> int:
    """Write ``files`` (landed_name, content) into the landing folder; returns files written."""
    receipts = persist(landing.write_files(files, folder), f"{folder}-receipts/{uuid.uuid4().hex}")
    return receipts.where("bytes is not null").count()


def persist(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and continue from the written copy."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_collection(inp: CollectionInputs, out_dir: str) -> DataFrame:
    """The whole collection: land files, write results, totals and errors.

    Fetch outcomes are written once and reused, so the landing and the
    reports read the same facts even if a task is re-run.  A later run into the
    same folder adds a newer version of each table.  Returns the
    per-ticket results read back from the written table.
    """
    spark = inp.requests.sparkSession
    outcomes = spark.read.parquet(versions.write_version(inp.outcomes, f"{out_dir}/_work/outcomes"))
    inp = CollectionInputs(inp.requests, inp.current, outcomes, inp.bodies)
    land(inp, winners_of(inp), f"{out_dir}/landing")
    results = spark.read.parquet(versions.write_version(results_of(inp), f"{out_dir}/ticket_results"))
    versions.write_version(T.collection_totals(results), f"{out_dir}/collection_totals")
    versions.write_version(T.error_report(results), f"{out_dir}/error_report")
    return results


def collect_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Run the collection into a fresh folder under the shared folder."""
    return run_collection(load_inputs(spark, root), run_dir(spark, "collect"))


def land_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Land the winning bodies into a fresh folder; returns the winners table."""
    inp = load_inputs(spark, root)
    out_dir = run_dir(spark, "land")
    winners = persist(winners_of(inp), f"{out_dir}/winners")
    land(inp, winners, f"{out_dir}/landing")
    return winners.select("landed_name", "issue_key", "att_pos", "uri", "content_bytes")


def files_by_part(inp: CollectionInputs, parts: list[DataFrame], path: str) -> DataFrame:
    """(landed_name, content, part): what each of ``parts``, tables of requests, lands last.

    Bodies are joined once for all parts and stored in a folder for each, so every part
    reads its own files only.
    """
    winners = [winners_of(inp, p).select("landed_name", "uri", F.lit(i).alias("part")) for i, p in enumerate(parts)]
    files = reduce(DataFrame.unionByName, winners).join(inp.bodies, "uri").select("landed_name", "content", "part")
    files.write.partitionBy("part").parquet(path)
    return files.sparkSession.read.schema(files.schema).parquet(path)


def run_collection_resumable(
    inp: CollectionInputs,
    out_dir: str,
    batches: int = 8,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Collection in request-position batches with a durable progress record.

    Requests after the last recorded position are cut into ``batches`` ranges of
    req_pos, so a run also takes in requests added since.  Each batch writes
    its results to a folder of its own attempt, lands its own last writes
    (later batches overwrite earlier files, exactly as the request order
    says) and only then appends (batch, results folder, last position) to the progress
    record.  A restart skips recorded batches; an unrecorded attempt's
    folder is simply never read.  ``stop_after`` ends the run after that
    many newly finished batches and returns None, as a stop would.
    """
    spark = inp.requests.sparkSession
    attempt = uuid.uuid4().hex[:12]
    progress = f"{out_dir}/_progress"
    outcomes = persist(inp.outcomes, f"{out_dir}/_work/outcomes-{attempt}")
    inp = CollectionInputs(inp.requests, inp.current, outcomes, inp.bodies)
    finished, until = _finished_batches(spark, progress)
    first = max(finished, default=-1) + 1
    new = inp.requests if until is None else inp.requests.where(F.col("req_pos") > until)
    lo, hi = new.agg(F.min("req_pos"), F.max("req_pos")).first()
    if lo is not None:
        step = max(1, -(-(hi + 1 - lo) // batches))
        last = [min(hi, start + step - 1) for start in range(lo, hi + 1, step)]
        todo = last[:stop_after]
        parts = [new.where(F.col("req_pos").between(lo + b * step, end)) for b, end in enumerate(todo)]
        files = files_by_part(inp, parts, f"{out_dir}/_work/files-{attempt}") if parts else None
        for b, (part, end) in enumerate(zip(parts, todo)):
            path = f"{out_dir}/ticket_results/batch-{first + b:05d}-{attempt}"
            results_of(inp, part).write.mode("errorifexists").parquet(path)
            land_files(files.where(F.col("part") == b).drop("part"), f"{out_dir}/landing")
            spark.createDataFrame(
                [(first + b, path, end)], "batch int, path string, until long"
            ).write.mode("append").parquet(progress)
            finished[first + b] = path
        if len(todo) < len(last):
            return None
    if finished:
        results = spark.read.parquet(*sorted(finished.values()))
    else:
        results = results_of(inp)
    final = f"{out_dir}/final-{attempt}"
    T.collection_totals(results).write.mode("errorifexists").parquet(f"{final}/collection_totals")
    T.error_report(results).write.mode("errorifexists").parquet(f"{final}/error_report")
    return results


def _finished_batches(spark: SparkSession, progress: str) -> tuple[dict[int, str], int | None]:
    """Recorded batches' result folders, and the last request position done."""
    try:
        rows = spark.read.parquet(progress).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return {}, None
        raise
    return {r.batch: r.path for r in rows}, max((r.until for r in rows), default=None)


def collect_restart(spark: SparkSession, root: str) -> DataFrame:
    """Collection stopped after a few batches and resumed on the same input."""
    out_dir = run_dir(spark, "collect-restart")
    first = run_collection_resumable(load_inputs(spark, root), out_dir, batches=6, stop_after=2)
    assert first is None
    return run_collection_resumable(load_inputs(spark, root), out_dir, batches=6)


def current_issue_versions(spark: SparkSession, root: str) -> DataFrame:
    """Write the current-issues table (keyed by issue_key) and return it."""
    table = f"{run_dir(spark, 'issues')}/current_issues"
    return T.issue_versions_view(upsert_issue_export(spark, table, read_table(spark, root, ISSUES)))


def upsert_issue_export(spark: SparkSession, table: str, export: DataFrame) -> DataFrame:
    """Merge an issue export into the current-issues table at ``table``.

    The table keeps whole newest rows, hash-partitioned by issue_key, so the
    next merge applies the same rule to (table, newer export).  Each merge
    writes a new version; readers keep using the old one until it is done.
    """
    existing = versions.read_latest(spark, table)
    merged = T.current_issues(export) if existing is None else T.merge_issue_export(existing, export)
    path = versions.write_version(merged.repartition("issue_key"), table)
    return spark.read.parquet(path)


def retriable_fetches(spark: SparkSession, root: str) -> DataFrame:
    inp = load_inputs(spark, root)
    return T.retriable_fetches(inp.requests, inp.outcomes)
