"""Operators of the collection job: ticket keys to landed CSV files.

Inputs are the requested keys, the tracker's issue export (one row per
exported issue version) and the fetch outcomes of attachment uris.

Requests can repeat a key very often, so requests are never multiplied by
attachments: every per-attachment fact is first reduced to one row per
issue (or per landed name), and only that summary is joined back to the
requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigroll.functions.text import ustrip

# Error texts of the per-ticket results; {key} is the requested key and
# {filename} the attachment's original file name.
NOT_FOUND_ERROR = "Ticket {key} not found or could not be retrieved"
NO_CSV_ERROR = "No CSV attachments found on ticket {key}"
DOWNLOAD_ERROR = "Failed to download {filename}"

# Characters of an attachment name replaced by '_' in its landed name.
LANDED_NAME_REPLACED = " /\\"


def _fmt(template: str, **cols) -> F.Column:
    """Fill a ``{name}`` template with column values (JVM-side concat)."""
    parts, rest = [], template
    while "{" in rest:
        head, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        if head:
            parts.append(F.lit(head))
        parts.append(cols[name])
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


def normalize_keys(requests: DataFrame) -> DataFrame:
    """Drop null and empty keys, strip the rest; order and repeats are kept."""
    key = F.col("ticket_key")
    return requests.where(key.isNotNull() & (key != "")).select(
        "req_pos", ustrip(key).alias("ticket_key")
    )


def current_issues(issues: DataFrame) -> DataFrame:
    """Newest version of each issue: greatest updated_at, then most attachments.

    ``row_number() == 1`` lets Spark keep only the best row per key inside
    each map task before the shuffle, so a key exported many times costs
    one row of shuffle per task.
    """
    n_att = F.coalesce(F.size("attachments"), F.lit(-1))
    newest = Window.partitionBy("issue_key").orderBy(F.desc("updated_at"), n_att.desc())
    return (
        issues.withColumn("_pick", F.row_number().over(newest))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def issue_versions_view(current: DataFrame) -> DataFrame:
    """The columns of the current-issues table."""
    count = F.when(F.col("attachments").isNotNull(), F.size("attachments").cast("bigint"))
    return current.select(
        "issue_key", "issue_id", "status", "updated_at", count.alias("attachment_count")
    )


def merge_issue_export(current: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert a newer export into a current-issues table (same rule as one pass)."""
    cols = export.columns
    return current_issues(current.select(*cols).unionByName(export.select(*cols)))


def lookup_tickets(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Each normalised request with found flag and the matching issue id."""
    ids = current.select(F.col("issue_key").alias("ticket_key"), "issue_id")
    return requests.join(ids, "ticket_key", "left").select(
        "req_pos", "ticket_key", F.col("issue_id").isNotNull().alias("found"), "issue_id"
    )


def csv_attachments(current: DataFrame) -> DataFrame:
    """CSV attachments of current issues with their 0-based list position."""
    exploded = current.select(
        "issue_key", F.posexplode("attachments").alias("att_pos", "att")
    )
    return exploded.where(F.lower(F.col("att.filename")).endswith(".csv")).select(
        "issue_key",
        F.col("att_pos").cast("int").alias("att_pos"),
        F.col("att.att_id").alias("att_id"),
        F.col("att.filename").alias("filename"),
        F.col("att.uri").alias("uri"),
    )


def landed_name(issue_key="issue_key", filename="filename") -> F.Column:
    """Stored file name: ``{issue_key}_{filename}`` with spaces and slashes made '_'."""
    safe = F.translate(F.col(filename), LANDED_NAME_REPLACED, "_" * len(LANDED_NAME_REPLACED))
    return F.concat(F.col(issue_key), F.lit("_"), safe)


def landed_names(attachments: DataFrame) -> DataFrame:
    return attachments.select("issue_key", "att_pos", landed_name().alias("landed_name"))


def body_facts(bodies: DataFrame) -> DataFrame:
    """Per fetched uri: outcome, length and content digest -- never the bytes."""
    ok = (F.col("http_status") == 200) & F.col("content").isNotNull()
    return bodies.select(
        "uri",
        "http_status",
        ok.alias("fetch_ok"),
        F.when(ok, F.octet_length("content").cast("bigint")).alias("content_bytes"),
        F.when(ok, F.sha2("content", 256)).alias("content_sha256"),
    )


def fetch_outcomes(attachments: DataFrame, facts: DataFrame) -> DataFrame:
    """Every CSV attachment with its fetch outcome; a failure removes nothing."""
    joined = attachments.join(facts, "uri", "left")
    return joined.select(
        *attachments.columns,
        F.coalesce("fetch_ok", F.lit(False)).alias("fetch_ok"),
        "content_bytes",
        "content_sha256",
        "http_status",
        F.col("fetch_ok").isNull().alias("_missing"),
    )


def fetch_failures_by_status(outcomes: DataFrame) -> DataFrame:
    """Failed CSV fetches by outcome: missing, empty, or the HTTP status."""
    outcome = (
        F.when(F.col("_missing"), F.lit("missing"))
        .when(F.col("http_status") == 200, F.lit("empty"))
        .otherwise(F.col("http_status").cast("string"))
    )
    return (
        outcomes.where(~F.col("fetch_ok"))
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count(F.lit(1)).alias("attachments"),
            F.count_distinct("issue_key").alias("issues"),
        )
    )


def issue_summary(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per current issue: CSV count, downloads and failed names in order."""
    per = outcomes.groupBy("issue_key").agg(
        F.count(F.lit(1)).alias("csv_count"),
        F.count_if("fetch_ok").alias("downloaded"),
        F.sort_array(
            F.collect_list(F.when(~F.col("fetch_ok"), F.struct("att_pos", "filename")))
        ).alias("_failed"),
    )
    return current.select("issue_key").join(per, "issue_key", "left").select(
        "issue_key",
        F.coalesce("csv_count", F.lit(0).cast("bigint")).alias("csv_count"),
        F.coalesce("downloaded", F.lit(0).cast("bigint")).alias("downloaded"),
        F.coalesce(F.transform("_failed", lambda s: s["filename"]), F.array().cast("array<string>")).alias(
            "failed_files"
        ),
    )


def ticket_results(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Per normalised request: found, CSV count, downloads and ordered errors."""
    s = summary.withColumnRenamed("issue_key", "ticket_key").withColumn("_found", F.lit(True))
    joined = requests.join(s, "ticket_key", "left")
    key = F.col("ticket_key")
    found = F.coalesce("_found", F.lit(False))
    zero = F.lit(0).cast("bigint")
    errors = (
        F.when(~found, F.array(_fmt(NOT_FOUND_ERROR, key=key)))
        .when(F.col("csv_count") == 0, F.array(_fmt(NO_CSV_ERROR, key=key)))
        .otherwise(
            F.transform("failed_files", lambda f: _fmt(DOWNLOAD_ERROR, filename=f))
        )
    )
    return joined.select(
        "req_pos",
        "ticket_key",
        found.alias("found"),
        F.when(found, F.col("csv_count")).otherwise(zero).alias("csv_count"),
        F.when(found, F.col("downloaded")).otherwise(zero).alias("downloaded"),
        errors.alias("errors"),
    )


def collection_totals(results: DataFrame) -> DataFrame:
    """One row of totals over per-request results; sums over nothing are 0."""
    zero = F.lit(0).cast("bigint")
    return results.agg(
        F.count(F.lit(1)).alias("tickets_processed"),
        F.count_if("found").alias("tickets_found"),
        F.coalesce(F.sum("csv_count"), zero).alias("csv_found"),
        F.coalesce(F.sum("downloaded"), zero).alias("csv_downloaded"),
        F.coalesce(F.sum(F.size("errors")).cast("bigint"), zero).alias("errors"),
    )


def error_report(results: DataFrame) -> DataFrame:
    """Every error under its request, with its position inside the request."""
    return results.select(
        "req_pos", "ticket_key", F.posexplode("errors").alias("error_pos", "error")
    ).withColumn("error_pos", F.col("error_pos").cast("int"))


def landing_writes(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Successful CSV attachments of requested issues, one row per writer.

    A writer is an (issue_key, att_pos); ``last_req_pos`` is the last request
    of its key and ``writes`` how many requests wrote it.  The per-key
    request aggregate is map-side combined, so a hot key costs nothing extra.
    """
    per_key = requests.groupBy(F.col("ticket_key").alias("issue_key")).agg(
        F.max("req_pos").alias("last_req_pos"), F.count(F.lit(1)).alias("writes")
    )
    ok = outcomes.where("fetch_ok").select(
        "issue_key", "att_pos", "uri", "content_bytes", "content_sha256",
        landed_name().alias("landed_name"),
    )
    return ok.join(per_key, "issue_key")


def land_winners(writes: DataFrame) -> DataFrame:
    """Per landed name, the last write: greatest request position, then list position."""
    last = Window.partitionBy("landed_name").orderBy(F.desc("last_req_pos"), F.desc("att_pos"))
    return (
        writes.withColumn("_pick", F.row_number().over(last))
        .where(F.col("_pick") == 1)
        .select("landed_name", "issue_key", "att_pos", "uri", "content_bytes", "last_req_pos")
    )


def landed_name_collisions(writes: DataFrame) -> DataFrame:
    """Landed names written by two or more attachments."""
    return (
        writes.groupBy("landed_name")
        .agg(
            F.count(F.lit(1)).alias("writers"),
            F.sum("writes").alias("writes"),
            F.count_distinct("content_sha256").alias("distinct_contents"),
        )
        .where(F.col("writers") >= 2)
    )


def duplicate_attachment_content(outcomes: DataFrame) -> DataFrame:
    """Successful CSV bodies held by two or more distinct uris."""
    return (
        outcomes.where("fetch_ok")
        .groupBy("content_sha256")
        .agg(
            F.count_distinct("uri").alias("uris"),
            F.count_distinct("issue_key").alias("issues"),
            F.max("content_bytes").alias("bytes"),
        )
        .where(F.col("uris") >= 2)
    )


def shared_content_edges(outcomes: DataFrame) -> DataFrame:
    """(issue_key, content) pairs for contents that two or more issues share."""
    pairs = outcomes.where("fetch_ok").select("issue_key", "content_sha256").distinct()
    shared = (
        pairs.groupBy("content_sha256")
        .agg(F.count(F.lit(1)).alias("_issues"))
        .where(F.col("_issues") >= 2)
        .select("content_sha256")
    )
    return pairs.join(shared, "content_sha256", "left_semi")


def retriable_fetches(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Failed CSV fetches of requested issues that a server error (5xx) caused.

    These are worth fetching again; missing uris and client errors are not.
    """
    asked = requests.select(F.col("ticket_key").alias("issue_key")).distinct()
    failed = outcomes.where(
        ~F.col("fetch_ok") & F.col("http_status").between(500, 599)
    ).join(asked, "issue_key", "left_semi")
    return failed.select("issue_key", "att_pos", "filename", "uri", "http_status")
