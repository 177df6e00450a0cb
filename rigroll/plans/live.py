"""Collect from a tracker that answers calls: every call is made and stored once.

A tracker is two functions on DataFrames.  ``lookup(keys)`` takes (ticket_key) and
returns ``issues`` rows of the keys found; ``fetch(uris)`` takes (uri) and returns one
``attachment_bodies`` row per uri, with null ``http_status`` where there was no answer.
``rigroll.sources.tracker`` makes them from calls to a live tracker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigroll.operators import tickets as T
from rigroll.plans import collect as C
from rigroll.session import run_dir, stored
from rigroll.sources.tables import ATTACHMENT_BODIES, ISSUES, TICKET_REQUESTS, read_table

Ask = Callable[[DataFrame], DataFrame]


def ask_once(asked: DataFrame, ask: Ask, table: str, batches: int) -> DataFrame:
    """The answers to ``asked`` (one column), which ``table`` keeps.

    What the table does not have yet is asked in ``batches``, each stored before the next
    one starts, so a run that was stopped repeats at most the batch it was in.
    """
    spark, key = asked.sparkSession, asked.columns[0]
    asked = stored(asked.where(F.col(key).isNotNull()).distinct(), "asked")
    answers = spark.read.schema(ask(asked).schema)
    try:
        todo = stored(asked.join(answers.parquet(table), key, "left_anti"), "to-ask")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        todo = asked
    for batch in range(batches):
        part = todo.where(F.pmod(F.xxhash64(key), F.lit(batches)) == batch)
        ask(part).write.mode("append").parquet(table)
    return answers.parquet(table).join(asked, key, "left_semi")


def run_live_collection(requests: DataFrame, lookup: Ask, fetch: Ask, out_dir: str, batches: int = 8) -> DataFrame:
    """Look up and fetch what ``requests`` ask for, then collect from the stored answers.

    Writes what ``collect.run_collection`` writes.  A later run into the same folder asks
    only for keys and attachments that it has no answer to.  Returns the outcome per uri.
    """

    def found_or_not(keys: DataFrame) -> DataFrame:
        return keys.join(lookup(keys), F.col("ticket_key") == F.col("issue_key"), "left")

    keys = T.normalize_keys(requests).select("ticket_key")
    issues = ask_once(keys, found_or_not, f"{out_dir}/answers/issues", batches)
    issues = issues.where("issue_key is not null").drop("ticket_key")
    uris = T.csv_attachments(T.current_issues(issues)).select("uri")
    bodies = ask_once(uris, fetch, f"{out_dir}/answers/bodies", batches)
    C.run_collection(C.prepare(requests, issues, bodies.where("http_status is not null")), out_dir)
    return T.body_facts(bodies).select("uri", "http_status", "fetch_ok", "content_bytes", "content_sha256")


def collect_from_tracker(spark: SparkSession, root: str) -> DataFrame:
    """The live collection, with the tracker's exported tables giving the answers."""
    issues = T.current_issues(read_table(spark, root, ISSUES))
    bodies = read_table(spark, root, ATTACHMENT_BODIES)
    return run_live_collection(
        read_table(spark, root, TICKET_REQUESTS),
        lookup=lambda keys: issues.join(keys, issues.issue_key == keys.ticket_key, "left_semi"),
        fetch=lambda uris: uris.join(bodies, "uri", "left"),
        out_dir=run_dir(spark, "collect-live"),
    )
