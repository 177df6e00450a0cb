"""Read issues and attachment bodies from a live tracker, on the executors.

The tracker client is the caller's: ``lookup(key)`` returns an issue as a
dict (or None when the tracker has no such key) and ``fetch(uri)`` returns
``(http_status, body or None)``.  Credentials stay inside those callables;
they never become column values.  Each distinct key or uri is asked once,
spread over ``tasks`` partitions, which also caps the number of concurrent
requests.  A failing call is recorded (status 0, or no issue) and never
stops the run.

The results have the schemas of the ``issues`` and ``attachment_bodies``
tables, so every collection job runs on them unchanged.
``rigroll.plans.live`` stores them before it reads them, as a task that runs
again would call the tracker again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BODY_SCHEMA = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

ATTACHMENT = T.StructType(
    [
        T.StructField("att_id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ISSUE_SCHEMA = T.StructType(
    [
        T.StructField("issue_key", T.StringType()),
        T.StructField("issue_id", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("attachments", T.ArrayType(ATTACHMENT)),
    ]
)

# Status recorded when the fetch call itself failed (no HTTP answer).
NO_RESPONSE = 0

# Fetched bodies are handed on after this many bytes, so a task holds few of them at once.
_CHUNK_BYTES = 32 << 20


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def fetch_bodies(uris: DataFrame, fetch: Callable[[str], tuple[int, bytes | None]], tasks: int) -> DataFrame:
    """Fetch every distinct ``uri`` once; returns attachment_bodies rows."""
    arrow_schema = pa.schema(
        [
            ("uri", pa.string()),
            ("http_status", pa.int32()),
            ("content_type", pa.string()),
            ("content", pa.binary()),
            ("fetched_at", pa.timestamp("us", tz="UTC")),
        ]
    )

    def run(batches):
        for batch in batches:
            rows, size = {name: [] for name in arrow_schema.names}, 0
            for uri in batch.column("uri").to_pylist():
                try:
                    status, body = fetch(uri)
                except Exception:
                    status, body = NO_RESPONSE, None
                rows["uri"].append(uri)
                rows["http_status"].append(int(status))
                rows["content_type"].append(None)
                rows["content"].append(body if status == 200 else None)
                rows["fetched_at"].append(_now())
                size += len(rows["content"][-1] or b"")
                if size >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pydict(rows, schema=arrow_schema)
                    rows, size = {name: [] for name in arrow_schema.names}, 0
            yield pa.RecordBatch.from_pydict(rows, schema=arrow_schema)

    distinct = uris.select("uri").where("uri IS NOT NULL").distinct().repartition(tasks)
    return distinct.mapInArrow(run, BODY_SCHEMA)


def lookup_issues(keys: DataFrame, lookup: Callable[[str], dict | None], tasks: int) -> DataFrame:
    """Look up every distinct ``ticket_key`` once; returns issues rows for the keys found."""
    fields = [f.name for f in ISSUE_SCHEMA.fields]

    def run(batches):
        for batch in batches:
            found = []
            for key in batch.column("ticket_key").to_pylist():
                try:
                    issue = lookup(key)
                except Exception:
                    issue = None
                if issue is not None:
                    found.append({f: issue.get(f) for f in fields})
            yield pa.RecordBatch.from_pylist(found, schema=_arrow_issue_schema())

    distinct = keys.select("ticket_key").where("ticket_key IS NOT NULL").distinct().repartition(tasks)
    return distinct.mapInArrow(run, ISSUE_SCHEMA)


def _arrow_issue_schema() -> pa.Schema:
    ts = pa.timestamp("us", tz="UTC")
    attachment = pa.struct(
        [
            ("att_id", pa.int64()),
            ("filename", pa.string()),
            ("uri", pa.string()),
            ("size_bytes", pa.int64()),
            ("created_at", ts),
        ]
    )
    return pa.schema(
        [
            ("issue_key", pa.string()),
            ("issue_id", pa.int64()),
            ("summary", pa.string()),
            ("status", pa.string()),
            ("created_at", ts),
            ("updated_at", ts),
            ("attachments", pa.list_(attachment)),
        ]
    )
