"""Live-tracker sources with stand-in callables: same results as the exported tables."""

from __future__ import annotations

from compare import assert_same, table_root
from rigroll.operators import tickets as T
from rigroll.plans import collect as C
from rigroll.plans import collect_sql as S
from rigroll.sources.tracker import fetch_bodies, lookup_issues


def test_fetched_and_looked_up_tables_give_the_same_results(spark):
    root = table_root("sf0.001")
    bodies = spark.read.parquet(f"{root}/attachment_bodies.parquet")
    issues = spark.read.parquet(f"{root}/issues.parquet")
    requests = spark.read.parquet(f"{root}/ticket_requests.parquet")
    # Stand-in tracker answers built from the small export (not a real tracker).
    known = {r.uri: (r.http_status, bytes(r.content) if r.content is not None else None) for r in bodies.collect()}
    newest = {r.issue_key: r.asDict(recursive=True) for r in C.prepare(requests, issues, bodies).current.collect()}

    def fetch(uri):
        if uri not in known:
            raise ConnectionError("no such attachment")
        return known[uri]

    def lookup(key):
        return newest.get(key)

    current = C.prepare(requests, issues, bodies).current
    csv_uris = T.csv_attachments(current).select("uri")
    fetched = fetch_bodies(csv_uris, fetch, tasks=4)
    looked_up = lookup_issues(T.normalize_keys(requests), lookup, tasks=4)
    inp = C.prepare(requests, looked_up, fetched)
    assert_same(C.results_of(inp), root, S.TICKET_RESULTS_SQL)
    assert fetched.where("http_status = 0").count() == csv_uris.join(bodies, "uri", "left_anti").distinct().count()
