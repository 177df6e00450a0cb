"""Collection reports against their reference SQL, plus exact checks of the jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, table_root
from rigroll.plans import collect as C
from rigroll.plans import collect_sql as S

CASES = [
    ("normalize_keys", S.NORMALIZE_KEYS_SQL),
    ("lookup_tickets", S.LOOKUP_TICKETS_SQL),
    ("csv_attachments", S.CSV_ATTACHMENTS_SQL),
    ("landed_names", S.LANDED_NAMES_SQL),
    ("fetch_attachments", S.FETCH_ATTACHMENTS_SQL),
    ("ticket_results", S.TICKET_RESULTS_SQL),
    ("collection_totals", S.COLLECTION_TOTALS_SQL),
    ("error_report", S.ERROR_REPORT_SQL),
    ("land_winners", S.LAND_ATTACHMENTS_SQL),
    ("landed_name_collisions", S.LANDED_NAME_COLLISIONS_SQL),
    ("fetch_failures_by_status", S.FETCH_FAILURES_BY_STATUS_SQL),
    ("duplicate_attachment_content", S.DUPLICATE_ATTACHMENT_CONTENT_SQL),
    ("current_issue_versions", S.CURRENT_ISSUE_VERSIONS_SQL),
    ("retriable_fetches", S.RETRIABLE_FETCHES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_collection_report_matches_sql(spark, name, sql, scale):
    root = table_root(scale)
    assert_same(getattr(C, name)(spark, root), root, sql)


def _components_by_union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_digest = {}
    for issue, digest in pairs:
        by_digest.setdefault(digest, set()).add(issue)
    for issues in by_digest.values():
        issues = sorted(issues)
        for other in issues[1:]:
            a, b = find(issues[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for issues in by_digest.values():
        for i in issues:
            comps.setdefault(find(i), set()).add(i)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, scale):
    root = table_root(scale)
    _, pairs = duck(
        root,
        "WITH " + S.COLLECTION_CTE + " SELECT DISTINCT issue_key, digest FROM outcome WHERE fetch_ok",
    )
    expected = _components_by_union_find(pairs)
    got = {
        r.issue_key: (r.cluster_id, r.cluster_size)
        for r in C.duplicate_content_ticket_clusters(spark, root).collect()
    }
    assert got == expected


def test_cluster_chain_is_transitive(spark):
    from rigroll.operators.components import clusters

    # Made-up issue keys and digests: a-b share x, b-c share y, d alone, e-f share z.
    edges = spark.createDataFrame(
        [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "w"), ("e", "z"), ("f", "z")],
        "issue_key string, content_sha256 string",
    )
    got = {r.issue_key: (r.cluster_id, r.cluster_size) for r in clusters(edges, "issue_key", "content_sha256").collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "e": ("e", 2), "f": ("e", 2)}


def test_collection_job_lands_exact_winner_bytes(spark, scratch):
    root = table_root("odd")
    inp = C.load_inputs(spark, root)
    results = C.run_collection(inp, f"{scratch}/run")
    assert_same(results, root, S.TICKET_RESULTS_SQL)
    winners = {r.landed_name: r.uri for r in C.land_winners(spark, root).collect()}
    bodies = {
        r.uri: bytes(r.content)
        for r in spark.read.parquet(f"{root}/attachment_bodies.parquet").where("content is not null").collect()
    }
    landed = sorted(os.listdir(f"{scratch}/run/landing"))
    assert landed == sorted(winners)
    for name, uri in winners.items():
        with open(f"{scratch}/run/landing/{name}", "rb") as fh:
            assert fh.read() == bodies[uri]


def test_resumed_collection_equals_one_run(spark, scratch):
    root = table_root("sf0.01")
    out = f"{scratch}/resume"
    assert C.run_collection_resumable(C.load_inputs(spark, root), out, batches=5, stop_after=2) is None
    results = C.run_collection_resumable(C.load_inputs(spark, root), out, batches=5)
    assert_same(results, root, S.TICKET_RESULTS_SQL)
    winners = {r.landed_name for r in C.land_winners(spark, root).collect()}
    assert set(os.listdir(f"{out}/landing")) == winners


def test_batches_read_the_bodies_once(spark, scratch):
    uris = [f"made-up://{i}" for i in range(8)]
    requests = spark.createDataFrame([(i, f"T-{i}") for i in range(8)], "req_pos long, ticket_key string")
    issues = spark.createDataFrame(
        [(f"T-{i}", "2026-01-01", [("a", "a.csv", uri)]) for i, uri in enumerate(uris)],
        "issue_key string, updated_at string, attachments array<struct<att_id:string,filename:string,uri:string>>",
    )
    bodies = spark.createDataFrame([(uri, 200, uri.encode()) for uri in uris], "uri string, http_status int, content binary")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    inp = C.prepare(requests, issues, bodies)
    inp.bodies = inp.bodies.mapInArrow(counted, inp.bodies.schema)
    results = C.run_collection_resumable(inp, f"{scratch}/once", batches=4)
    assert [r.downloaded for r in results.collect()] == [1] * 8
    assert sorted(os.listdir(f"{scratch}/once/landing")) == [f"T-{i}_a.csv" for i in range(8)]
    assert read.value == 8


def test_issue_upsert_equals_one_pass(spark, scratch):
    root = table_root("sf0.01")
    issues = spark.read.parquet(f"{root}/issues.parquet")
    older = issues.where(F.col("updated_at") < F.lit("2026-06-01"))
    newer = issues.where(F.col("updated_at") >= F.lit("2026-06-01"))
    table = f"{scratch}/issues"
    C.upsert_issue_export(spark, table, older)
    merged = C.upsert_issue_export(spark, table, newer)
    from rigroll.operators import tickets as T

    assert_same(T.issue_versions_view(merged), root, S.CURRENT_ISSUE_VERSIONS_SQL)
