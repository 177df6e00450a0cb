"""Collecting from a tracker equals collecting from its tables, and repeats no call."""

from __future__ import annotations

import os
import uuid

import pytest

from compare import normalise, table_root
from rigroll.plans import collect as C
from rigroll.plans import live
from rigroll.sources import tracker, versions


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_live_results_equal_those_of_the_tables(spark, scale, scratch, monkeypatch):
    root = table_root(scale)
    monkeypatch.setattr(live, "run_dir", lambda *_: f"{scratch}/live")
    got = live.collect_from_tracker(spark, root).collect()
    inputs = C.load_inputs(spark, root)
    asked = inputs.requests.select("ticket_key").distinct()
    facts = inputs.outcomes.join(asked, inputs.outcomes.issue_key == asked.ticket_key).where("uri is not null")
    columns = ["uri", "http_status", "fetch_ok", "content_bytes", "content_sha256"]
    assert normalise(got) == normalise(facts.select(columns).distinct().collect())
    C.run_collection(inputs, f"{scratch}/tables")
    for name in ("ticket_results", "collection_totals", "error_report"):
        one, other = (versions.read_latest(spark, f"{scratch}/{x}/{name}").collect() for x in ("live", "tables"))
        assert normalise(one) == normalise(other)
    landed = [{n: open(f"{scratch}/{x}/landing/{n}", "rb").read() for n in os.listdir(f"{scratch}/{x}/landing") if not n.startswith(".")} for x in ("live", "tables")]
    assert landed[0] == landed[1]


def test_a_restart_repeats_no_stored_call(spark, scratch):
    """A made-up tracker that notes its calls as files; the first run stops half-way."""
    calls = f"{scratch}/calls"
    os.makedirs(calls)

    def note(what):
        open(f"{calls}/{what}~{uuid.uuid4().hex}", "w").close()

    def lookup(key):
        note(key)
        files = [{"att_id": i, "filename": f"{i}.csv", "uri": f"{key}-{i}"} for i in range(3)]
        return {"issue_key": key, "status": "Open", "attachments": files} if key != "T-9" else None

    def fetch(uri):
        note(uri)
        if uri == "T-1-1":
            raise OSError("made-up failure")
        return 200, b"host\nr1\n"

    requests = spark.createDataFrame(
        [(i, k, None) for i, k in enumerate(["T-1", "T-2", "T-1", "T-9"])],
        "req_pos bigint, ticket_key string, requested_at timestamp",
    )
    fetched = []

    def stopping(uris):
        fetched.append(uris)
        if len(fetched) == 4:
            raise KeyboardInterrupt
        return tracker.fetch_bodies(uris, fetch, 2)

    def ask(keys):
        return tracker.lookup_issues(keys, lookup, 2)

    with pytest.raises(KeyboardInterrupt):
        live.run_live_collection(requests, ask, stopping, scratch, batches=4)
    got = live.run_live_collection(requests, ask, lambda u: tracker.fetch_bodies(u, fetch, 2), scratch, batches=4)
    assert {r.uri for r in got.collect() if not r.fetch_ok} == {"T-1-1"} and got.count() == 6
    made = [name.split("~")[0] for name in os.listdir(calls)]
    assert sorted(made) == sorted({"T-1", "T-2", "T-9"} | {f"T-{k}-{i}" for k in (1, 2) for i in range(3)})
