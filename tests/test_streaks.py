"""Failure streaks that cross time buckets, against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

from rigroll.operators.results import lane_failure_streaks


def _brute(rows):
    by_link = {}
    for r in rows:
        if r["test_ts"] is None:
            continue
        by_link.setdefault((r["system"], r["chip"], r["port"], r["lane"]), []).append(r)
    out = {}
    for link, rs in by_link.items():
        rs.sort(key=lambda r: (r["test_ts"], r["row_id"]))
        best, cur = None, []
        for r in rs + [None]:
            fail = r is not None and r["status"] is not None and r["status"].strip().upper() == "FAIL"
            if fail:
                cur.append(r)
                continue
            if cur and (best is None or len(cur) > len(best)):
                best = cur
            cur = []
        if best:
            out[link] = (len(best), best[0]["test_ts"], best[-1]["test_ts"])
    return out


def test_streaks_across_buckets_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = []
    for i in range(600):
        rows.append(
            {
                "row_id": i,
                "system": rng.choice(["s1", "s2"]),
                "chip": 0,
                "port": rng.choice([0, 1]),
                "lane": 0,
                # Repeated timestamps make row_id the tie-breaker.
                "test_ts": None if i % 97 == 0 else base + dt.timedelta(seconds=rng.randrange(300)),
                "status": rng.choice(["FAIL", " fail", "PASS", "ERROR", None, "FAIL"]),
            }
        )
    df = spark.createDataFrame(
        rows, "row_id long, system string, chip int, port int, lane int, test_ts timestamp, status string"
    )
    got = lane_failure_streaks(df, bucket_micros=7_000_000).collect()
    got = {(r.system, r.chip, r.port, r.lane): (r.longest, r.started_at, r.ended_at) for r in got}
    assert got == _brute(rows)
