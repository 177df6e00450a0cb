"""As-of joins against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

from rigroll.operators.asof import latest_version

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_rows_get_the_version_of_their_time(spark):
    rng = random.Random(6)
    versions = {(rng.choice("abc"), DAY + dt.timedelta(hours=rng.randint(0, 900))): i for i in range(60)}
    rows = [(i, rng.choice(["a", "b", "c", "none", None]), DAY + dt.timedelta(hours=rng.randint(-50, 1200))) for i in range(400)]
    rows += [(1000 + i, k, t) for i, (k, t) in enumerate(versions)] + [(2000, "a", None)]
    known = spark.createDataFrame([(k, t, n) for (k, t), n in versions.items()], "name string, since timestamp, n int")
    table = spark.createDataFrame(rows, "id int, name string, seen timestamp")

    def plain(name, seen):
        earlier = [(t, n) for (k, t), n in versions.items() if seen is not None and k == name and t <= seen]
        return max(earlier)[1] if earlier else None

    expected = {i: plain(name, seen) for i, name, seen in rows}
    for hours in (5, 24 * 7, 24 * 365):
        got = latest_version(table, known, "name", "seen", "since", hours * 3_600_000_000).collect()
        assert len(got) == len(rows)
        assert {r.id: r.version and r.version.n for r in got} == expected
