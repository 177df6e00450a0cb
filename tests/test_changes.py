"""Change points against trying every split, and on planted shifts."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np

from rigroll.operators.changes import link_change_points, split_days


def _every_split(passed, failed):
    days, verdicts = len(passed), sum(passed) + sum(failed)

    def part(n, both):
        return -n * math.log(n / both) if n else 0.0

    found = []
    for k in range(days):
        for cuts in combinations(range(1, days), k):
            starts = [0, *cuts]
            cost = 3 * math.log(verdicts) * k
            for a, b in zip(starts, [*cuts, days]):
                p, f = sum(passed[a:b]), sum(failed[a:b])
                cost += part(p, p + f) + part(f, p + f)
            found.append((cost, len(starts), starts))
    least = min(found)[0]
    return min(f[1:] for f in found if f[0] <= least + 1e-9)[1]


def test_split_is_the_best_of_all():
    rng = random.Random(9)
    for _ in range(150):
        days = rng.randint(1, 9)
        rates = [rng.choice([0, 0.05, 0.5, 1]) for _ in range(3)]
        counts = [(rng.randint(1, 40), rates[3 * d // days]) for d in range(days)]
        failed = [sum(rng.random() < rate for _ in range(n)) for n, rate in counts]
        passed = [n - f for (n, _), f in zip(counts, failed)]
        assert split_days(np.array(passed), np.array(failed)) == _every_split(passed, failed)


def test_planted_shifts_are_found_and_steady_links_have_one_period(spark):
    start = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
    rng, rows = random.Random(2), []
    for lane, rate in {0: lambda d: 0.1, 1: lambda d: 0.05 if d < 20 else 0.6, 2: lambda d: 0.7 if d < 10 else 0.0}.items():
        rows += [
            ("sys", "PRBS", 0, 1, lane, start + dt.timedelta(days=d, minutes=i), len(rows) + i, "fail" if rng.random() < rate(d) else " PASS ")
            for d in range(40) for i in range(12)
        ]
    rows += [("sys", "PRBS", 0, None, 0, start, 9000, "FAIL"), ("sys", "PRBS", 0, 1, 0, None, 9001, "FAIL"), ("sys", "PRBS", 0, 1, 9, start, 9002, "ERROR")]
    table = spark.createDataFrame(rows, "system string, kind string, chip int, port int, lane int, test_ts timestamp, row_id long, status string")
    got = {}
    for r in sorted(link_change_points(table).collect()):
        got.setdefault(r.lane, []).append(r)
    assert set(got) == {0, 1, 2}
    assert [(r.change, r.passed + r.failed) for r in got[0]] == [(None, 480)]
    for lane, day, change in ((1, 20, "worse"), (2, 10, "better")):
        first, second = got[lane]
        assert (first.change, second.change) == (None, change)
        assert abs((second.first_day - start.date()).days - day) <= 1
        assert first.first_day == start.date() and second.last_day == start.date() + dt.timedelta(days=39)
        assert second.fail_share == second.failed / (second.passed + second.failed)
