"""Reports on failing links, versions and measures against SQL, exact arithmetic and plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from compare import assert_same, table_root
from rigroll.operators import results as R
from rigroll.operators.regressions import fisher_tail, significant_regressions
from rigroll.operators.retests import retest_plan
from rigroll.plans import load, results, results_sql
from rigroll.plans.sketches import stored_measure_sketches
from rigroll.sources.tables import read_table

START = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_co_failing_links_match_sql(spark, scale):
    root = table_root(scale)
    assert_same(results.co_failing_links(spark, root), root, results_sql.CO_FAILING_LINKS_SQL)


def test_fisher_tail_is_exact():
    rng = random.Random(3)
    for _ in range(200):
        a, b, c, d = (rng.choice([0, 1, 3, 20, 90]) for _ in range(4))
        later, failed, everything = c + d, b + d, a + b + c + d
        exact = sum(
            Fraction(math.comb(failed, k) * math.comb(everything - failed, later - k), math.comb(everything, later))
            for k in range(d, min(failed, later) + 1)
        )
        assert fisher_tail(a, b, c, d) == pytest.approx(float(exact), rel=1e-10)


def test_regressions_are_adjusted_over_all_steps(spark):
    rng, rows = random.Random(5), []
    for system in range(30):
        for version, rate in (("v1_2_0", 0.2), ("v1_10_0", 0.7 if system < 3 else 0.2), ("erisc_v1_10_0", 0.2)):
            rows += [(f"s{system}", "PRBS", version, "fail " if rng.random() < rate else "PASS") for _ in range(60)]
    rows.append(("one version", "DATA", "v1_0_0", "FAIL"))
    table = spark.createDataFrame(rows, "system string, kind string, firmware string, status string")
    got = significant_regressions(table).collect()
    assert len(got) == 60
    ps = sorted(r.p_value for r in got)
    for r in got:
        assert r.p_value == pytest.approx(fisher_tail(r.from_passed, r.from_failed, r.to_passed, r.to_failed))
        q = min(p * 60 / (i + 1) for i, p in enumerate(ps) if p >= r.p_value)
        assert r.q_value == pytest.approx(min(1, q)) and r.significant == (r.q_value <= 0.05)
    found = {(r.system, r.from_firmware, r.to_firmware) for r in got if r.significant}
    assert {(f"s{i}", "v1_2_0", "v1_10_0") for i in range(3)} <= found and len(found) <= 5


@pytest.mark.parametrize("at_once", [1, 4, 200])
def test_plan_takes_the_best_session_each_time(spark, at_once):
    rng = random.Random(at_once)
    rows = {(f"s{rng.randint(0, 9)}", f"v{rng.randint(0, 3)}", rng.choice(["PRBS", "DATA"]), 0, rng.randint(0, 2), rng.randint(0, 7)) for _ in range(160)}
    left, totals, expected = defaultdict(set), defaultdict(int), []
    for r in rows:
        left[r[:2]].add(r[2:])
        totals[r[:2]] += 1
    while any(left.values()):
        name = min(left, key=lambda s: (-len(left[s]), s))
        new = left.pop(name)
        expected.append((len(expected) + 1, *name, len(new), totals[name]))
        for other in left.values():
            other -= new
    table = spark.createDataFrame(list(rows), "system string, firmware string, kind string, chip int, port int, lane int")
    assert sorted(map(tuple, retest_plan(table, at_once).collect())) == expected
    assert retest_plan(table.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_sketches_answer_within_a_hundredth(spark, scale):
    root = table_root(scale)
    got = {tuple(r)[:5]: r for r in stored_measure_sketches(spark, root).collect()}
    labelled = R.labelled_rows(read_table(spark, root, "result_rows")).where("test_ts is not null")
    day = F.floor(F.unix_micros("test_ts") / 86_400_000_000)
    facts = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in R.MEASURES]))
    rows = labelled.select("system", "firmware", "kind", day.alias("day"), facts.alias("f")).select("*", "f.*").drop("f").toPandas()
    last = rows["day"].max()
    rows = rows[rows["v"].notna()]
    seen = 0
    for days in (7, 30, 90):
        for key, values in rows[rows["day"] > last - days].groupby(["system", "firmware", "kind", "measure"])["v"]:
            r = got[(*key, days)]
            seen += 1
            assert r.samples == len(values)
            for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                assert (values == value).any() and (values < value).mean() <= q + 0.01 and (values <= value).mean() >= q - 0.01
    assert seen == len(got)


def test_status_is_the_one_at_the_time_of_failure(spark):
    from rigroll.plans import collect as C

    root = table_root("sf0.001")
    got = load.ticket_status_at_failure(spark, root).collect()
    owner = {r.landed_name: r.issue_key for r in C.winners_of(C.load_inputs(spark, root)).select("landed_name", "issue_key").collect()}
    versions = defaultdict(list)
    for r in read_table(spark, root, "issues").collect():
        versions[r.issue_key].append((r.updated_at, len(r.attachments or []), r.status))
    assert got and any(r.ticket_status for r in got)
    for r in got:
        assert r.issue_key == owner[r.file_name]
        earlier = [v for v in versions[r.issue_key] if r.test_ts is not None and v[0] <= r.test_ts]
        newest = [v for v in earlier if v[0] == max(earlier)[0]]
        best = min(newest, key=lambda v: (-v[1], v[2]), default=(None, 0, None))
        assert (r.version_at, r.ticket_status) == (best[0], best[2])
