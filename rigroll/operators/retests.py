"""Few retest sessions, each one system on one firmware, that reproduce everything failing now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigroll.operators.results import LINK
from rigroll.session import stored

POSITION = ["kind", *LINK]
SESSIONS_AT_ONCE = 200


def _choose(sessions: dict[tuple[str, str], set], bound: tuple | None) -> list[tuple[str, str, int, set]]:
    """Sessions in the order chosen, for as long as none outside can be better.

    What a session adds never grows, so one outside stays behind ``bound``, the place of the
    best of them: (minus the positions it adds, system, firmware).
    """
    chosen = []
    while sessions:
        place, name = min(((-len(left), *name), name) for name, left in sessions.items())
        if place[0] == 0 or (bound is not None and place > bound):
            break
        new = sessions.pop(name)
        chosen.append((*name, len(new), new))
        for left in sessions.values():
            left -= new
    return chosen


def retest_plan(open_failures: DataFrame, at_once: int = SESSIONS_AT_ONCE) -> DataFrame:
    """Sessions chosen one by one, always the one that covers the most positions not covered yet.

    ``open_failures`` has a row per link failing now.  A position is a place on the hardware,
    so a session covers a few thousand at most.  Each round counts, over all sessions, what
    they would add; only the best ``at_once`` come to the driver, which chooses among them for
    as long as that is certain to be the choice among all.
    """
    spark = open_failures.sparkSession
    found = stored(open_failures.select("system", "firmware", F.struct(*POSITION).alias("position")), "open-failures")
    totals = found.groupBy("system", "firmware").agg(F.count(F.lit(1)).alias("open_failures"))
    left, steps = found.distinct(), []
    while True:
        ahead = left.groupBy("system", "firmware").agg(F.collect_list("position").alias("positions"))
        best = ahead.orderBy(F.desc(F.size("positions")), "system", "firmware").limit(at_once + 1).collect()
        if not best:
            break
        last = best[at_once] if len(best) > at_once else None
        bound = None if last is None else (-len(last.positions), last.system, last.firmware)
        chosen = _choose({(s.system, s.firmware): set(s.positions) for s in best[:at_once]}, bound)
        steps += [(len(steps) + i, *c[:3]) for i, c in enumerate(chosen, 1)]
        covered = [(p,) for c in chosen for p in c[3]]
        gone = spark.createDataFrame(covered, found.select("position").schema)
        left = stored(left.join(gone, "position", "left_anti"), "open-positions")
    plan = spark.createDataFrame(steps, "step int, system string, firmware string, new_positions long")
    return plan.join(totals, ["system", "firmware"]).select("step", "system", "firmware", "new_positions", "open_failures")
