"""Periods of steady failure rate in each link's history.

A link's verdicts are counted per UTC day.  Splitting the days into periods costs, for each
period, its negative log-likelihood under one failure rate, and for each period after the
first a penalty that grows with the link's number of verdicts.  The split of least cost is
found exactly, by dynamic programming over the days from the last to the first.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigroll.functions.text import utc_day
from rigroll.operators.failures import on_link, verdicts
from rigroll.operators.results import LINK

PENALTY = 3.0
# Costs this close are equal.
_SAME = 1e-9


def _cost(passed: np.ndarray, failed: np.ndarray) -> np.ndarray:
    """-p ln(p/n) - f ln(f/n) of every period, with 0 ln 0 = 0."""
    both = passed + failed
    return sum(np.where(n > 0, -n * np.log(np.maximum(n, 1) / both), 0.0) for n in (passed, failed))


def split_days(passed: np.ndarray, failed: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the periods of least cost start; every day has a verdict.

    Among equal costs fewer periods win, then the earlier start where splits first differ.
    """
    days = len(passed)
    p, f = np.concatenate([[0], np.cumsum(passed)]), np.concatenate([[0], np.cumsum(failed)])
    more = penalty * math.log(p[-1] + f[-1])
    cost, periods, after = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[days] = -more  # the last period is followed by none
    for start in range(days - 1, -1, -1):
        ends = np.arange(start + 1, days + 1)
        total = _cost(p[ends] - p[start], f[ends] - f[start]) + more + cost[ends]
        best = ends[total <= total.min() + _SAME]
        best = best[periods[best] == periods[best].min()][0]
        cost[start], periods[start], after[start] = total[best - start - 1], periods[best] + 1, best
    starts = [0]
    while after[starts[-1]] < days:
        starts.append(int(after[starts[-1]]))
    return starts


def _periods(penalty: float):
    def run(batches):
        for batch in batches:
            link, first, last, sums = [], [], [], []
            for i, days in enumerate(batch.column("days")):
                day, passed, failed = (days.values.field(c) for c in ("day", "passed", "failed"))
                p, f = passed.to_numpy(), failed.to_numpy()
                starts = split_days(p, f, penalty)
                for a, b in zip(starts, [*starts[1:], len(p)]):
                    link.append(i)
                    first.append(day[a])
                    last.append(day[b - 1])
                    sums.append((p[a:b].sum(), f[a:b].sum()))
            keys = batch.drop_columns(["days"]).take(pa.array(link, pa.int64()))
            sums = np.array(sums, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, *(pa.array([d.as_py() for d in x], pa.date32()) for x in (first, last)), *map(pa.array, sums.T)],
                [*keys.schema.names, "first_day", "last_day", "passed", "failed"],
            )

    return run


def link_change_points(labelled: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """A row per link and period: its days, verdicts, failing share and how it differs from the one before.

    Verdicts are reduced to a row per link and day before a link's history is put together.
    """
    from pyspark.sql import Window

    link = ["system", "kind", *LINK]
    daily = (
        verdicts(labelled.where(on_link("test_ts")))
        .groupBy(*link, utc_day("test_ts").alias("day"))
        .agg(F.count_if(~F.col("failed")).alias("passed"), F.count_if("failed").alias("bad"))
    )
    history = daily.groupBy(*link).agg(
        F.sort_array(F.collect_list(F.struct("day", "passed", F.col("bad").alias("failed")))).alias("days")
    )
    types = dict(history.dtypes)
    periods = history.mapInArrow(
        _periods(penalty),
        ", ".join(f"{c} {types[c]}" for c in link) + ", first_day date, last_day date, passed long, failed long",
    ).withColumn("fail_share", F.col("failed") / (F.col("passed") + F.col("failed")))
    before = F.lag("fail_share").over(Window.partitionBy(*link).orderBy("first_day"))
    change = F.when(F.col("fail_share") > before, "worse").when(F.col("fail_share") < before, "better")
    return periods.select("*", change.alias("change"))
