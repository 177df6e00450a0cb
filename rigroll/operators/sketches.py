"""Daily summaries of every measure that answer quantiles for any range of days.

A summary is a KLL sketch: a sample of bounded size that keeps ranks within a stated error,
and that merges with others without losing it.  One is kept per group, kind, measure and UTC
day.  ``SIZE`` keeps ranks well within a hundredth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigroll.functions.text import utc_day
from rigroll.operators.results import MEASURES

SIZE = 1000
KEYS = ["system", "firmware", "kind", "measure"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_sketches(labelled: DataFrame, measures=MEASURES, size: int = SIZE) -> DataFrame:
    """(system, firmware, kind, measure, day, samples, sketch); days without values have no sketch.

    One pass over the rows makes the sketches of all measures.  NaN counts as missing.
    """

    def fact(measure: str) -> F.Column:
        value = F.col(measure).cast("double")
        value = F.when(~F.isnan(value), value)
        return F.struct(
            F.lit(measure).alias("measure"), F.count(value).alias("samples"), F.kll_sketch_agg_double(value, F.lit(size)).alias("sketch")
        )

    days = labelled.where("test_ts is not null").groupBy("system", "firmware", "kind", utc_day("test_ts").alias("day"))
    facts = days.agg(F.array(*map(fact, measures)).alias("facts")).select("system", "firmware", "kind", "day", F.inline("facts"))
    return facts.select(*KEYS, "day", "samples", F.when(F.col("samples") > 0, F.col("sketch")).alias("sketch"))


def range_quantiles(sketches: DataFrame, ranges: tuple[int, ...], last_day: F.Column) -> DataFrame:
    """Quantiles of every measure over the last so many days up to ``last_day``, for each of ``ranges``."""
    inside = F.filter(F.lit(list(ranges)), lambda n: F.datediff(last_day, F.col("day")) < n)
    merged = (
        sketches.where((F.col("samples") > 0) & (F.col("day") <= last_day))
        .select(*KEYS, F.explode(inside.cast("array<int>")).alias("days"), "samples", "sketch")
        .groupBy(*KEYS, "days")
        .agg(F.sum("samples").alias("samples"), F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    return merged.select(
        *KEYS, "days", "samples", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(p) for p, q in QUANTILES.items()]
    )
