"""Which firmware versions fail more often than the one before by more than chance explains."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rigroll.functions.labels import firmware_sort_key
from rigroll.operators.failures import verdicts

FALSE_RATE = 0.05


def fisher_tail(from_passed: int, from_failed: int, to_passed: int, to_failed: int) -> float:
    """The chance of at least ``to_failed`` failures in the later group, were all failures dealt at random.

    Every possible number of failures gets a weight by its ratio to the one before, so
    nothing is lost to large factorials.
    """
    later, failed, passed = to_passed + to_failed, from_failed + to_failed, from_passed + to_passed
    least, most = max(0, later - passed), min(failed, later)
    k = np.arange(least, most, dtype=np.float64)
    steps = np.log(failed - k) + np.log(later - k) - np.log(k + 1) - np.log(passed - later + k + 1)
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    tail = weights[to_failed - least :]
    top, tail_top = weights.max(), tail.max()
    return float(min(1.0, np.exp(tail_top - top) * np.exp(tail - tail_top).sum() / np.exp(weights - top).sum()))


@F.pandas_udf(DoubleType())
def _p_value(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
    return pd.Series([fisher_tail(*map(int, row)) for row in zip(a, b, c, d)], dtype="float64")


def significant_regressions(labelled: DataFrame, false_rate: float = FALSE_RATE) -> DataFrame:
    """A row per system, kind and step from one version to the next, with its p-value and q-value.

    q-values are p-values adjusted by Benjamini and Hochberg's method over all steps.  The rows
    are counted per version first, so the order over all steps sorts a row per step only.
    """
    counts = verdicts(labelled).groupBy("system", "kind", "firmware").agg(
        F.count_if(~F.col("failed")).alias("passed"), F.count_if("failed").alias("bad")
    )
    order = Window.partitionBy("system", "kind").orderBy(firmware_sort_key("firmware"), "firmware")
    steps = counts.select(
        "system", "kind",
        F.lag("firmware").over(order).alias("from_firmware"), F.col("firmware").alias("to_firmware"),
        F.lag("passed").over(order).alias("from_passed"), F.lag("bad").over(order).alias("from_failed"),
        F.col("passed").alias("to_passed"), F.col("bad").alias("to_failed"),
    ).where("from_firmware is not null")
    tested = steps.withColumn("p_value", _p_value("from_passed", "from_failed", "to_passed", "to_failed"))
    by_p = Window.orderBy("p_value")
    rank = F.count(F.lit(1)).over(by_p.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = tested.withColumn("share", F.col("p_value") * F.count(F.lit(1)).over(Window.partitionBy()) / rank)
    q = F.least(F.lit(1.0), F.min("share").over(by_p.rangeBetween(Window.currentRow, Window.unboundedFollowing)))
    return ranked.withColumn("q_value", q).drop("share").withColumn("significant", F.col("q_value") <= false_rate)
