"""Measure summaries stored per day, and quantiles answered from them alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigroll.functions.text import utc_day
from rigroll.operators import results as R
from rigroll.operators import sketches as S
from rigroll.plans.consolidate import found_repeats
from rigroll.session import run_dir, stored
from rigroll.sources import versions
from rigroll.sources.tables import RESULT_ROWS, read_table

RANGES = (7, 30, 90)


def update_sketches(rows: DataFrame, out_dir: str) -> None:
    """Bring the stored summaries up to date with the landing log ``rows``.

    Only days that a newly landed file touches, now or by its earlier landing, are summarised
    again, from the files with rows on those days.  Which landings the summaries cover is kept
    beside them.
    """
    spark = rows.sparkSession
    covered = versions.read_latest(spark, f"{out_dir}/covered")
    landings = rows.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
    new = landings if covered is None else landings.join(covered, ["file_name", "landed_at", "rows"], "left_anti")
    day = utc_day("test_ts")
    touched = stored(
        rows.join(new.select("file_name").distinct(), "file_name", "left_semi").select(day.alias("day")).distinct(), "sketch-days"
    )
    files = rows.withColumn("day", day).join(touched, "day", "left_semi").select("file_name").distinct()
    mine = rows.join(files, "file_name", "left_semi")
    labelled = R.labelled_rows(mine, repeats=found_repeats(rows)).withColumn("day", day)
    fresh = S.daily_sketches(labelled.join(touched, "day", "left_semi").drop("day"))
    earlier = versions.read_latest(spark, f"{out_dir}/sketches")
    if earlier is not None:
        fresh = earlier.join(touched, "day", "left_anti").select(*fresh.columns).unionByName(fresh)
    versions.write_version(fresh, f"{out_dir}/sketches")
    versions.write_version(landings, f"{out_dir}/covered")


def stored_quantiles(spark: SparkSession, out_dir: str, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Quantiles over the last so many days, from the stored summaries only."""
    sketches = versions.read_latest(spark, f"{out_dir}/sketches")
    last = sketches.agg(F.max("day")).first()[0]
    return S.range_quantiles(sketches, ranges, F.lit(last).cast("date"))


def stored_measure_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Summarise what had landed a week before the last landing, then what came since; returns the quantiles."""
    rows, out = read_table(spark, root, RESULT_ROWS), run_dir(spark, "measure-sketches")
    last = rows.agg(F.max(F.unix_micros("landed_at"))).first()[0] or 0
    week = 7 * 86_400_000_000
    update_sketches(rows.where(F.unix_micros("landed_at") < last - week), out)
    update_sketches(rows, out)
    return stored_quantiles(spark, out)
