"""As-of join: give every row the version of something that held at the row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_MICROS = 7 * 86_400_000_000


def latest_version(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, span_micros: int = SPAN_MICROS
) -> DataFrame:
    """``rows`` with ``version``: the one of ``versions`` with the same key and the greatest ``since`` up to ``at``.

    ``version`` is a struct of the columns of ``versions`` without the key; it is null for
    rows without a time and where every version is later.  ``versions`` has one row per key
    and time.

    Time is cut into spans.  A row first looks for a version in its own span, else it takes
    the last one of the key's earlier spans, which are carried forward in a table with a row
    per key and span.  So a key with very many rows or versions is spread over its spans and
    rows are never paired with versions.
    """
    columns = [c for c in versions.columns if c != key]
    span = F.floor(F.unix_micros("_at") / F.lit(span_micros))
    version = F.struct(*columns)
    timed = rows.where(F.col(at).isNotNull() & F.col(key).isNotNull())
    untimed = rows.where(F.col(at).isNull() | F.col(key).isNull())
    row = F.struct(*rows.columns)
    both = (
        versions.where(F.col(since).isNotNull())
        .select(F.col(key).alias("_key"), F.col(since).alias("_at"), version.alias("version"))
        .unionByName(timed.select(F.col(key).alias("_key"), F.col(at).alias("_at"), row.alias("_row")), allowMissingColumns=True)
        .withColumn("_span", span)
    )
    per_span = both.groupBy("_key", "_span").agg(
        F.max_by("version", F.when(F.col("version").isNotNull(), F.col("_at"))).alias("_last")
    )
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_span.select("_key", "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    # Up to the row's own time, versions of the same moment included.
    so_far = Window.partitionBy("_key", "_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("_row is not null")
    joined = found.join(carried, ["_key", "_span"]).select(
        *[F.col("_row")[c].alias(c) for c in rows.columns], F.coalesce("version", "_carried").alias("version")
    )
    return joined.unionByName(untimed, allowMissingColumns=True)
