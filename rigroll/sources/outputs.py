"""Per-group output datasets that are replaced group by group, never deleted.

Layout under an output folder::

    raw/kind=<k>/run=<id>/system=<s>/part-*   compiled rows, sorted by firmware
    summary/kind=<k>/run=<id>/part-*          pivot summaries
    manifest/                                             (run, system, firmware, kind, rows, ...)

Every run appends its groups' data under its own ``run`` partition and
only then appends one manifest row per (group, kind) it wrote -- with
``rows = 0`` for a kind the group no longer has.  The current output of a
group and kind is the manifest's latest run for it; readers semi-join the
data with that, which prunes to the right partitions.  A run that fails
before its manifest rows land is simply invisible, and rewriting some
groups leaves every other group's current output untouched.

Partition values are escaped by Spark, so host text never chooses a path
outside the folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GROUP = ["system", "firmware"]


def new_run_id() -> str:
    """Sortable id: later runs compare greater."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


# Write option: commit task output in place instead of renaming it twice.
_COMMITTER = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


# Target rows per raw output file; a system gets one file per this many rows.
ROWS_PER_FILE = 1_000_000
# Writers per kind of a dataset that is not kept in folders per system.
SUMMARY_FILES = 16

# Cells come back exactly as written: padding, quotes, line breaks, empty text and null.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def append_group_data(
    df: DataFrame,
    root: str,
    run_id: str,
    fmt: str = "parquet",
    by_group: bool = True,
    sizes: DataFrame | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Append ``df`` (with kind, system, firmware columns) as this run's data.

    All kinds are written in one pass, one folder per kind.  With
    ``by_group`` each system also gets its own folder (firmware is a sorted
    column inside it, so row-group statistics skip other versions).

    ``sizes`` (kind, system, firmware, rows) splits each (kind, system) into
    ceil(rows / rows_per_file) buckets: a small system is written by one
    task as one file, and a system holding a large share of all rows is
    spread over many tasks instead of one.  Small tables (summaries) stay in
    a few files per kind.
    """
    out = df.withColumn("run", F.lit(run_id))
    if not by_group:
        part = F.pmod(F.xxhash64("system"), F.lit(SUMMARY_FILES))
        writer = out.repartition("kind", part).write.mode("append").options(**_COMMITTER).partitionBy("kind", "run")
    else:
        if sizes is not None:
            per_system = sizes.groupBy("kind", "system").agg(
                F.ceil(F.sum("rows") / F.lit(rows_per_file)).cast("int").alias("_buckets")
            )
            out = out.join(per_system, ["kind", "system"], "left")
            bucket = F.pmod(F.xxhash64("file_name", "row_idx"), F.greatest(F.col("_buckets"), F.lit(1)))
            out = out.withColumn("_bucket", bucket).drop("_buckets")
        else:
            out = out.withColumn("_bucket", F.lit(0))
        writer = (
            out.repartition("kind", "system", "_bucket")
            .drop("_bucket")
            .sortWithinPartitions("kind", *GROUP, *[c for c in ("file_name", "row_idx") if c in df.columns])
            .write.mode("append")
            .options(**_COMMITTER)
            .partitionBy("kind", "run", "system")
        )
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(root)
    else:
        writer.parquet(root)


def append_manifest(spark: SparkSession, out_dir: str, entries: DataFrame, run_id: str) -> None:
    """Record (system, firmware, kind, rows, columns) written by ``run_id``.

    ``columns`` lists the payload columns the group's rows of that kind fill.
    """
    entries.select(
        F.lit(run_id).alias("run"),
        "system",
        "firmware",
        "kind",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("columns").cast("array<string>").alias("columns"),
        F.current_timestamp().alias("written_at"),
    ).write.mode("append").parquet(f"{out_dir}/manifest")


def current_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest manifest entry per (system, firmware, kind), written kinds only."""
    manifest = spark.read.parquet(f"{out_dir}/manifest")
    latest = Window.partitionBy("system", "firmware", "kind").orderBy(F.desc("run"))
    return (
        manifest.withColumn("_pick", F.row_number().over(latest))
        .where((F.col("_pick") == 1) & (F.col("rows") > 0))
        .drop("_pick")
    )


def read_current(
    spark: SparkSession, out_dir: str, dataset: str, kind: str, fmt: str = "parquet", payload=None
) -> DataFrame:
    """The current rows of one output dataset (``raw`` or ``summary``) and kind.

    Partition columns are read as text (a host '007' stays '007').  With
    ``payload`` (the payload column names), only the payload columns that
    the current groups of this kind fill are returned.
    """
    from pyspark.sql import types as T

    root = f"{out_dir}/{dataset}"
    reader = spark.read.option("basePath", root)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS | {"emptyValue": "", "multiLine": "true"})
    inferred = (reader.csv(root) if fmt == "csv" else reader.parquet(root)).schema
    text = {"kind", "run", *GROUP}
    # Partition values are parsed from folder names; with this schema they stay text.
    schema = T.StructType(
        [T.StructField(f.name, T.StringType()) if f.name in text else f for f in inferred.fields]
    )
    reader = reader.schema(schema)
    data = (reader.csv(root) if fmt == "csv" else reader.parquet(root)).where(F.col("kind") == kind)
    data = data.drop("kind")
    manifest = current_manifest(spark, out_dir).where(F.col("kind") == kind)
    current = data.join(manifest.select("run", *GROUP), ["run", *GROUP], "left_semi").drop("run")
    if payload is None:
        return current
    # At most one row per payload column name.
    filled = {r[0] for r in manifest.select(F.explode("columns")).distinct().collect()}
    return current.select(*[c for c in current.columns if c not in payload or c in filled])


def written_groups(spark: SparkSession, out_dir: str) -> DataFrame:
    """Groups that have current output; none before the first run."""
    try:
        return current_manifest(spark, out_dir).select(*GROUP).distinct()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "system string, firmware string")


def tombstones(rewritten_groups: DataFrame, written: DataFrame, kinds) -> DataFrame:
    """Manifest rows with rows = 0 for kinds a rewritten group no longer has."""
    every_kind = rewritten_groups.select(*GROUP).distinct().withColumn(
        "kind", F.explode(F.array(*[F.lit(k) for k in kinds]))
    )
    return (
        every_kind.join(written.select(*GROUP, "kind"), [*GROUP, "kind"], "left_anti")
        .withColumn("rows", F.lit(0).cast("bigint"))
        .withColumn("columns", F.array().cast("array<string>"))
    )
