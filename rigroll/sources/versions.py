"""Tables kept as immutable versions: ``<table>/v=<stamp>-<id>/``.

A merge job reads the newest version and writes the merged result as a new
version next to it, so a failed or re-run merge never damages the table a
reader is using, and nothing is deleted.  A version counts once Spark has marked
its write as finished.  Old versions stay until the operator prunes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


# Write option: mark a finished write with a file of that name.
_MARK = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _finished(table: str) -> Iterator[str]:
    """Paths of the finished versions, newest first."""
    from pyarrow import fs

    filesystem, base = fs.FileSystem.from_uri(table)
    infos = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    names = (i.base_name for i in infos if i.type == fs.FileType.Directory and i.base_name.startswith(_PREFIX))
    for name in sorted(names, reverse=True):
        if filesystem.get_file_info(f"{base}/{name}/_SUCCESS").type == fs.FileType.File:
            yield f"{table.rstrip('/')}/{name}"


def latest_version(table: str) -> str | None:
    return next(_finished(table), None)


def read_all(spark: SparkSession, table: str) -> DataFrame:
    """Rows of all finished versions together."""
    return spark.read.parquet(*_finished(table))


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    path = latest_version(table)
    return spark.read.parquet(path) if path else None


def write_version(df: DataFrame, table: str, *partition_cols: str) -> str:
    """Write ``df`` as the table's next version; returns the version's path."""
    stamp = f"{time.time_ns():020d}"
    path = f"{table.rstrip('/')}/{_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").options(**_MARK)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return path
