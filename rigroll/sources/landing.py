"""The landing folder: one raw CSV file per landed name.

Writing goes through executors with ``mapInArrow``; every file is written
under a hidden temporary name and then renamed, so a reader never sees a
half-written file and a retried task simply writes the same bytes again.
Any filesystem that pyarrow can open by URI (local, HDFS, S3, GCS) works.

Reading uses Spark's ``binaryFile`` source, which lists the folder on the
cluster and already skips names starting with '_' or '.'.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A folder is read in up to this many tasks per core.  Left alone, Spark gives every few
# dozen small files a task of their own, and starting those takes longer than reading.
TASKS_PER_CORE = 16

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("landed_name", T.StringType()),
        T.StructField("bytes", T.LongType()),
    ]
)

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _open(folder: str):
    from pyarrow import fs

    filesystem, base = fs.FileSystem.from_uri(folder)
    return filesystem, base.rstrip("/")


def _safe_component(name: str) -> bool:
    return bool(name) and name not in (".", "..") and "/" not in name and "\\" not in name and "\x00" not in name


def write_files(files: DataFrame, folder: str, name_col: str = "landed_name", content_col: str = "content") -> DataFrame:
    """Write each row's bytes to ``folder/<name>``; returns one receipt per file.

    The caller must hand in at most one row per name.  Names that are not a
    single path component are refused (never written outside the folder); their
    receipt has no bytes.
    """

    def write(batches):
        filesystem, base = _open(folder)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            names = batch.column(name_col).to_pylist()
            contents = batch.column(content_col).to_pylist()
            out_names, out_bytes = [], []
            for name, data in zip(names, contents):
                if data is None:
                    continue
                if not _safe_component(name):
                    out_names.append(name)
                    out_bytes.append(None)
                    continue
                tmp = f"{base}/.writing-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(tmp) as stream:
                    stream.write(data)
                filesystem.move(tmp, f"{base}/{name}")
                out_names.append(name)
                out_bytes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_names, pa.string()), pa.array(out_bytes, pa.int64())],
                names=["landed_name", "bytes"],
            )

    return files.select(name_col, content_col).mapInArrow(write, RECEIPT_SCHEMA)


def scan_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Files directly in ``folder`` whose name matches ``glob`` (case-sensitive).

    Returns file_name, bytes and content; zero-byte files and names starting
    with '_' or '.' are not listed.  A missing folder gives no rows.
    """
    try:
        raw = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "false")
            .load(folder)
        )
        raw.schema  # resolves the listing now, so a missing folder fails here
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], "file_name string, bytes bigint, content binary")
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    # binaryFile reports paths as plain text, so the last component is the name.
    return raw.coalesce(tasks).where(F.col("length") > 0).select(
        F.substring_index(F.col("path"), "/", -1).alias("file_name"),
        F.col("length").alias("bytes"),
        "content",
    )
