"""Read the project's input tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` under a root
folder.  Reads are lazy, so column pruning and filter pushdown reach the
scan from whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RESULT_ROWS = "result_rows"
ISSUES = "issues"
ATTACHMENT_BODIES = "attachment_bodies"
TICKET_REQUESTS = "ticket_requests"
WANTED_SYSTEMS = "wanted_systems"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
