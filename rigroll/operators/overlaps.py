"""Landed files that hold mostly the same rows, whatever their names and column orders.

Two rows are equal when they hold the same values under the same column names; a file is
the multiset of its rows.  Files that are equal as a whole are one class, and only classes
are compared.

Two files that share more than half of the smaller one's rows share at least one of the
smaller one's rarest rows, more precisely of any half of them.  So each file is looked up in
the index of all rows by its rarer half only: rows that very many files hold, such as a
self-test that every run repeats, hardly ever bring files together.  The candidates' shared
rows are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigroll.functions.text import na_to_null
from rigroll.session import stored

_ROW = ["h1", "h2"]


def file_rows(parsed: DataFrame) -> DataFrame:
    """(file_name, h1, h2, n): each distinct row of well-formed files, named by two hashes, and how often it occurs.

    Rows without any value are left out.
    """
    rows = parsed.where("malformed is null").select("file_name", "header", F.explode("rows").alias("row"))
    cells = F.zip_with("header", "row", lambda name, text: F.struct(name.alias("name"), na_to_null(text).alias("text")))
    filled = rows.select("file_name", F.array_sort(F.filter(cells, lambda c: c["text"].isNotNull())).alias("cells"))
    hashed = filled.where(F.size("cells") > 0).select(
        "file_name", F.xxhash64("cells").alias("h1"), F.xxhash64(F.lit(1), "cells").alias("h2")
    )
    return hashed.groupBy("file_name", *_ROW).agg(F.count(F.lit(1)).alias("n"))


def _classes(rows: DataFrame) -> DataFrame:
    """(file_name, total, twin): each file's number of rows and the first file with equal rows."""
    same = ["total", "added", "mixed"]
    files = rows.groupBy("file_name").agg(
        F.sum("n").alias("total"),
        F.sum(F.xxhash64(*_ROW, "n").cast("decimal(38,0)")).alias("added"),
        F.bit_xor(F.xxhash64("n", *_ROW)).alias("mixed"),
    )
    return files.join(files.groupBy(*same).agg(F.min("file_name").alias("twin")), same).select("file_name", "total", "twin")


def overlapping_files(parsed: DataFrame) -> DataFrame:
    """A row per two files that share more than half of the smaller one's rows."""
    rows = stored(file_rows(parsed), "overlap-rows")
    files = stored(_classes(rows), "overlap-files")
    own = stored(
        rows.join(files.where("file_name = twin").select("file_name", "total"), "file_name"), "overlap-classes"
    )
    spread = own.groupBy(*_ROW).agg(F.count(F.lit(1)).alias("holders"))
    rarest_first = Window.partitionBy("file_name").orderBy("holders", *_ROW).rowsBetween(Window.unboundedPreceding, -1)
    probes = (
        own.join(spread, _ROW)
        .withColumn("before", F.coalesce(F.sum("n").over(rarest_first), F.lit(0)))
        .where("2 * before < total and holders > 1")
        .select(*_ROW, F.col("file_name").alias("small"), F.col("total").alias("small_total"))
    )
    index = own.select(*_ROW, F.col("file_name").alias("large"), F.col("total").alias("large_total"))
    larger = F.struct("large_total", "large") > F.struct(F.col("small_total").alias("large_total"), F.col("small").alias("large"))
    pairs = stored(probes.join(index, _ROW).where(larger).select("small", "large").distinct(), "overlap-pairs")
    small = own.select(*_ROW, F.col("file_name").alias("small"), F.col("n").alias("small_n"), F.col("total").alias("small_total"))
    large = own.select(*_ROW, F.col("file_name").alias("large"), F.col("n").alias("large_n"))
    shared = (
        pairs.join(small, "small").join(large, ["large", *_ROW])
        .groupBy("small", "large", "small_total").agg(F.sum(F.least("small_n", "large_n")).alias("shared_rows"))
        .where("2 * shared_rows > small_total")
    )
    a = files.select(F.col("file_name").alias("a"), F.col("total").alias("a_total"), F.col("twin").alias("small"))
    b = files.select(F.col("file_name").alias("b"), F.col("total").alias("b_total"), F.col("twin").alias("large"))
    columns = ["a", "a_total", "b", "b_total", "shared_rows"]
    unlike = shared.join(a, "small").join(b, "large").select(*columns)
    equal = a.join(b, (F.col("small") == F.col("large")) & (F.col("a") < F.col("b"))).withColumn("shared_rows", F.col("a_total"))
    first, ordered = F.col("a") < F.col("b"), unlike.union(equal.select(*columns))
    return ordered.select(
        F.least("a", "b").alias("file_a"),
        F.greatest("a", "b").alias("file_b"),
        F.when(first, F.col("a_total")).otherwise(F.col("b_total")).alias("rows_a"),
        F.when(first, F.col("b_total")).otherwise(F.col("a_total")).alias("rows_b"),
        "shared_rows",
        (F.col("shared_rows") / F.least("a_total", "b_total")).alias("share"),
    )
