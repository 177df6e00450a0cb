"""Which unknown header names in landed files are renamed columns of the results table.

An unknown name is compared with every table column that its files lack, by its letters and
by its values.  Values count by kind: short numbers and words as they are, longer numbers by
their magnitude, other text by its shape.  A name and a column are proposed for each other
only if each is the other's best match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigroll.functions.text import na_to_null
from rigroll.operators.landed import FLOAT_PATTERN, raw_cells
from rigroll.operators.typed import COLUMNS
from rigroll.session import stored

LEAST_SCORE = 0.6
LEAST_ALIKE = 0.3


def _sort_of_value(text: Column) -> Column:
    """What a value is like, so that columns of the same meaning share it."""
    number = F.abs(text.try_cast("double"))
    shape = F.regexp_replace(F.regexp_replace(text, "[0-9]+", "9"), r"\p{L}+", "a")
    return (
        F.when(text.rlike(r"^([0-9]{1,2}|\P{N}{1,24})\z"), F.lower(text))
        .when(text.rlike(FLOAT_PATTERN) & (number > 0), F.concat(F.lit("10^"), F.floor(F.log10(number)).cast("string")))
        .otherwise(F.substring(shape, 1, 24))
    )


def _letters(name: str) -> Column:
    return F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))


def header_renames(parsed: DataFrame, least_score: float = LEAST_SCORE, least_alike: float = LEAST_ALIKE) -> DataFrame:
    """(header_name, column_header, files, name_score, value_score, score) of likely renames.

    Cells are first counted per header name and sort of value; the comparison then works on a
    row per unknown name and table column.  Both scores must reach ``least_alike`` and their
    mean ``least_score``.
    """
    known = [header for header, _ in COLUMNS.values()]
    good = parsed.where("malformed is null")
    sorts = (
        raw_cells(good).select(F.col("column_name").alias("name"), _sort_of_value(na_to_null("raw")).alias("sort"))
        .where("sort is not null").groupBy("name", "sort").agg(F.count(F.lit(1)).alias("n"))
    )
    shares = stored(
        sorts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("name"))).select("name", "sort", "share"), "header-values"
    )
    is_known = F.col("name").isin(known)
    theirs = shares.where(is_known).select(F.col("name").alias("column"), "sort", F.col("share").alias("usual"))
    alike = shares.where(~is_known).join(theirs, "sort").groupBy("name", "column").agg(
        F.sum(F.least("share", "usual")).alias("value_score")
    )
    # A column that stands beside the unknown name in a file cannot be what it was renamed from.
    headers = good.where("start = 0").select("header", F.explode(F.array_distinct("header")).alias("name")).where(~is_known)
    files = headers.groupBy("name").agg(
        F.count(F.lit(1)).alias("files"),
        F.array_distinct(F.flatten(F.collect_set(F.array_intersect("header", F.lit(known))))).alias("beside"),
    )
    a, b = _letters("name"), _letters("column")
    name_score = 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))
    scored = (
        alike.join(files, "name").where(~F.array_contains("beside", F.col("column")))
        .withColumn("name_score", name_score)
        .withColumn("score", (F.col("name_score") + F.col("value_score")) / 2)
        .where((F.least("name_score", "value_score") >= least_alike) & (F.col("score") >= least_score))
    )
    best = [
        F.row_number().over(Window.partitionBy(own).orderBy(F.desc("score"), other)) for own, other in (("name", "column"), ("column", "name"))
    ]
    return scored.select("*", best[0].alias("for_name"), best[1].alias("for_column")).where("for_name = 1 and for_column = 1").select(
        F.col("name").alias("header_name"), F.col("column").alias("column_header"), "files", "name_score", "value_score", "score"
    )
