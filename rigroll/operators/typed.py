"""Landed CSV files as rows of one typed table, whatever headers the files have.

Every column takes the cell under its header name in each file.  Text that does not
have the column's form becomes null and is counted, never guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigroll.functions.text import na_to_null
from rigroll.operators.landed import INT_PATTERN

# Table column -> (header name, type), in table order.
COLUMNS = {
    "host": ("host", "string"),
    "test_type": ("test_type", "string"),
    "test_ts": ("timestamp", "timestamp"),
    "chip": ("chip", "int"),
    "port": ("port", "int"),
    "lane": ("lane", "int"),
    "pattern": ("pattern", "string"),
    "duration_s": ("duration_s", "double"),
    "bits_tested": ("bits_tested", "bigint"),
    "bit_errors": ("bit_errors", "bigint"),
    "ber": ("ber", "double"),
    "packets_sent": ("packets_sent", "bigint"),
    "packets_received": ("packets_received", "bigint"),
    "crc_errors": ("crc_errors", "bigint"),
    "packet_size": ("packet_size", "int"),
    "status": ("status", "string"),
    "retries": ("retries", "int"),
    "notes": ("notes", "string"),
    "fixture_rev": ("fixture_rev", "string"),
}

_FORMS = {
    "int": INT_PATTERN,
    "bigint": INT_PATTERN,
    "double": r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z",
}


def _value(text: Column, kind: str) -> Column:
    """``text`` as ``kind``, null when it does not have that form or range."""
    if kind == "string":
        return text
    utc = F.concat(text, F.lit("Z")) if kind == "timestamp" else text
    return F.when(text.rlike(_FORMS[kind]), utc.try_cast(kind))


def _texts(parsed: DataFrame) -> DataFrame:
    """(file_name, row_idx, texts): each table column's raw text per row of well-formed files.

    A header is searched once per file, not once per row.
    """
    places = F.array(*[F.array_position("header", F.lit(h)).cast("int") - 1 for h, _ in COLUMNS.values()])
    rows = parsed.where("malformed is null").select(
        "file_name", "start", places.alias("places"), F.posexplode("rows").alias("row_idx", "row")
    )
    texts = F.transform("places", lambda place: na_to_null(F.get(F.col("row"), place)))
    return rows.select("file_name", (F.col("start") + F.col("row_idx")).alias("row_idx"), texts.alias("texts"))


def typed_rows(parsed: DataFrame) -> DataFrame:
    """One row per data row; ``bad_cells`` counts texts that have no value of the column's type."""
    values = [(F.col("texts")[i], kind, name) for i, (name, (_, kind)) in enumerate(COLUMNS.items())]
    typed = _texts(parsed).select("*", *[_value(text, kind).alias(name) for text, kind, name in values])
    bad = sum((text.isNotNull() & F.col(name).isNull()).cast("int") for text, _, name in values)
    return typed.select("file_name", "row_idx", *COLUMNS, bad.alias("bad_cells"))


def bad_cells(parsed: DataFrame) -> DataFrame:
    """(file_name, row_idx, column_name, text) of every cell that ``typed_rows`` cannot convert."""
    cells = [
        F.when(F.col("texts")[i].isNotNull() & _value(F.col("texts")[i], kind).isNull(),
               F.struct(F.lit(name).alias("column_name"), F.col("texts")[i].alias("text")))
        for i, (name, (_, kind)) in enumerate(COLUMNS.items()) if kind != "string"
    ]
    return _texts(parsed).select("file_name", "row_idx", F.inline(F.array_compact(F.array(*cells))))


def unknown_headers(parsed: DataFrame) -> DataFrame:
    """(file_name, header_name) of headers in well-formed files that the table has no column for."""
    known = [h for h, _ in COLUMNS.values()]
    names = parsed.where("malformed is null").select("file_name", F.explode("header").alias("header_name"))
    return names.where(~F.col("header_name").isin(known)).distinct()
