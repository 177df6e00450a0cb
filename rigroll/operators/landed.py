"""Operators over raw landed CSV files: probe, label, quarantine, read, compile.

Input is a DataFrame of (file_name, bytes, content), either listed from a
landing folder or derived from the fetched attachment bodies.  Each file is
parsed on an executor into pieces of bounded size (header, first data row,
rows of raw cells, how many they are and the number of the first of them), or only up to its first
row where labels or headers are all that is asked.  The piece with ``start`` 0
stands for the file; a malformed file has no other, and no rows.  Every later step
is a built-in DataFrame expression over those arrays: labels come from the first
row, cells are exploded by position, columns are aligned by name, and types are
decided from one summary per piece and column.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigroll.functions.csvtext import malformed_reason, parse_csv_body, parse_csv_head, row_pieces
from rigroll.functions.labels import firmware_from_name, kind_of, reject_reason, report_name, system_from_host
from rigroll.functions.text import NA_TOKENS, na_to_null

# A piece's rows hold about this many characters, and output batches about as many,
# which bounds a worker's memory whatever a file's number of rows.  A short cell takes
# more than ten times its characters as an object.
PIECE_CHARS = 1024 * 1024

_CELLS = pa.list_(pa.string())
_PIECES = pa.schema(
    [
        ("file_name", pa.string()),
        ("bytes", pa.int64()),
        ("header", _CELLS),
        ("first", _CELLS),
        ("start", pa.int64()),
        ("n_rows", pa.int64()),
        ("rows", pa.list_(_CELLS)),
        ("malformed", pa.string()),
    ]
)
_PIECES_DDL = (
    "file_name string, bytes bigint, header array<string>, first array<string>, start bigint, "
    "n_rows bigint, rows array<array<string>>, malformed string"
)


def _parse_batches(piece_chars: int):
    def pieces(batch):
        for name, content in zip(batch.column("file_name"), batch.column("content")):
            data = content.as_buffer() if content.is_valid else b""
            if len(data) <= piece_chars:  # one piece, so one pass
                header, rows, reason = parse_csv_body(data)
                first, parts = rows[:1], [(0, rows)]
            else:
                (header, first), reason = parse_csv_head(data), malformed_reason(data)
                parts = row_pieces(data, piece_chars)
            for start, rows in parts if reason is None else [(0, [])]:
                yield name.as_py(), len(data), header, first[0] if first else None, start, len(rows), rows, reason

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for piece in pieces(batch):
                held.append(piece)
                size += min(piece[1], piece_chars)
                if size >= piece_chars:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _PIECES)], schema=_PIECES)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _PIECES)], schema=_PIECES)

    return run


def parse_files(files: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Pieces of every file: header, first data row, raw data rows from number ``start`` on, malformed reason."""
    return files.select("file_name", "content").mapInArrow(_parse_batches(piece_chars), _PIECES_DDL)


def parse_heads(files: DataFrame, *keep: str) -> DataFrame:
    """One row per file: the text columns ``keep``, its header and its first data row."""
    kept = ["file_name", *keep]
    cells = T.ArrayType(T.StringType())
    schema = T.StructType([T.StructField(name, T.StringType()) for name in kept])
    schema = schema.add("header", cells).add("first", cells)

    def parse(batches):
        for batch in batches:
            heads = [parse_csv_head(data.as_buffer() if data.is_valid else b"") for data in batch.column("content")]
            columns = [
                *[batch.column(name).cast(pa.string()) for name in kept],
                pa.array([header for header, _ in heads], _CELLS),
                pa.array([rows[0] if rows else None for _, rows in heads], _CELLS),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return files.select(*kept, "content").mapInArrow(parse, schema).withColumn("start", F.lit(0))


def scan_rule(name="file_name", size="bytes") -> F.Column:
    """Files the consolidator picks up: '.csv' exactly, not hidden, not empty."""
    n = F.col(name)
    return n.endswith(".csv") & ~n.startswith("_") & ~n.startswith(".") & (F.col(size) > 0)


def skipped_reason(name="landed_name", size="bytes") -> F.Column:
    """Why a landed file is not scanned, or null when it is."""
    n = F.col(name)
    return (
        F.when(~n.endswith(".csv"), F.lit("extension_case"))
        .when(n.startswith("_") | n.startswith("."), F.lit("hidden_name"))
        .when(F.col(size) <= 0, F.lit("zero_bytes"))
    )


def _cell(row: F.Column, header: F.Column, name: str) -> F.Column:
    """The row's cell under the header column named exactly ``name``, or null."""
    return F.get(row, F.array_position(header, F.lit(name)).cast("int") - 1)


def probe_first_row(parsed: DataFrame) -> DataFrame:
    """Header, whether a data row exists, and the first row's host and test_type."""
    first = F.col("first")
    return parsed.where("start = 0").select(
        "file_name",
        "header",
        first.isNotNull().alias("has_data"),
        _cell(first, F.col("header"), "host").alias("first_host"),
        _cell(first, F.col("header"), "test_type").alias("first_test_type"),
    )


def labelled(parsed: DataFrame) -> DataFrame:
    """Parsed files or heads with system, firmware, kind and the first reason they cannot be grouped."""
    first, header = F.col("first"), F.col("header")
    return parsed.withColumns(
        {
            "system": system_from_host(_cell(first, header, "host")),
            "firmware": firmware_from_name("file_name"),
            "kind": kind_of(_cell(first, header, "test_type"), "file_name"),
        }
    ).withColumn("reject_reason", reject_reason("system", "firmware", "kind"))


def file_catalog(parsed: DataFrame) -> DataFrame:
    """Labels of every scanned file plus the first reason it cannot be grouped."""
    return labelled(parsed.where("start = 0")).select("file_name", "system", "firmware", "kind", "reject_reason")


def admitted_files(parsed: DataFrame) -> DataFrame:
    """Parsed files that can be grouped, with their labels."""
    return labelled(parsed).where(F.col("reject_reason").isNull()).drop("reject_reason")


def skip_bad_files(labelled_files: DataFrame) -> DataFrame:
    """Admitted files that cannot be parsed, with the first reason."""
    return labelled_files.where(F.col("malformed").isNotNull()).select(
        "file_name", F.col("malformed").alias("reason")
    )


def reject_reason_summary(files: DataFrame) -> DataFrame:
    """Files counted by reason, by reason and ticket, and by reason and firmware.

    ``files`` has (file_name, reason, issue_key, firmware).  ``breakdown`` tells a null
    firmware apart from a breakdown without firmware.
    """
    breakdown = (
        F.when(F.grouping("issue_key") == 0, "ticket").when(F.grouping("firmware") == 0, "firmware").otherwise("reason")
    )
    counted = files.groupingSets(
        [["reason"], ["reason", "issue_key"], ["reason", "firmware"]], "reason", "issue_key", "firmware"
    ).agg(F.count(F.lit(1)).alias("files"), breakdown.alias("breakdown"))
    return counted.select("breakdown", "reason", "issue_key", "firmware", "files")


def raw_cells(parsed: DataFrame, keep=()) -> DataFrame:
    """One row per data row and header column of well-formed files, raw text.

    A short row gives null for its missing cells.
    """
    rows = parsed.where(F.col("malformed").isNull()).select(
        "file_name", *keep, "header", "start", F.posexplode("rows").alias("row_idx", "_row")
    )
    return rows.select(
        "file_name",
        *keep,
        (F.col("start") + F.col("row_idx")).alias("row_idx"),
        F.posexplode("header").alias("column_pos", "column_name"),
        "_row",
    ).select(
        "file_name",
        *keep,
        "row_idx",
        F.col("column_pos").cast("int").alias("column_pos"),
        "column_name",
        F.get(F.col("_row"), F.col("column_pos")).alias("raw"),
    )


def read_results(parsed: DataFrame) -> DataFrame:
    """Cells of well-formed files; missing-value tokens become null."""
    return raw_cells(parsed).select(
        "file_name", "row_idx", "column_pos", "column_name", na_to_null("raw").alias("value")
    )


def _row_offsets(good: DataFrame) -> DataFrame:
    """Per piece of a file, the number of rows before it in its (system, firmware, kind).

    A distributed running total over a table of one row per piece: the table
    is range-partitioned by (group, file_name, start), each range is summed up
    within itself, and each range is offset by the totals of the group's
    earlier ranges (a table of one row per range).  A group with very many
    files is thus split over many tasks.
    """
    group = ["system", "firmware", "kind"]
    # Stored counts spare reading the rows; tables of pieces without them are counted here.
    counts = F.col("n_rows") if "n_rows" in good.columns else F.size("rows")
    sizes = good.select(*group, "file_name", "start", counts.alias("_n"))
    ranges = good.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = sizes.repartitionByRange(int(ranges), *group, "file_name", "start").withColumn(
        "_range", F.spark_partition_id()
    )
    earlier = Window.unboundedPreceding
    range_totals = ranged.groupBy(*group, "_range").agg(F.sum("_n").alias("_t"))
    range_offsets = range_totals.select(
        *group,
        "_range",
        F.coalesce(
            F.sum("_t").over(Window.partitionBy(*group).orderBy("_range").rowsBetween(earlier, -1)),
            F.lit(0),
        ).alias("_base"),
    )
    local = ranged.select(
        *group,
        "_range",
        "file_name",
        "start",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*group, "_range").orderBy("file_name", "start").rowsBetween(earlier, -1)
            ),
            F.lit(0),
        ).alias("_local"),
    )
    return local.join(range_offsets, [*group, "_range"]).select(
        "file_name", "start", (F.col("_base") + F.col("_local")).alias("_offset")
    )


def _numbered_rows(labelled_files: DataFrame, names: F.Column) -> DataFrame:
    """Data rows of well-formed admitted files with their row_no and the places of ``names`` in them.

    A header is searched once per file, not once per row.
    """
    good = labelled_files.where(F.col("malformed").isNull())
    places = F.transform(names, lambda name: F.array_position("header", name).cast("int") - 1)
    rows = good.join(_row_offsets(good), ["file_name", "start"]).select(
        "system", "firmware", "kind", "file_name", "start", "_offset",
        names.alias("_names"),
        places.alias("_places"),
        F.posexplode("rows").alias("row_idx", "_row"),
    )
    return rows.select(
        "system",
        "firmware",
        "kind",
        (F.col("_offset") + F.col("row_idx")).cast("bigint").alias("row_no"),
        "file_name",
        (F.col("start") + F.col("row_idx")).alias("row_idx"),
        "_names",
        "_places",
        "_row",
    )


def _name_list(names) -> F.Column:
    return F.array(*map(F.lit, names)).cast("array<string>")


def _text(i: int) -> F.Column:
    """The row's text under the i-th name given to ``_numbered_rows``; missing-value tokens are null."""
    return na_to_null(F.get(F.col("_row"), F.get(F.col("_places"), i)))


def compiled_rows(labelled_files: DataFrame, columns=("host", "test_type", "status")) -> DataFrame:
    """Rows of well-formed admitted files with named cells aligned by column name.

    row_no numbers rows within (system, firmware, kind) in (file_name,
    row_idx) order.  It is the offset of the row's piece -- a running total over
    a table of one row per piece -- plus the row's position in it, so no task ever sorts a whole group's rows.  The files are read
    twice: pass a stored table.
    """
    return _numbered_rows(labelled_files, _name_list(columns)).select(
        "system", "firmware", "kind", "row_no", "file_name", "row_idx",
        *[_text(i).alias(name) for i, name in enumerate(columns)],
    )


def text_rows(labelled_files: DataFrame) -> DataFrame:
    """Compiled rows whose ``cells`` map each of the file's column names to the row's text.

    Of columns with the same name the first one counts.
    """
    texts = F.transform("_places", lambda place: na_to_null(F.get(F.col("_row"), place)))
    return _numbered_rows(labelled_files, F.array_distinct("header")).select(
        "system", "firmware", "kind", "row_no", "file_name", "row_idx",
        F.map_from_arrays("_names", texts).alias("cells"),
    )


# Value shapes that decide a column's type, tried in this order; a column
# whose every non-null value fits the first shape gets its type.
# (\z is the very end of the text; $ would also match before a final newline.)
INT_PATTERN = r"^[+-]?[0-9]+\z"
FLOAT_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\z"
BOOL_PATTERN = r"^(?i:true|false)\z"


def _column_summaries(labelled_files: DataFrame) -> DataFrame:
    """Per piece and header column: whether all its values fit a type, and whether it has any.

    The tests run inside the piece's row and stop at the first value that does not fit.
    """
    def summary(name: F.Column, place: F.Column) -> F.Column:
        def value(row: F.Column) -> F.Column:
            return na_to_null(F.get(row, place))

        def all_fit(test) -> F.Column:
            return F.forall("rows", lambda row: value(row).isNull() | test(value(row)))

        return F.struct(
            name.alias("column_name"),
            place.alias("column_pos"),
            all_fit(lambda v: v.rlike(INT_PATTERN) & v.try_cast("bigint").isNotNull()).alias("_i"),
            all_fit(lambda v: v.rlike(FLOAT_PATTERN)).alias("_f"),
            all_fit(lambda v: v.rlike(BOOL_PATTERN)).alias("_b"),
            F.exists("rows", lambda row: value(row).isNotNull()).alias("_any"),
        )

    good = labelled_files.where(F.col("malformed").isNull() & (F.col("n_rows") > 0))
    return good.select("kind", "file_name", F.inline(F.transform("header", summary)))


def _decide(all_int, all_float, all_bool, any_value) -> F.Column:
    return (
        F.when(~any_value, F.lit("double"))
        .when(all_int, F.lit("bigint"))
        .when(all_float, F.lit("double"))
        .when(all_bool, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def _typed(labelled_files: DataFrame, keys, *more: F.Column) -> DataFrame:
    agg = _column_summaries(labelled_files).groupBy(*keys).agg(
        *[F.bool_and(flag).alias(flag) for flag in ("_i", "_f", "_b")], F.bool_or("_any").alias("_any"), *more
    )
    decided = _decide(F.col("_i"), F.col("_f"), F.col("_b"), F.col("_any"))
    return agg.withColumn("spark_type", decided).select(*keys, "spark_type", "_any", *agg.columns[len(keys) + 4 :])


def infer_types(labelled_files: DataFrame) -> DataFrame:
    """One column type per kind and column name over well-formed admitted files."""
    return _typed(labelled_files, ["kind", "column_name"]).drop("_any")


def type_conflicts(labelled_files: DataFrame) -> DataFrame:
    """Columns typed differently by different files (entirely-null files ignored)."""
    per_file = _typed(labelled_files, ["kind", "file_name", "column_name"])
    return (
        per_file.where("_any")
        .groupBy("kind", "column_name")
        .agg(
            F.array_sort(F.collect_set("spark_type")).alias("types"),
            F.count(F.lit(1)).alias("files"),
        )
        .where(F.size("types") > 1)
    )


def null_token_audit(parsed: DataFrame) -> DataFrame:
    """Missing-value tokens per column name in readable files, raw and untrimmed."""
    return (
        raw_cells(parsed)
        .where(F.col("raw").isin(*NA_TOKENS))
        .groupBy("column_name", F.col("raw").alias("token"))
        .agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("file_name").alias("files"))
    )


def header_drift_report(parsed: DataFrame) -> DataFrame:
    """Distinct headers among scanned files, how many files use each."""
    return parsed.where("start = 0").groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("file_name").alias("first_file"),
        F.size(F.first("header")).cast("int").alias("column_count"),
    )


def group_files(catalog: DataFrame) -> DataFrame:
    """Admitted files per (system, firmware) as sorted PRBS and DATA name lists."""
    admitted = catalog.where(F.col("reject_reason").isNull())
    empty = F.array().cast("array<string>")
    return admitted.groupBy("system", "firmware").agg(
        F.coalesce(
            F.array_sort(F.collect_list(F.when(F.col("kind") == "PRBS", F.col("file_name")))), empty
        ).alias("prbs_files"),
        F.coalesce(
            F.array_sort(F.collect_list(F.when(F.col("kind") == "DATA", F.col("file_name")))), empty
        ).alias("data_files"),
    )


def compiled_count() -> F.Column:
    """How many rows of a file's piece are compiled: none when it is malformed."""
    return F.when(F.col("malformed").isNull(), F.col("n_rows")).otherwise(0)


def landed_group_summary(labelled_files: DataFrame) -> DataFrame:
    """Per group of admitted files: compiled rows and contributing files per kind."""
    files = labelled_files.select("system", "firmware", "kind", "start", compiled_count().alias("rows"))
    out = files.groupBy("system", "firmware").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("rows")).otherwise(0)).alias(f"{k.lower()}_rows") for k in ("PRBS", "DATA")],
        *[F.count_if((F.col("kind") == k) & (F.col("start") == 0) & (F.col("rows") > 0)).alias(f"{k.lower()}_files") for k in ("PRBS", "DATA")],
    )
    return out.select(
        "system",
        "firmware",
        report_name("system", "firmware").alias("report_name"),
        "prbs_rows",
        "data_rows",
        "prbs_files",
        "data_files",
        (F.col("prbs_rows") + F.col("data_rows") > 0).alias("generated"),
    )


def column_layout(labelled_files: DataFrame) -> DataFrame:
    """Per kind and column name: inferred type and first-seen position.

    The position orders a kind's compiled columns as a by-name union of its
    files (in file name order) would.
    """
    first_seen = F.min(F.struct("file_name", "column_pos")).alias("first_seen")
    return _typed(labelled_files, ["kind", "column_name"], first_seen).drop("_any")


def output_names(names: list[str], reserved=("system", "firmware", "kind", "row_no", "file_name", "row_idx")) -> list[str]:
    """Column names safe for one Spark table: case-insensitively unique, never blank.

    A blank header becomes ``column_<n>``; a clash with a label column or an
    earlier name gets a ``_<n>`` suffix.
    """
    taken = {r.lower() for r in reserved}
    out = []
    for i, name in enumerate(names):
        base = name if name.strip() else f"column_{i}"
        candidate, n = base, 1
        while candidate.lower() in taken:
            n += 1
            candidate = f"{base}_{n}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out


def kind_table(labelled_files: DataFrame, kind: str, columns: list[tuple[str, str, str]]) -> DataFrame:
    """Compiled rows of one kind with typed columns aligned by name.

    ``columns`` is (header name, Spark type, output name) in output order.
    Cells are looked up by exact header name in each file, tokens become
    null, and text becomes the column's type.
    """

    def typed(i: int, spark_type: str, out: str) -> F.Column:
        text = _text(i)
        if spark_type == "boolean":
            text = F.lower(text)
        return text.try_cast(spark_type).alias(out)

    rows = _numbered_rows(labelled_files.where(F.col("kind") == kind), _name_list(c[0] for c in columns))
    return rows.select(
        "system", "firmware", "kind", "row_no", "file_name", "row_idx",
        *[typed(i, spark_type, out) for i, (_, spark_type, out) in enumerate(columns)],
    )
