"""Operators over the result landing log (one row per loaded CSV data row).

The landing log may hold several landings of one file name.  Everything
downstream works on the *current* rows: per file name only its latest
landing, and inside it one row per data row position.  A file is labelled
from its first current row and its name; labelled rows carry their file's
labels whatever their own cells say.

Every function takes and returns DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigroll.functions.labels import (
    firmware_from_name,
    kind_of,
    reject_reason,
    report_name,
    system_from_host,
)
from rigroll.functions.text import norm_status, ustrip

# Measurement columns of a result row, in file order; the export and the
# per-kind column audits work on these.
PAYLOAD_COLUMNS = (
    "host",
    "test_type",
    "test_ts",
    "chip",
    "port",
    "lane",
    "pattern",
    "duration_s",
    "bits_tested",
    "bit_errors",
    "ber",
    "packets_sent",
    "packets_received",
    "crc_errors",
    "status",
    "retries",
    "notes",
)

# Identity of a landed row, listed first in current-row tables.
ROW_KEY_COLUMNS = ("row_id", "file_name", "row_idx", "landed_at")

GROUP = ("system", "firmware")
LINK = ("chip", "port", "lane")


def current_files(rows: DataFrame) -> DataFrame:
    """One row per file name: when it landed last, that landing's labels and the first reject reason.

    One aggregate that is combined before its shuffle, over the few columns that
    it needs.  It also says which landing counts, so rows meet no other table of files.
    """
    newest_first = F.struct(-F.unix_micros("landed_at"), F.col("row_idx"), F.col("row_id"))
    first = rows.groupBy("file_name").agg(
        F.min_by(F.struct("host", "test_type"), newest_first).alias("_first"), F.max("landed_at").alias("landed_at")
    )
    return _labels(first, "landed_at")


POSITION = ("file_name", "landed_at", "row_idx")


def repeated_positions(rows: DataFrame) -> DataFrame:
    """Row positions that several rows of a landing share, each with the least row_id there (_keep)."""
    repeats = rows.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("_n"), F.min("row_id").alias("_keep"))
    return repeats.where(F.col("_n") > 1).drop("_n")


def _one_per_position(latest: DataFrame, repeats: DataFrame) -> DataFrame:
    """``latest``, some landings of a log, with only the least row_id of each of its ``repeats``.

    Repeats are found with a narrow hash aggregate and removed with a join, so the wide
    rows are never sorted to find them.
    """
    kept = latest.join(repeats, [*POSITION], "left")
    return kept.where(F.col("_keep").isNull() | (F.col("row_id") == F.col("_keep"))).drop("_keep")


def current_rows(rows: DataFrame) -> DataFrame:
    """Rows of each file name's latest landing, one per (file_name, row_idx).

    Repeats of a row position inside that landing keep the least row_id.
    """
    latest = rows.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    kept = _one_per_position(rows.join(latest, ["file_name", "landed_at"], "left_semi"), repeated_positions(rows))
    return kept.select(*ROW_KEY_COLUMNS, *[c for c in rows.columns if c not in ROW_KEY_COLUMNS])


def _labels(first: DataFrame, *keep: str) -> DataFrame:
    labelled = first.select(
        "file_name",
        *keep,
        system_from_host(F.col("_first.host")).alias("system"),
        firmware_from_name("file_name").alias("firmware"),
        kind_of(F.col("_first.test_type"), F.col("file_name")).alias("kind"),
    )
    return labelled.withColumn("reject_reason", reject_reason("system", "firmware", "kind"))


def file_labels(rows: DataFrame) -> DataFrame:
    """One row per file: system, firmware, kind and the first reject reason.

    The first row is the one with the least (row_idx, row_id); its host and
    test_type label the file.  ``rows`` are current rows; ``current_files``
    labels the files of a landing log.
    """
    first = rows.groupBy("file_name").agg(
        F.min_by(F.struct("host", "test_type"), F.struct("row_idx", "row_id")).alias("_first")
    )
    return _labels(first)


def admitted(labels: DataFrame) -> DataFrame:
    """Files whose three labels are all present."""
    return labels.where(F.col("reject_reason").isNull()).drop("reject_reason")


def label_rows(current: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Current rows of admitted files with their file's system, firmware and kind."""
    if labels is None:
        labels = file_labels(current)
    return current.join(admitted(labels), "file_name")


def labelled_rows(rows: DataFrame, files: DataFrame | None = None, repeats: DataFrame | None = None) -> DataFrame:
    """Landing log straight to labelled current rows, of all admitted files or those in ``files``.

    All rows meet one table of files, which picks the landing and brings the labels.
    ``repeats`` are the log's ``repeated_positions``, if they have been found already: Spark
    then knows how few they are before it decides whether to shuffle all rows for them.
    """
    if files is None:
        files = admitted(current_files(rows))
    repeats = repeated_positions(rows) if repeats is None else repeats
    kept = _one_per_position(rows.join(files, ["file_name", "landed_at"]), repeats)
    return kept.select(*ROW_KEY_COLUMNS, *[c for c in rows.columns if c not in ROW_KEY_COLUMNS], *GROUP, "kind")


# ---------------------------------------------------------------------------
# Per-file labels as separate reports
# ---------------------------------------------------------------------------


def extract_firmware(rows: DataFrame) -> DataFrame:
    """Firmware of every distinct file name (only the name decides)."""
    return (
        rows.select("file_name")
        .distinct()
        .select("file_name", firmware_from_name("file_name").alias("firmware"))
    )


# ---------------------------------------------------------------------------
# Compile-side audits
# ---------------------------------------------------------------------------


def compile_stats(labelled: DataFrame, columns=PAYLOAD_COLUMNS) -> DataFrame:
    """Rows, files and filled columns per (system, firmware, kind).

    The file count is a distinct count; the per-column fill counts are
    plain counts, so the whole report is one aggregation.
    """
    keys = ("system", "firmware", "kind")
    counts = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_name").alias("files"),
        *[F.count(c).alias(f"_n_{c}") for c in columns],
    )
    filled = sum((F.col(f"_n_{c}") > 0).cast("int") for c in columns)
    return counts.select(
        *keys,
        "rows",
        "files",
        filled.cast("int").alias("columns"),
        (F.col("rows") + 1).alias("last_row"),
        filled.cast("int").alias("last_col"),
    )


def split_by_kind(labelled: DataFrame, columns=PAYLOAD_COLUMNS) -> DataFrame:
    """Per kind, the payload columns its rows fill and how many rows fill each."""
    counts = labelled.groupBy("kind").agg(*[F.count(c).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = counts.selectExpr("kind", f"stack({len(columns)}, {pairs}) AS (column_name, rows_filled)")
    return long.where(F.col("rows_filled") > 0)


def group_summary(labelled: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per group: rows and contributing files of each kind.

    ``groups`` lists every (system, firmware) that must appear, so a group
    whose files produced no rows still shows up as not generated.
    """
    per_kind = labelled.groupBy(*GROUP).agg(
        F.count_if(F.col("kind") == "PRBS").alias("prbs_rows"),
        F.count_if(F.col("kind") == "DATA").alias("data_rows"),
        F.count_distinct(F.when(F.col("kind") == "PRBS", F.col("file_name"))).alias("prbs_files"),
        F.count_distinct(F.when(F.col("kind") == "DATA", F.col("file_name"))).alias("data_files"),
    )
    out = groups.select(*GROUP).distinct().join(per_kind, list(GROUP), "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "system",
        "firmware",
        report_name("system", "firmware").alias("report_name"),
        F.coalesce("prbs_rows", zero).alias("prbs_rows"),
        F.coalesce("data_rows", zero).alias("data_rows"),
        F.coalesce("prbs_files", zero).alias("prbs_files"),
        F.coalesce("data_files", zero).alias("data_files"),
        (F.coalesce("prbs_rows", zero) + F.coalesce("data_rows", zero) > 0).alias("generated"),
    )


def filter_systems(admitted_files: DataFrame, wanted: DataFrame, keep_all: bool) -> DataFrame:
    """Groups whose system is exactly on the wanted list, with their file counts.

    ``keep_all`` is true for an empty wanted list, which keeps every group;
    the caller decides whether an empty result is an error.
    """
    groups = admitted_files.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("files"))
    if keep_all:
        return groups
    return groups.join(wanted.select("system").distinct(), "system", "left_semi")


def missing_systems(admitted_files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Wanted system names that equal no admitted file's system."""
    return (
        wanted.select("system")
        .distinct()
        .join(admitted_files.select("system").distinct(), "system", "left_anti")
    )


def run_totals(labels: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row: groups processed, generated and failed; files and rows counted.

    Per-group row counts and per-file admission flags are stacked into one
    table, so all totals come from a single global aggregate.
    """
    groups = admitted(labels).select(*GROUP).distinct()
    with_rows = labelled.where(F.col("kind").isin("PRBS", "DATA")).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_group = groups.join(with_rows, list(GROUP), "left").select(
        F.lit(True).alias("_group"), "_rows", F.lit(None).cast("boolean").alias("_admitted")
    )
    per_file = labels.select(
        F.lit(False).alias("_group"),
        F.lit(None).cast("bigint").alias("_rows"),
        F.col("reject_reason").isNull().alias("_admitted"),
    )
    g = F.col("_group")
    return per_group.unionByName(per_file).agg(
        F.count_if(g).alias("groups_processed"),
        F.count_if(g & (F.col("_rows") > 0)).alias("groups_generated"),
        F.count_if(g & F.col("_rows").isNull()).alias("groups_failed"),
        F.count_if(~g & F.col("_admitted")).alias("files_admitted"),
        F.count_if(~g & ~F.col("_admitted")).alias("files_rejected"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_compiled"),
    )


def system_firmware_matrix(labelled: DataFrame) -> DataFrame:
    """PRBS and packet rows of every system with every firmware version, 0 where untested.

    The result is the product of two short lists of names, so these are crossed.
    """
    counts = labelled.groupBy(*GROUP).agg(
        F.count_if(F.col("kind") == "PRBS").alias("prbs_rows"), F.count_if(F.col("kind") == "DATA").alias("data_rows")
    )
    pairs = counts.select("system").distinct().crossJoin(counts.select("firmware").distinct())
    zero = F.lit(0).cast("bigint")
    return pairs.join(counts, list(GROUP), "left").select(
        *GROUP, *[F.coalesce(c, zero).alias(c) for c in ("prbs_rows", "data_rows")]
    )


def pivot_summary(labelled: DataFrame, row_key: str = "lane", column_key: str = "status") -> DataFrame:
    """Counts per (group, kind, row_key, column_key) plus a total per row_key.

    One pass with grouping sets: the detailed set and the set without the
    column key.  ``grouping()`` tells a total apart from a null value.
    """
    keys = ["system", "firmware", "kind", row_key]
    agg = labelled.groupingSets([[*keys, column_key], keys], *keys, column_key).agg(
        F.count(F.lit(1)).alias("rows"), F.grouping(column_key).alias("_g")
    )
    return agg.select(
        *keys,
        column_key,
        (F.col("_g") == 1).alias(f"{column_key}_total"),
        "rows",
    )


MEASURES = (
    "duration_s",
    "bits_tested",
    "bit_errors",
    "ber",
    "packets_sent",
    "packets_received",
    "crc_errors",
    "retries",
)


def pivot_measures(labelled: DataFrame, measures=MEASURES) -> DataFrame:
    """Count, sum, mean, least and greatest of every measure per lane, and over all lanes.

    Rows are reduced to one per lane first; the totals over all lanes add those up.
    NaN counts as missing.  Whole numbers are summed exactly.
    """
    keys = ["system", "firmware", "kind"]
    types = dict(labelled.dtypes)

    def facts(measure: str) -> F.Column:
        value = F.col(measure)
        if types[measure] in ("double", "float"):
            value = F.when(~F.isnan(value), value)
            total = F.sum(value)
        else:
            total = exact_sum(value)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("samples"),
            total.cast("double").alias("total"),
            F.min(value).cast("double").alias("least"),
            F.max(value).cast("double").alias("greatest"),
        )

    lanes = labelled.groupBy(*keys, "lane").agg(F.array(*map(facts, measures)).alias("facts"))
    long = lanes.select(*keys, "lane", F.inline("facts")).where("samples > 0")
    summed = long.groupingSets([[*keys, "measure", "lane"], [*keys, "measure"]], *keys, "measure", "lane").agg(
        (F.grouping("lane") == 1).alias("lane_total"),
        F.sum("samples").alias("samples"),
        F.sum("total").alias("total"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )
    mean = (F.col("total") / F.col("samples")).alias("mean")
    return summed.select(*keys, "lane", "lane_total", "measure", "samples", "total", mean, "least", "greatest")


# ---------------------------------------------------------------------------
# Measurement reports
# ---------------------------------------------------------------------------


def _both(a: str, b: str):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def exact_sum(c) -> F.Column:
    """Sum accumulated as decimal(38,0): bit and packet counts summed over a
    large group can pass the bigint range, where a bigint sum would fail."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast("decimal(38,0)"))


def ratio(num: str, den: str) -> F.Column:
    """num / den as a double, null when den is 0 or null."""
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def as_bigint(c: str) -> F.Column:
    """A count back as bigint (null only beyond the bigint range)."""
    return F.col(c).try_cast("bigint").alias(c)


def prbs_ber_summary(labelled: DataFrame) -> DataFrame:
    """Bits, errors and bit error rate per system, firmware and link (PRBS)."""
    ok = _both("bits_tested", "bit_errors")
    agg = labelled.where(F.col("kind") == "PRBS").groupBy(*GROUP, *LINK).agg(
        F.count_if(ok).alias("samples"),
        exact_sum(F.when(ok, F.col("bits_tested"))).alias("bits"),
        exact_sum(F.when(ok, F.col("bit_errors"))).alias("errors"),
    )
    return agg.select(
        *GROUP, *LINK, "samples", as_bigint("bits"), as_bigint("errors"), ratio("errors", "bits").alias("ber")
    )


def packet_loss_summary(labelled: DataFrame) -> DataFrame:
    """Packets sent, received, lost and CRC errors per system, firmware and lane."""
    ok = _both("packets_sent", "packets_received")
    agg = labelled.where(F.col("kind") == "DATA").groupBy(*GROUP, "lane").agg(
        exact_sum(F.when(ok, F.col("packets_sent"))).alias("sent"),
        exact_sum(F.when(ok, F.col("packets_received"))).alias("received"),
        F.coalesce(exact_sum("crc_errors"), F.lit(0).cast("decimal(38,0)")).alias("crc_errors"),
    ).withColumn("lost", F.col("sent") - F.col("received"))
    return agg.select(
        *GROUP,
        "lane",
        as_bigint("sent"),
        as_bigint("received"),
        as_bigint("lost"),
        as_bigint("crc_errors"),
        ratio("lost", "sent").alias("loss_rate"),
    )


def firmware_ber_comparison(labelled: DataFrame) -> DataFrame:
    """Bit error rate and failing share per firmware across all systems."""
    ok = _both("bits_tested", "bit_errors")
    status = norm_status("status")
    agg = labelled.where(F.col("kind") == "PRBS").groupBy("firmware").agg(
        F.count_distinct("system").alias("systems"),
        exact_sum(F.when(ok, F.col("bits_tested"))).alias("bits"),
        exact_sum(F.when(ok, F.col("bit_errors"))).alias("errors"),
        F.count_if(status == "FAIL").alias("_fails"),
        F.count("status").alias("_with_status"),
    )
    return agg.select(
        "firmware",
        "systems",
        as_bigint("bits"),
        as_bigint("errors"),
        ratio("errors", "bits").alias("ber"),
        ratio("_fails", "_with_status").alias("fail_share"),
    )


def firmware_regressions(labelled: DataFrame) -> DataFrame:
    """Consecutive firmware versions of a system where the PRBS error rate rose."""
    from rigroll.functions.labels import firmware_sort_key

    ok = _both("bits_tested", "bit_errors")
    per = (
        labelled.where((F.col("kind") == "PRBS") & ok)
        .groupBy(*GROUP)
        .agg(exact_sum("bits_tested").alias("bits"), exact_sum("bit_errors").alias("errors"))
        .where(F.col("bits") != 0)
        .select(*GROUP, ratio("errors", "bits").alias("ber"))
    )
    order = Window.partitionBy("system").orderBy(firmware_sort_key("firmware"), "firmware")
    paired = per.select(
        "system",
        F.lag("firmware").over(order).alias("from_firmware"),
        F.col("firmware").alias("to_firmware"),
        F.lag("ber").over(order).alias("from_ber"),
        F.col("ber").alias("to_ber"),
    )
    return paired.where(
        F.col("from_firmware").isNotNull() & (F.col("to_ber") > F.col("from_ber"))
    ).withColumn(
        "ratio", F.when(F.col("from_ber") != 0, F.col("to_ber") / F.col("from_ber"))
    )


def worst_lanes_topk(labelled: DataFrame, k: int = 10) -> DataFrame:
    """The k links with the highest bit error rate on each system (ties share a rank)."""
    ok = (
        F.col("chip").isNotNull()
        & F.col("port").isNotNull()
        & F.col("lane").isNotNull()
        & _both("bits_tested", "bit_errors")
    )
    links = (
        labelled.where((F.col("kind") == "PRBS") & ok)
        .groupBy(*GROUP, *LINK)
        .agg(exact_sum("bits_tested").alias("bits"), exact_sum("bit_errors").alias("errors"))
        .where(F.col("bits") != 0)
        .select(*GROUP, *LINK, ratio("errors", "bits").alias("ber"))
    )
    ranked = links.withColumn(
        "rank", F.rank().over(Window.partitionBy("system").orderBy(F.desc("ber")))
    )
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def daily_pass_rate(labelled: DataFrame) -> DataFrame:
    """Pass, fail and other counts per system, kind and UTC test day."""
    from rigroll.functions.text import utc_day

    status = norm_status("status")
    agg = (
        labelled.where(F.col("test_ts").isNotNull())
        .groupBy("system", "kind", utc_day("test_ts").alias("day"))
        .agg(
            F.count_if(status == "PASS").alias("passed"),
            F.count_if(status == "FAIL").alias("failed"),
            F.count_if(status.isNull() | ~status.isin("PASS", "FAIL")).alias("other"),
        )
    )
    return agg.withColumn("pass_rate", pass_rate("passed", "failed"))


def pass_rate(passed: str, failed: str):
    done = F.col(passed) + F.col(failed)
    return F.when(done > 0, F.col(passed) / done)


def lane_failure_streaks(labelled: DataFrame, bucket_micros: int = 3_600_000_000) -> DataFrame:
    """Longest run of consecutive FAIL measurements per link, earliest on ties.

    A FAIL row's run is identified by how many non-FAIL rows come before it
    on its link (in test_ts, row_id order).  That count is the running total
    over the link's earlier time buckets (a small per-bucket table) plus the
    count earlier in the row's own bucket, so rows are only ever sorted
    within one (link, hour): a link holding a large share of all rows still
    spreads over many tasks.  Runs and the best run per link are then plain
    aggregates.
    """
    link = ["system", *LINK]
    ok = F.col("test_ts").isNotNull()
    for c in link:
        ok = ok & F.col(c).isNotNull()
    rows = labelled.where(ok).select(
        *link,
        "test_ts",
        "row_id",
        F.coalesce(norm_status("status") == "FAIL", F.lit(False)).alias("_fail"),
        F.floor(F.unix_micros("test_ts") / F.lit(bucket_micros)).alias("_bucket"),
    )
    passes = (~F.col("_fail")).cast("long")
    per_bucket = rows.groupBy(*link, "_bucket").agg(F.sum(passes).alias("_passes"))
    before_bucket = Window.partitionBy(*link).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        *link, "_bucket", F.coalesce(F.sum("_passes").over(before_bucket), F.lit(0)).alias("_offset")
    )
    in_bucket = Window.partitionBy(*link, "_bucket").orderBy("test_ts", "row_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    keyed = rows.withColumn("_local", F.coalesce(F.sum(passes).over(in_bucket), F.lit(0)))
    runs = (
        keyed.where("_fail")
        .join(offsets, [*link, "_bucket"])
        .groupBy(*link, (F.col("_offset") + F.col("_local")).alias("_run"))
        .agg(
            F.count(F.lit(1)).alias("longest"),
            F.min(F.struct("test_ts", "row_id")).alias("_start"),
            F.max("test_ts").alias("ended_at"),
        )
    )
    rank = F.struct(
        F.col("longest"),
        (-F.unix_micros(F.col("_start.test_ts"))).alias("_t"),
        (-F.col("_start.row_id")).alias("_r"),
    )
    best = runs.groupBy(*link).agg(F.max_by(F.struct("longest", "_start", "ended_at"), rank).alias("_b"))
    return best.select(
        *link,
        F.col("_b.longest").alias("longest"),
        F.col("_b._start.test_ts").alias("started_at"),
        F.col("_b.ended_at").alias("ended_at"),
    )


def stray_host_rows(labelled: DataFrame) -> DataFrame:
    """Labelled rows whose own (stripped) host differs from their file's system."""
    own = ustrip("host")
    return labelled.where(F.col("host").isNull() | (own != F.col("system"))).select(
        "row_id", "file_name", "row_idx", "system", F.col("host").alias("row_host")
    )


def reloaded_files(rows: DataFrame) -> DataFrame:
    """File names landed more than once, and whether the last landing changed the rows.

    The row multisets of the first and last landings are compared exactly:
    rows are grouped on every compared column (nulls group together) and the
    two landings' multiplicities must agree in every group.
    """
    landings = rows.groupBy("file_name").agg(
        F.count_distinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    ).where(F.col("landings") >= 2)
    compared = [c for c in rows.columns if c not in ("row_id", "landed_at")]
    edge = rows.join(landings.select("file_name", "first_landed", "last_landed"), "file_name")
    edge = edge.where(
        (F.col("landed_at") == F.col("first_landed")) | (F.col("landed_at") == F.col("last_landed"))
    )
    diff = (
        edge.groupBy(*compared)
        .agg(
            F.count_if(F.col("landed_at") == F.col("first_landed")).alias("_a"),
            F.count_if(F.col("landed_at") == F.col("last_landed")).alias("_b"),
        )
        .groupBy("file_name")
        .agg(F.bool_or(F.col("_a") != F.col("_b")).alias("changed"))
    )
    return landings.join(diff, "file_name", "left").select(
        "file_name",
        "landings",
        "first_landed",
        "last_landed",
        F.coalesce("changed", F.lit(False)).alias("changed"),
    )


def late_landings(current: DataFrame, min_lag_hours: float = 24.0) -> DataFrame:
    """Files whose current landing came more than a day after their last measurement."""
    from rigroll.functions.text import hours_between

    per = (
        current.where(F.col("test_ts").isNotNull())
        .groupBy("file_name")
        .agg(F.max("test_ts").alias("last_test"), F.max("landed_at").alias("landed_at"))
    )
    return per.withColumn("lag_hours", hours_between("landed_at", "last_test")).where(
        F.col("lag_hours") > min_lag_hours
    )


def approx_ber_quantiles(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-row bit error rate per group (PRBS)."""
    q = F.percentile_approx("ber", [0.5, 0.9, 0.99], accuracy)
    agg = (
        labelled.where((F.col("kind") == "PRBS") & F.col("ber").isNotNull())
        .groupBy(*GROUP)
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
    )
    return agg.select(
        *GROUP,
        "samples",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_links(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct links (HyperLogLog++) and exact rows per firmware."""
    link_cols = ["system", *LINK]
    whole = F.lit(True)
    for c in link_cols:
        whole = whole & F.col(c).isNotNull()
    link = F.when(whole, F.struct(*link_cols))
    return labelled.groupBy("firmware").agg(
        F.approx_count_distinct(link, rsd).alias("links"),
        F.count(F.lit(1)).alias("rows"),
    )


def weekly_link_ber(labelled: DataFrame) -> DataFrame:
    """PRBS bit error rate per link and UTC week (weeks start on Monday).

    Links are (system, chip, port, lane), all present; rows need a test time
    and both bit counts.  A rising weekly rate shows a link degrading before
    it fails outright.
    """
    from rigroll.functions.text import utc_day

    day = utc_day("test_ts")
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    ok = F.col("test_ts").isNotNull() & _both("bits_tested", "bit_errors")
    for c in ("system", *LINK):
        ok = ok & F.col(c).isNotNull()
    agg = (
        labelled.where((F.col("kind") == "PRBS") & ok)
        .groupBy("system", *LINK, monday.alias("week"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            exact_sum("bits_tested").alias("bits"),
            exact_sum("bit_errors").alias("errors"),
        )
    )
    return agg.select(
        "system", *LINK, "week", "samples", as_bigint("bits"), as_bigint("errors"), ratio("errors", "bits").alias("ber")
    )
