"""Column rules that label a result file with system, firmware and kind.

A file is labelled from its name (firmware, kind fallback) and from its
first data row (host, test_type).  Every rule is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigroll.functions.text import col_of, is_na_token, ustrip

# Firmware patterns, tried in this order; the leftmost match of the first
# pattern that matches wins.  (?U) makes \d match any Unicode digit.
FIRMWARE_PATTERNS = (
    r"(?U)erisc_v\d+_\d+_\d+",
    r"(?U)v\d+_\d+_\d+",
)

# First-row test_type values that decide the kind, compared exactly.
KIND_BY_TEST_TYPE = (
    ("TestType.SERDES_PRBS", "PRBS"),
    ("TestType.SIMPLE_PACKET", "DATA"),
)

# Words in the lower-cased file name that decide the kind otherwise, in order.
KIND_BY_NAME_WORD = (
    ("prbs_test", "PRBS"),
    ("data_test", "DATA"),
)

KINDS = ("PRBS", "DATA")

# Reasons a file cannot be grouped, in the order they are checked.
REJECT_NO_HOST = "no_host"
REJECT_NO_FIRMWARE = "no_firmware"
REJECT_NO_KIND = "no_kind"


def firmware_from_name(name: Column | str, patterns=FIRMWARE_PATTERNS) -> Column:
    """Firmware version carried by a file name, or null."""
    name = col_of(name)
    return F.coalesce(*[F.regexp_substr(name, F.lit(p)) for p in patterns])


def kind_of(
    test_type: Column | str,
    name: Column | str,
    by_test_type=KIND_BY_TEST_TYPE,
    by_name_word=KIND_BY_NAME_WORD,
) -> Column:
    """Test kind: the exact first-row test_type beats words in the name."""
    test_type = col_of(test_type)
    lowered = F.lower(col_of(name))
    expr = None
    for value, kind in by_test_type:
        cond = test_type == F.lit(value)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    for word, kind in by_name_word:
        expr = expr.when(lowered.contains(F.lit(word)), F.lit(kind))
    return expr


def system_from_host(host: Column | str) -> Column:
    """System name from a first-row host cell.

    Null when the cell is null or a missing-value token (checked before
    stripping), or when nothing is left after stripping white space.
    """
    host = col_of(host)
    stripped = ustrip(host)
    return F.when(host.isNull() | is_na_token(host) | (stripped == F.lit("")), None).otherwise(
        stripped
    )


def reject_reason(system: Column | str, firmware: Column | str, kind: Column | str) -> Column:
    """First failing label check, or null for an admitted file."""
    return (
        F.when(col_of(system).isNull(), F.lit(REJECT_NO_HOST))
        .when(col_of(firmware).isNull(), F.lit(REJECT_NO_FIRMWARE))
        .when(col_of(kind).isNull(), F.lit(REJECT_NO_KIND))
    )


def report_name(system: Column | str, firmware: Column | str) -> Column:
    """Name of a group's report: ``{system}_{firmware}``."""
    return F.concat(col_of(system), F.lit("_"), col_of(firmware))


def firmware_sort_key(firmware: Column | str) -> Column:
    """Order firmware versions by major, minor, patch as integers, bare before erisc_."""
    fw = col_of(firmware)
    nums = F.regexp_extract_all(fw, F.lit(r"(\d+)"), 1)
    # try_cast: a number too long for 38 digits sorts as null instead of failing.
    return F.struct(
        F.get(nums, 0).try_cast("decimal(38,0)").alias("major"),
        F.get(nums, 1).try_cast("decimal(38,0)").alias("minor"),
        F.get(nums, 2).try_cast("decimal(38,0)").alias("patch"),
        fw.startswith("erisc_").cast("int").alias("erisc"),
    )
