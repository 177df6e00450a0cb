"""Column helpers for the text rules shared by every job.

All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's ``str.strip()`` treats as white space: the ASCII
# controls TAB..CR, the file/group/record/unit separators, NEL, NBSP and
# the Unicode space separators, line and paragraph separators.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cell texts that the result files use for "no value" (pandas' default
# missing-value markers).  A cell equal to one of these, untrimmed, is null.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (like ``str.strip``)."""
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))


def is_na_token(c: Column | str) -> Column:
    """True when the untrimmed text is a missing-value token."""
    return col_of(c).isin(*NA_TOKENS)


def na_to_null(c: Column | str) -> Column:
    """Turn missing-value tokens into SQL NULL, keeping other text as is."""
    c = col_of(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def norm_status(c: Column | str) -> Column:
    """Status text compared stripped and upper-cased (' fail' is FAIL)."""
    return F.upper(ustrip(c))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_of(ts)) / F.lit(micros_per_day)).cast("int")
    )


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two timestamps in hours, as a double."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))).cast(
        "double"
    ) / F.lit(3_600_000_000.0)
