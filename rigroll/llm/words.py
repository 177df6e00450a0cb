"""Words: maximal runs of characters other than space and ASCII control blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def lower_words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text with A-Z lower-cased and other letters as they are.

    On bytes, ``lower`` touches A-Z only and ``split`` cuts at exactly the
    blanks that ``WORD`` excludes.
    """
    return text.lower().split() if text else []
