"""Find secrets in text by linking the parts of credentials.

Some strings are secrets on their own: assigned passwords and tokens, access keys,
long hexadecimal strings.  Others mean something only together: a user or client
name, an opaque string, a service address.  These weak candidates are reported only
when complementary parts stand in the same scope:

* a named account (``ident``) with any secret,
* an opaque string (``opaque``) with an account or access key,
* a service address (``endpoint``) with both.

A scope is a stretch of text with parts in it, such as a configuration block.  It ends
where ``gap`` characters and more hold no part, so neither the length of a part nor the
number of parts limits it.  All parts of a document lie in one row in order of position:
the interval join passes over them once to note which kinds each scope has, without a
shuffle and without pairing parts.

Everything is DataFrame expressions.  Offsets are in code points, ends exclusive.

Odd input: null text has no secrets and stays null when redacted.  Repeated rows are
scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = 200
MARK = "[secret]"

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in order of report, each with its pattern.
PATTERNS = {
    "assign": r"(?i:(password|passwd|secret|token|api_?key))" + _VALUE,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "ident": r"""(?i:client_?id|access_?key_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "opaque": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}",
    "endpoint": r"""(?i:https?|jdbc:[a-z]{2,12}|postgres|postgresql|mysql|redis|mongodb|amqp|s3)://[^\x20\x09-\x0D"'<>]+""",
}
BASE = ("assign", "access", "hex")
_KINDS = list(PATTERNS)
_PART = "array<struct<start:int,rank:int,end:int>>"


def _parts(text: Column, kind: str) -> Column:
    """Matches of a kind as (start, rank, end), leftmost first and not overlapping.

    The text between matches and the matches themselves take turns, so their
    lengths add up to the offsets.
    """
    pattern, rank = PATTERNS[kind], _KINDS.index(kind)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    turns = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_PART).alias("parts"))

    def add(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(turn["gap"])
        end = begin + F.length(turn["match"])
        part = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        valid = turn["match"].isNotNull()
        if kind == "assign":
            valid = valid & (F.length(F.regexp_extract(turn["match"], pattern, 2)) >= 6)
        return F.struct(
            F.coalesce(end, begin).alias("at"),
            F.when(valid, F.concat(done["parts"], F.array(part))).otherwise(done["parts"]).alias("parts"),
        )

    none = F.array().cast(_PART)
    spans = F.aggregate(turns, start, add, lambda done: done["parts"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _bits(*kinds: str) -> int:
    return sum(1 << _KINDS.index(k) for k in kinds)


def _scopes(parts: Column, gap: int) -> Column:
    """(start, end, kinds) of every scope in order; ``kinds`` has a bit per kind of part."""
    scope = "struct<start:int,end:int,kinds:int>"
    begin = F.struct(F.array().cast(f"array<{scope}>").alias("done"), F.lit(None).cast(scope).alias("open"))

    def add(state: Column, part: Column) -> Column:
        open_ = state["open"]
        bit = F.element_at(F.lit([1 << i for i in range(len(_KINDS))]), part["rank"] + 1)
        joins = part["start"] - open_["end"] < gap
        return F.struct(
            F.when(joins | open_.isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(open_))).alias("done"),
            F.when(
                joins,
                F.struct(open_["start"].alias("start"), F.greatest(open_["end"], part["end"]).alias("end"), open_["kinds"].bitwiseOR(bit).alias("kinds")),
            ).otherwise(F.struct(part["start"].alias("start"), part["end"].alias("end"), bit.alias("kinds"))).alias("open"),
        )

    return F.aggregate(parts, begin, add, lambda state: F.concat(state["done"], F.array(state["open"])))


def _linked(parts: Column, scopes: Column) -> Column:
    """Drop weak parts whose complements are not in their scope."""

    def keep(part: Column) -> Column:
        kinds = F.get(F.filter(scopes, lambda s: s["end"] >= part["end"]), F.lit(0))["kinds"]
        account = kinds.bitwiseAND(_bits("access", "ident")) != 0
        secret = kinds.bitwiseAND(_bits("assign", "hex", "opaque")) != 0
        rank = part["rank"]
        return (
            F.when(rank < len(BASE), True)
            .when(rank == _KINDS.index("ident"), secret)
            .when(rank == _KINDS.index("opaque"), account)
            .otherwise(account & secret)
        )

    return F.filter(parts, keep)


def with_secrets(rows: DataFrame, gap: int = GAP) -> DataFrame:
    """``rows`` (text and others) plus ``secrets``: (start, rank, end) in order.

    ``rank`` is the kind's place in ``PATTERNS``.
    """
    text = F.coalesce("text", F.lit(""))
    columns = rows.columns
    strong = rows.select(
        *columns, *[_parts(text, k).alias(f"_{k}") for k in (*BASE, "ident")]
    )
    # Weak parts count only next to an account, so other texts are not searched for them.
    account = (F.size("_access") > 0) | (F.size("_ident") > 0)
    none = F.array().cast(_PART)
    weak = strong.select("*", *[F.when(account, _parts(text, k)).otherwise(none).alias(f"_{k}") for k in ("opaque", "endpoint")])
    merged = weak.select(*columns, F.sort_array(F.concat(*[f"_{k}" for k in _KINDS])).alias("_parts"))
    scoped = merged.withColumn("_scopes", F.when(F.size("_parts") > 0, _scopes(F.col("_parts"), gap)))
    return scoped.select(*columns, F.when(F.size("_parts") > 0, _linked(F.col("_parts"), F.col("_scopes"))).otherwise(none).alias("secrets"))


def kind_name(rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, _KINDS)), rank + 1)


def count_of(parts: Column, kind: str) -> Column:
    return F.size(F.filter(parts, lambda p: p["rank"] == _KINDS.index(kind))).cast("long")


def as_text(parts: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(parts, lambda p: F.concat_ws(":", kind_name(p["rank"]), p["start"].cast("string"), p["end"].cast("string"))), ","
    )


def base_parts(parts: Column) -> Column:
    return F.filter(parts, lambda p: p["rank"] < len(BASE))


def redacted(docs: DataFrame, gap: int = GAP, mark: str = MARK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``.

    Overlapping secrets are one.  Texts without secrets come back unchanged; a
    column ``n_chars`` follows the text's new length.
    """
    packed = docs.select(F.col("text").alias("text"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    found = with_secrets(packed, gap)
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def add(done: Column, part: Column) -> Column:
        before = F.substring(text, done["at"] + 1, part["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], part["end"]).alias("at"),
            F.when(part["start"] >= done["at"], F.concat(done["pieces"], F.array(before, F.lit(mark))))
            .otherwise(done["pieces"]).alias("pieces"),
        )

    rebuilt = F.aggregate(
        "secrets", start, add,
        lambda done: F.concat(F.array_join(done["pieces"], ""), F.substring(text, done["at"] + 1, F.length(text))),
    )
    hit = F.size("secrets") > 0
    clean = found.select("row", hit.alias("hit"), F.when(hit, rebuilt).otherwise(text).alias("text"))
    new = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("hit"), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(new["n_chars"])
    return clean.select(*[new[c].alias(c) for c in docs.columns])
