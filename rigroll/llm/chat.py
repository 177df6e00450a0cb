"""Chat turns to training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all earlier turns are context and
only that reply is trainable.  Turns after the last reply would be in no example, so a
conversation that does not end with a reply gets one more example with nothing to
train on; the examples together therefore hold the whole conversation.

A turn is written as ``### role:``, a line break, the text and ``</turn>``.  Texts that
hold such control strings get one more backslash inside them, which reading takes away
again; no other text changes.

Odd input: null texts and roles are empty ones.  Turns with equal numbers follow in
order of role and text; a null turn number comes first.  A conversation is formatted by
one task, as its examples are read in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, AFTER_ROLE, TAIL = "### ", ":\n", "</turn>\n"
REPLY = "assistant"
_ROLE_SIGNS = {"%": "%25", ":": "%3A", "#": "%23", "<": "%3C", "\\": "%5C"}


def escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"(\\*)###", r"\\$1###"), r"<(\\*)/turn>", r"<\\$1/turn>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"<\\(\\*)/turn>", r"<$1/turn>"), r"\\(\\*)###", "$1###")


def _role(role: Column) -> Column:
    for sign, code in _ROLE_SIGNS.items():
        role = F.replace(role, F.lit(sign), F.lit(code))
    return role


def _read_role(role: Column) -> Column:
    for sign, code in reversed(_ROLE_SIGNS.items()):
        role = F.replace(role, F.lit(code), F.lit(sign))
    return role


def prefix_examples(turns: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end, whole) for ``turns`` of
    (conv_id, turn, role, text).

    The reply to train on is ``text`` from ``loss_start`` up to ``loss_end``, in code
    points.  ``whole`` marks the example that holds every turn.
    """
    clean = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).select(
        "conv_id",
        F.struct(
            "turn", "role", "text",
            F.concat(F.lit(HEAD), _role(F.col("role")), F.lit(AFTER_ROLE)).alias("head"),
            escape(F.col("text")).alias("body"),
        ).alias("turn"),
    )
    talks = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    last = F.size("turns") - 1
    each = talks.select("conv_id", "turns", F.posexplode("turns").alias("example", "target")).where(
        (F.col("target.role") == REPLY) | (F.col("example") == last)
    )
    trained = F.col("target.role") == REPLY
    before = F.transform(F.slice("turns", 1, F.col("example")), lambda t: F.concat(t["head"], t["body"], F.lit(TAIL)))
    parts = each.select(
        "conv_id", "example", "target", trained.alias("trained"), (F.col("example") == last).alias("whole"),
        F.concat(F.array_join(before, ""), F.col("target.head")).alias("context"),
    )
    start = F.when(F.col("trained"), F.length("context"))
    return parts.select(
        "conv_id", "example", F.concat("context", "target.body", F.lit(TAIL)).alias("text"),
        start.alias("loss_start"), (start + F.length("target.body")).alias("loss_end"), "whole",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.split(text, TAIL, -1)

    def turn(piece: Column) -> Column:
        cut = F.instr(piece, AFTER_ROLE)
        role = F.substring(piece, F.lit(len(HEAD) + 1), cut - len(HEAD) - 1)
        body = F.substring(piece, cut + len(AFTER_ROLE), F.length(piece))
        return F.struct(_read_role(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say when read back: number and digest of its
    turns, length and digest of all trainable text, and characters in all examples."""
    loss = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    turns = F.when(F.col("whole"), read_turns(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select(
        "conv_id", F.length("text").cast("long").alias("chars"), turns.alias("turns"),
        F.struct("example", F.coalesce(loss, F.lit("")).alias("text")).alias("loss"),
    ).select("conv_id", "chars", "loss", F.size("turns").cast("long").alias("n"), F.sha2(lines, 256).alias("digest"))
    trained = F.array_join(F.transform(F.sort_array("losses"), lambda x: x["text"]), "")
    return (
        read.groupBy("conv_id")
        .agg(F.max("n").alias("n_turns"), F.max("digest").alias("turns_sha256"),
             F.collect_list("loss").alias("losses"), F.sum("chars").alias("formatted_chars"))
        .select("conv_id", "n_turns", "turns_sha256", F.length(trained).cast("long").alias("loss_chars"),
                F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
    )
