"""Chat examples read back to exactly what went in; all turns here are made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from rigroll.llm import chat


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_with_control_strings(spark):
    rng = random.Random(4)
    parts = ["\\", "#", "###", "### ", "</turn>", "<\\/turn>", "\n", ":\n", "é𝄞", "hi ", "assistant", "$1"]
    rows = [
        (c, t, rng.choice(["user", "assistant", "assistant", "system", "a:\n#%3A\\", None]),
         rng.choice([None, "", "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))]))
        for c in range(60) for t in range(rng.randint(1, 7))
    ]
    rows += [rows[0], (99, None, "user", "no number")]
    examples = chat.prefix_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    talks = {}
    for c, t, role, text in rows:
        talks.setdefault(c, []).append((-1 if t is None else t, role or "", text or ""))
    assert got.keys() == talks.keys()
    for c, turns in talks.items():
        turns.sort()
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), _sha("".join(f"{r}\n{t}\n" for _, r, t in turns)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), _sha(loss))


def test_one_example_per_reply(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e")]
    examples = chat.prefix_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    trained = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    rows = examples.select(trained.alias("t"), F.size(chat.read_turns(F.col("text"))).alias("n"), "whole").orderBy("n").collect()
    assert [tuple(r) for r in rows] == [("b", 2, False), ("d", 4, False), (None, 5, True)]


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.prefix_examples(empty)).count() == 0
