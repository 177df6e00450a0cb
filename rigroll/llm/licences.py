"""Find licence notices with a trained paragraph classifier.

A paragraph ends at a blank line; its line breaks mean nothing, so wrapped notices are read
as one.  Long paragraphs are taken in overlapping windows.  Logistic regression over words
and word pairs gives each window the chances of holding a notice of each licence family, a
notice of another licence, or none.  It learns from made variants of the short notices below
(words left out, text of the corpus around them) against ordinary text of the corpus.

A family stands only if the window also holds most words of one of its notices in their
order, and no other licence's notice fits better.  What is likely a notice but confirmed for
no family is ``unknown``; how likely is set on examples kept out of training.  The words of a
notice found are put aside and the rest is classified again, so notices may share a paragraph.

Training takes at most ``MOST_LINES`` lines of at most ``LINE_CHARS`` characters, chosen by
hash, so reruns agree; every paragraph of every document is classified, in one pass without a
shuffle.

Odd input: null and empty texts have no notices; an empty table gives an empty result.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_LINES = 4000
LINE_CHARS = 400
LEAST_MATCH = 0.7
# A window has room for any notice wherever it starts, as half of the next one is the same.
WINDOW = 60
_WORDS = re.compile(r"[^\W_]+")
_TAIL = re.compile(r"\S*")
_BLANK = re.compile(r"\n[^\S\n]*(?:\n[^\S\n]*)+")

# Short notices by which texts name their licence.
NOTICES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0.", "This file is distributed under the Apache License 2.0"),
    "mit": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "cc-by-nc-4.0": ("Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-4.0": ("Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International License"),
    "bsd-3-clause": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}
# Notices of licences outside these families.
OTHER_NOTICES = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "This is free and unencumbered software released into the public domain.",
    "Distributed under the Boost Software License, Version 1.0.",
    "made available under the terms of the Eclipse Public License 2.0",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "you can redistribute it and/or modify it under the same terms as Perl itself",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications",
    "Licensed under the European Union Public Licence",
)
FAMILIES = tuple(NOTICES)
UNKNOWN = "unknown"


def _words(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def matched_words(words: list[str], notice: list[str]) -> list[int]:
    """Places in ``words`` of the notice's words, in the notice's order and close together."""
    blocks = SequenceMatcher(None, words, notice, autojunk=False).get_matching_blocks()
    places = [b.a + i for b in blocks for i in range(b.size)]
    # A common word far off is not part of the notice.
    longest = max(blocks, key=lambda b: b.size)
    return [p for p in places if longest.a - len(notice) <= p < longest.a + longest.size + len(notice)]


_NOTICE_WORDS = {f: [_words(n) for n in notices] for f, notices in NOTICES.items()} | {UNKNOWN: [_words(n) for n in OTHER_NOTICES]}
_CLASSES = (*FAMILIES, UNKNOWN)


@dataclass
class NoticeModel:
    places: dict
    weights: np.ndarray  # one row per feature, one column per class and one for none
    start: np.ndarray
    threshold: float

    def notices(self, words: list[str], named: bool = False) -> Iterator[tuple[str, int, int]]:
        """(family, first word, last word) of each notice among a window's words.

        After a ``named`` notice, further words about licences belong to it.
        """
        left = list(range(len(words)))
        while left:
            rest = [words[i] for i in left]
            own = [self.places[f] for f in _features(rest) if f in self.places]
            chance = _softmax((self.weights[own].sum(axis=0) + self.start)[None])[0]
            if 1 - chance[-1] < self.threshold:
                return
            fits = [(len(m) / len(n), len(m), f, m) for f, ns in _NOTICE_WORDS.items() for n in ns if (m := matched_words(rest, n))]
            share, _, family, found = max(fits, default=(0.0, 0, UNKNOWN, []))
            if share < LEAST_MATCH:
                # Likely a notice, but no known one: what tells it are the words about licences.
                # A single one, as in "permission to enter", makes no notice.
                found = [i for i, w in enumerate(rest) if _SIGN.search(w)]
                found, family = [] if named or len(found) < 2 else found, UNKNOWN
            elif family != UNKNOWN and chance[_CLASSES.index(family)] < chance[:-1].max() / 10:
                family = UNKNOWN
            if not found:
                return
            named = named or share >= LEAST_MATCH
            yield family, left[found[0]], left[found[-1]]
            taken = range(found[0], found[-1] + 1)
            left = [i for k, i in enumerate(left) if k not in taken]

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """(family, start, end) of the notices in a whole text, in order."""
        found, at = [], 0
        for gap in [*(m.span() for m in _BLANK.finditer(text)), (len(text), len(text))]:
            if _SIGN.search(text, at, gap[0]):
                spans, named = [m.span() for m in _WORDS.finditer(text, at, gap[0])], False
                for first in range(0, max(1, len(spans) - WINDOW // 2), WINDOW // 2):
                    window = spans[first : first + WINDOW]
                    if window and _SIGN.search(text, window[0][0], window[-1][1]):
                        words = [text[a:b].lower() for a, b in window]
                        own = [(f, window[i][0], _TAIL.match(text, window[j][1]).end()) for f, i, j in self.notices(words, named)]
                        named = bool(own)
                        found += own
            at = gap[1]
        # Of notices that overlap, as windows do, named ones count first, then longer ones.
        kept = []
        for notice in sorted(set(found), key=lambda n: (n[0] == UNKNOWN, n[1] - n[2], n)):
            if all(notice[2] <= k[1] or k[2] <= notice[1] for k in kept):
                kept.append(notice)
        return sorted(kept, key=lambda n: n[1:])


def _features(words: list[str]) -> set:
    return {*words, *zip(words, words[1:])}


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(lines: list[str], seed: int = 0, variants: int = 60, steps: int = 200) -> NoticeModel:
    """Fit on made variants of the notices and on ordinary ``lines``."""
    rng = random.Random(seed)
    notices = [n for ns in _NOTICE_WORDS.values() for n in ns]
    plain = [
        p for p in map(_words, lines)
        if p and not (_SIGN.search(" ".join(p)) and any(len(matched_words(p, n)) >= len(n) / 2 for n in notices))
    ]
    filler = [w for p in plain for w in p] or ["text"]

    def some(n: int) -> list[str]:
        at = rng.randrange(len(filler))
        return filler[at : at + n]

    examples = [(p[:WINDOW], len(_CLASSES)) for p in plain] + [(some(WINDOW), len(_CLASSES)) for _ in range(500)]
    for k, family in enumerate(_CLASSES):
        for notice in _NOTICE_WORDS[family]:
            for _ in range(variants):
                kept = [w for w in notice if rng.random() > 0.1]
                examples.append((some(rng.choice((0, 0, 5, 20))) + kept + some(rng.choice((0, 0, 5, 20))), k))
    rng.shuffle(examples)
    # Only what notices say can tell them apart.
    places = {f: i for i, f in enumerate(sorted({f for n in notices for f in _features(n)}, key=str))}
    x = np.zeros((len(examples), len(places)))
    for row, (words, _) in enumerate(examples):
        x[row, [places[f] for f in _features(words) if f in places]] = 1
    y = np.eye(len(_CLASSES) + 1)[[k for _, k in examples]]
    tune = np.arange(len(y)) % 4 == 3
    weights, start = np.zeros((len(places), y.shape[1])), np.zeros(y.shape[1])
    for _ in range(steps):
        off = y[~tune] - _softmax(x[~tune] @ weights + start)
        weights += 1.0 * (x[~tune].T @ off / len(off) - 1e-5 * weights)
        start += 1.0 * off.mean(axis=0)
    # Likelier a notice than any ordinary text of the examples kept out.
    ordinary = 1 - _softmax(x[tune & (y[:, -1] == 1)] @ weights + start)[:, -1]
    return NoticeModel(places, weights, start, float(min(0.9, max([0.5, *ordinary.tolist()]))))


_FOUND = pa.list_(pa.struct([("family", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
# A notice holds one of these words at least, so most paragraphs are settled by one search.
_SIGN = re.compile("licen[cs]e|permission|permitted|creative|redistribut|cc by|gnu|apache|mozilla|bsd|public domain|unencumbered", re.I)


def _classify(model: NoticeModel):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                [dict(zip(("family", "start", "end"), notice)) for notice in model.find(text)] if text else []
                for text in batch.column("text").to_pylist()
            ]
            yield pa.record_batch([batch.column("row"), pa.array(out, _FOUND)], names=["row", "notices"])

    return run


def licence_notices(rows: DataFrame, most_lines: int = MOST_LINES) -> DataFrame:
    """(row, notices) for ``rows`` of (text, row): family, start and end of each notice."""
    n = rows.count()
    share = int(min(1.0, most_lines / max(n, 1)) * (1 << 20))
    line = F.explode(F.transform(F.split("text", "\n"), lambda line: F.substring(line, 1, LINE_CHARS)))
    lines = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) <= share).select(line.alias("line")).distinct()
    sample = lines.orderBy(F.xxhash64("line"), "line").limit(most_lines).collect()
    kind = rows.schema["row"].dataType.simpleString()
    return rows.select("text", "row").mapInArrow(
        _classify(train([r.line for r in sample])), f"row {kind}, notices array<struct<family:string,start:int,end:int>>"
    )
