"""Find and cut benchmark passages in training text with FM-indexes.

A test text's windows are its runs of ``width`` consecutive words; a shorter text
is one window.  Words are letters, digits and non-ASCII characters, with A-Z
lower-cased.  Documents are indexed in shards of about ``SHARD_WORDS`` words inside
the task that reads them: each shard gets an FM-index, every window is searched
backwards through it, occurrences are located from sampled suffix positions and
merged to spans.  Words that no test text has act as separators in the index, as no
window can contain them.  Documents are never shuffled, and a task holds one shard.

The test texts go to all executors in blocks of at most ``BLOCK_BYTES``; a larger
set takes one more pass over the documents per block.  A cut can bring words together
into a window of any block, so texts that were cut pass all blocks again until none hits.

Odd input: null text has no words and no hits.  A document longer than a shard is
a shard of its own.  Test texts without words match nothing; repeated ones count
under each of their ids; those without an id are searched too, but not named among
the items.  Empty tables give empty results or no hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigroll.llm.fm_index import FmIndex
from rigroll.session import stored

WIDTH = 10
SHARD_WORDS = 1_000_000
BLOCK_BYTES = 64 << 20

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(
    b if b >= 128 or b in _WORD_BYTES else b + 32 if chr(b).isupper() else 32 for b in range(256)
)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def text_words(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


class Phrases:
    """The windows of a block of test texts, grouped by length."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], width: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text_words(text)]
            for at in range(max(1, len(words) - width + 1) if words else 0):
                own = owners.setdefault(tuple(words[at : at + width]), set())
                if item is not None:
                    own.add(item)
        self.windows, self.owners = {}, {}
        for length in {len(w) for w in owners}:
            same = [w for w in owners if len(w) == length]
            self.windows[length] = np.array(same, np.int64)
            self.owners[length] = [owners[w] for w in same]


def search_shard(shard: list[list[bytes]], phrases: Phrases) -> list[tuple[list[tuple[int, int]], set[str]]]:
    """Per document (its words): merged spans of hit words, and the items found."""
    parts, places, firsts, total = [], [], [], 0
    for words in shard:
        numbers = np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int64, len(words))
        # One separator stands for a run of words that no window has, and ends the document.
        keep = (numbers > 0) | np.concatenate(([False], numbers[:-1] > 0))
        firsts.append(total)
        parts += [numbers[keep], np.zeros(1, np.int64)]
        places += [np.flatnonzero(keep), np.array([len(words)])]
        total += int(keep.sum()) + 1
    found: list[tuple[list[tuple[int, int]], set[str]]] = [([], set()) for _ in shard]
    if not shard or not phrases.windows:
        return found
    text, place, first = np.concatenate(parts), np.concatenate(places), np.array(firsts)
    index, cover = FmIndex(text), np.zeros(total + 1, np.int64)
    for length, windows in phrases.windows.items():
        which, low, high = index.search(windows)
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at = index.locate(rows)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + length, -1)
        document = np.searchsorted(first, at, side="right") - 1
        pairs = np.unique(document * len(windows) + np.repeat(which, counts))
        for d, w in zip((pairs // len(windows)).tolist(), (pairs % len(windows)).tolist()):
            found[d][1].update(phrases.owners[length][w])
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(cover) > 0)).astype(np.int8)))
    for start, end in zip(edges[::2], edges[1::2]):
        d = int(np.searchsorted(first, start, side="right")) - 1
        found[d][0].append((int(place[start]), int(place[end - 1]) + 1))
    return found


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the given spans of words."""
    words = [m.span() for m in _WORD.finditer(text)]
    pieces, at = [], 0
    for start, end in spans:
        pieces.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return b"".join([*pieces, text[at:]])


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order; those that overlap or touch are one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search(shared, width: int, shard_words: int, cut: bool, again: bool = False):
    """Search a block of tests; ``again`` leaves out texts that no pass has cut."""

    def shards(batches):
        rows, words, size = [], [], 0
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            held = batch.column("first")
            start = 0
            for i in range(len(batch)):
                own = [] if again and not held[i].as_py() else text_words(texts[i].as_py())
                words.append(own)
                size += len(own)
                if size >= shard_words:
                    yield [*rows, batch.slice(start, i + 1 - start)], words
                    rows, words, size, start = [], [], 0, i + 1
            if start < len(batch):
                rows.append(batch.slice(start))
        if rows:
            yield rows, words

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = None
        for rows, words in shards(batches):
            phrases = phrases or Phrases(shared.value, width)
            found = search_shard(words, phrases)
            at = 0
            for batch in rows:
                mine = found[at : at + len(batch)]
                texts = batch.column("text")
                if cut and any(spans for spans, _ in mine):
                    texts = _without(texts, [spans for spans, _ in mine], phrases)
                counts = batch.column("n_words") if again else pa.array([len(w) for w in words[at : at + len(batch)]], pa.int64())
                at += len(batch)
                spans = []
                for (s, _), old in zip(mine, batch.column("spans").to_pylist()):
                    both = merged(s + [(o["start"], o["end"]) for o in old or []])
                    spans.append([{"start": a, "end": b} for a, b in both])
                items = [sorted(i.union(old or [])) for (_, i), old in zip(mine, batch.column("items").to_pylist())]
                schema = batch.schema
                yield pa.record_batch(
                    [
                        texts, batch.column("row"), counts,
                        pa.array(spans, schema.field("spans").type), pa.array(items, schema.field("items").type),
                        batch.column("first"),
                    ],
                    names=schema.names,
                )

    return run


def _cut_found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of the texts; ``first`` keeps those of the first cut."""
    for batch in batches:
        texts, spans, first = (batch.column(c) for c in ("text", "spans", "first"))
        own = texts.cast(pa.large_binary()).to_pylist()
        lists, kept = spans.to_pylist(), first.to_pylist()
        own = [cut_words(t, [(x["start"], x["end"]) for x in s]) if s else t for t, s in zip(own, lists)]
        new = {
            "text": pa.array(own, pa.large_binary()).cast(pa.large_string()).cast(texts.type),
            "spans": pa.array([[] for _ in own], spans.type),
            "first": pa.array([k or s for k, s in zip(kept, lists)], first.type),
        }
        yield pa.record_batch([new.get(c, batch.column(c)) for c in batch.schema.names], names=batch.schema.names)


def _without(texts: pa.Array, spans: list, phrases: Phrases) -> pa.Array:
    """Cut the spans; words that a cut brings together may match again, so repeat."""
    out = texts.cast(pa.large_binary()).to_pylist()
    open_ = {i: s for i, s in enumerate(spans) if s}
    while open_:
        for i, s in open_.items():
            out[i] = cut_words(out[i], s)
        again = search_shard([text_words(out[i]) for i in open_], phrases)
        open_ = {i: s for i, (s, _) in zip(list(open_), again) if s}
    return pa.array(out, pa.large_binary()).cast(pa.large_string()).cast(texts.type)


def find_passages(
    rows: DataFrame, tests: DataFrame, width: int = WIDTH, shard_words: int = SHARD_WORDS,
    block_bytes: int = BLOCK_BYTES, cut: bool = False,
) -> DataFrame:
    """(text, row, n_words, spans, items) for ``rows`` of (text, row).

    ``tests`` has (item_id, text).  ``spans`` are the hit words as (start, end)
    word numbers, merged over all tests; ``items`` are the tests with a window in
    the text.  With ``cut``, the text comes back without any occurrence of a window,
    while ``spans`` count in the text as it was.  ``row`` is handed through.
    """
    size = tests.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    kind, span = rows.schema["row"].dataType.simpleString(), "array<struct<start:int,end:int>>"
    out = f"text string, row {kind}, n_words long, spans {span}, items array<string>, first {span}"
    found = rows.select(
        "text", "row", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<start:int,end:int>>").alias("first"),
    )
    # With several blocks, all of them search before anything is cut.
    rounds, again = cut and blocks > 1, False
    while True:
        for block in range(blocks):
            part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
            pairs = [
                (r[0], bytes(r[1]) if r[1] is not None else None)
                for r in part.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator()
            ]
            shared = rows.sparkSession.sparkContext.broadcast(pairs)
            found = found.mapInArrow(_search(shared, width, shard_words, cut and not rounds, again), out)
            if block < blocks - 1 or rounds:
                found = stored(found, "passages")
        if not rounds or found.where(F.size("spans") > 0).isEmpty():
            break
        found, again = found.mapInArrow(_cut_found, out), True
    spans = F.when(F.size("first") > 0, F.col("first")).otherwise(F.col("spans")).alias("spans") if rounds else "spans"
    return found.select("text", "row", "n_words", spans, "items")


def without_passages(docs: DataFrame, tests: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with every test window cut out of ``text``.

    Documents without hits come back unchanged; those of which no word is left
    go.  A column ``n_chars`` follows the text's new length.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("text", F.struct(F.lit(0).alias("_"), *[docs[c] for c in others]).alias("row"))
    found = find_passages(rows, tests, width, block_bytes=block_bytes, cut=True)
    hit = F.size("spans") > 0
    new = {c: F.col("row")[c] for c in others} | {"text": F.col("text")}
    if "n_chars" in others:
        new["n_chars"] = F.when(hit, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(new["n_chars"])
    return found.where(~hit | F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")).select(
        *[new[c].alias(c) for c in docs.columns]
    )
