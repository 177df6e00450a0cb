"""Read one CSV file of any size in parallel, without splitting a record.

A quoted cell may hold line breaks, so a place in the file is the start of a record only if
no quoted cell is open there, which depends on everything before it.  Two passes settle it:

1. every split of the file is scanned alone.  A run of quotes only matters when its length
   is odd: after a comma or line break it opens a cell or closes one, anywhere else it can
   only close one.  So a split either turns the state it starts in around, keeps it, or ends
   in the same state whatever came before; and its first record start is noted for both.
2. chained over the splits, that gives the state at every split's start and so one record
   start per split.  The pieces between these are parsed one by one, as streams.

A task holds one split's bytes in the first pass and a batch of records in the second,
whatever the size of the file.  Parsing follows the rules of ``functions.csvtext``, and a
malformed file is dropped whole, with the same reasons in the same order.
"""

from __future__ import annotations

import csv
import io
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigroll.functions.csvtext import BAD_ENCODING, OVER_WIDE_ROW, UNTERMINATED_QUOTE
from rigroll.functions.text import na_to_null
from rigroll.session import stored

SPLIT_BYTES = 64 * 1024 * 1024
# Parsed records are handed on after this many characters.
_BATCH_CHARS = 8 * 1024 * 1024
_QUOTE, _LF = ord('"'), ord("\n")


@dataclass(frozen=True)
class LargeFile:
    """``rows`` has (record_idx, cells) per data row; ``malformed`` says why there are none."""

    header: list[str]
    rows: DataFrame
    malformed: str | None = None

    def cell(self, name: str) -> Column:
        """The cell under the first column of that name; missing-value tokens are null."""
        if name not in self.header:
            return F.lit(None).cast("string").alias(name)
        return na_to_null(F.get("cells", F.lit(self.header.index(name)))).alias(name)


def scan_split(data: np.ndarray, start: int, end: int) -> tuple[bool, bool, int | None, int | None]:
    """How the bytes ``start`` to ``end`` of ``data`` change the state, and their first record starts.

    Returns (open at the end if closed at the start, open at the end if open at the start,
    first record start if closed, first record start if open), the latter two relative to
    ``start``.  ``data`` also holds the byte before ``start`` if there is one, and what
    follows ``end`` as far as a run of quotes goes on.
    """
    quotes = np.flatnonzero(data == _QUOTE)
    first = np.ones(len(quotes), bool)
    first[1:] = np.diff(quotes) > 1
    runs = quotes[first]
    lengths = np.diff(np.append(np.flatnonzero(first), len(quotes)))
    before = data[np.maximum(runs - 1, 0)]
    at_cell_start = (runs == 0) | np.isin(before, np.frombuffer(b",\r\n", np.uint8))
    # A run belongs to the split that it starts in; runs of even length change nothing.
    used = (runs >= start) & (runs < end) & (lengths % 2 == 1)
    runs, turns = runs[used], at_cell_start[used]
    order = np.arange(len(runs))
    # After a run that can only close, the state is known; from there on, the others turn it.
    closed_at = np.maximum.accumulate(np.where(turns, -1, order)) if len(runs) else order
    odd = np.cumsum(turns) % 2 == 1
    odd_then = np.where(closed_at >= 0, odd[closed_at], False) if len(runs) else odd
    known, turned = closed_at >= 0, odd ^ odd_then
    breaks = np.flatnonzero(data[start:end] == _LF) + start
    passed = np.searchsorted(runs, breaks) - 1  # the last run before each line break
    out = []
    for opened in (False, True):
        state = np.where(known, turned, turned ^ opened)
        at_break = np.where(passed >= 0, state[np.maximum(passed, 0)], opened) if len(runs) else np.full(len(breaks), opened)
        free = np.flatnonzero(~at_break)
        out.append((bool(state[-1]) if len(runs) else opened, int(breaks[free[0]]) + 1 - start if len(free) else None))
    (end_closed, start_closed), (end_open, start_open) = out
    return end_closed, end_open, start_closed, start_open


def _scan(path: str, size: int, split_bytes: int):
    def run(batches):
        from pyarrow import fs

        filesystem, name = fs.FileSystem.from_uri(path)
        for batch in batches:
            for split in batch.column(0).to_pylist():
                start, end = split * split_bytes, min((split + 1) * split_bytes, size)
                lead = min(start, 1)
                with filesystem.open_input_file(name) as file:
                    file.seek(start - lead)
                    data = bytearray(file.read(end - start + lead))
                    while data[-1:] == b'"' and (more := file.read(1)) == b'"':
                        data += more
                found = scan_split(np.frombuffer(data, np.uint8), lead, end - start + lead)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([split], pa.int64()), *(pa.array([f], pa.bool_()) for f in found[:2]),
                     *(pa.array([None if f is None else f + start], pa.int64()) for f in found[2:])],
                    ["split", "if_closed", "if_open", "start_closed", "start_open"],
                )

    return run


class _Piece(io.RawIOBase):
    """The bytes from ``start`` to ``end`` of an open file, as a stream."""

    def __init__(self, file, start: int, end: int):
        self.file, self.left = file, end - start
        file.seek(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(min(len(buffer), self.left))
        buffer[: len(data)] = data
        self.left -= len(data)
        return len(data)


def _parse(path: str):
    """Records of each piece: (piece, position in it, cells); a piece with invalid UTF-8 ends in null cells."""

    def run(batches):
        from pyarrow import fs

        csv.field_size_limit(sys.maxsize)
        filesystem, name = fs.FileSystem.from_uri(path)

        def batch_of(piece, first, records):
            return pa.RecordBatch.from_arrays(
                [pa.array([piece] * len(records), pa.int64()), pa.array(range(first, first + len(records)), pa.int64()),
                 pa.array(records, pa.list_(pa.string()))],
                ["piece", "place", "cells"],
            )

        for batch in batches:
            for piece, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                with filesystem.open_input_file(name) as file:
                    encoding = "utf-8-sig" if start == 0 else "utf-8"
                    text = io.TextIOWrapper(io.BufferedReader(_Piece(file, start, end), 1 << 20), encoding, newline="")
                    place, held, chars = 0, [], 0
                    try:
                        for record in csv.reader(text):
                            if not record:
                                continue
                            held.append(record)
                            chars += sum(map(len, record))
                            if chars >= _BATCH_CHARS:
                                yield batch_of(piece, place, held)
                                place, held, chars = place + len(held), [], 0
                    except UnicodeDecodeError:
                        held.append(None)
                    if held:
                        yield batch_of(piece, place, held)

    return run


def read_large_file(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> LargeFile:
    """Parse the CSV file at ``path``, a URI that pyarrow can open."""
    from pyarrow import fs

    filesystem, name = fs.FileSystem.from_uri(path)
    size = filesystem.get_file_info(name).size
    splits = -(-size // split_bytes)
    none = spark.createDataFrame([], "record_idx long, cells array<string>")
    if not splits:
        return LargeFile([], none)
    scanned = spark.range(0, splits, 1, splits).mapInArrow(
        _scan(path, size, split_bytes), "split long, if_closed boolean, if_open boolean, start_closed long, start_open long"
    )
    # A row per split, as for any listing of a table's splits.
    starts, is_open = [0], False
    for s in sorted(scanned.collect(), key=lambda s: s.split):
        start = s.start_open if is_open else s.start_closed
        if start is not None and start < size:
            starts.append(start)
        is_open = s.if_open if is_open else s.if_closed
    pieces = [(i, a, b) for i, (a, b) in enumerate(zip(starts, [*starts[1:], size]))]
    tasks = spark.createDataFrame(pieces, "piece long, start long, end long").repartition(min(len(pieces), 10_000))
    parsed = stored(tasks.mapInArrow(_parse(path), "piece long, place long, cells array<string>"), "large-file")
    # The header is the first record of the file, blank lines left out.
    head = parsed.where("place = 0").orderBy("piece").first()
    header = head.cells if head and head.cells else []
    faults = parsed.agg(F.bool_or(F.col("cells").isNull()), F.bool_or(F.size("cells") > len(header))).first()
    for wrong, reason in ((faults[0], BAD_ENCODING), (is_open, UNTERMINATED_QUOTE), (faults[1], OVER_WIDE_ROW)):
        if wrong:
            return LargeFile(header, none, reason)
    sizes = parsed.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("piece", F.coalesce(before, F.lit(0)).alias("before"))
    record_idx = (F.col("before") + F.col("place") - 1).alias("record_idx")
    return LargeFile(header, parsed.join(offsets, "piece").select(record_idx, "cells").where("record_idx >= 0"))
