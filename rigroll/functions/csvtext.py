"""Parse one CSV result file's bytes into a header and rows of raw cells.

This is the per-file helper run inside Spark tasks; Spark decides which
files each task parses.  It uses the standard library's ``csv`` reader.

Rules: UTF-8 text, a leading byte-order mark dropped, comma separator,
double-quoted cells that may hold commas, newlines and doubled quotes, LF,
CRLF or CR line ends, empty lines skipped, the first record is the header.
Cells are returned exactly as parsed (unquoted, not trimmed).

A file is malformed, first reason first, when its bytes are not valid
UTF-8, when a quoted cell is never closed, or when a data row has more
cells than the header. Malformed files are still parsed as far as
possible (invalid bytes replaced, the open quote running to the end) so
that their header and first row can label them.

Files are parsed as streams.  Rows are handed on in pieces, so memory does
not grow with a file's number of rows.
"""

from __future__ import annotations

import codecs
import csv
import io
import itertools
import sys
from collections.abc import Iterator

# Cells may be long free text; lift the reader's default 128 KiB cell limit.
csv.field_size_limit(sys.maxsize)

BAD_ENCODING = "bad_encoding"
UNTERMINATED_QUOTE = "unterminated_quote"
OVER_WIDE_ROW = "over_wide_row"

_CHUNK = 1024 * 1024


class Records:
    """The records of a CSV text, one at a time and without blank lines.

    After the last one, ``open_quote`` tells whether its last cell was never closed.
    """

    def __init__(self, data: bytes):
        self._text = io.TextIOWrapper(io.BytesIO(data), encoding="utf-8-sig", errors="replace", newline="")
        self._at_end = self.open_quote = False

    def _lines(self) -> Iterator[str]:
        yield from self._text
        self._at_end = True

    def __iter__(self) -> Iterator[list[str]]:
        for record in csv.reader(self._lines()):
            # The reader asks for a line after the last one only inside a record.
            self.open_quote = self._at_end
            if record:
                yield record


def _is_utf8(data: bytes) -> bool:
    decoder = codecs.getincrementaldecoder("utf-8")()
    view = memoryview(data)
    try:
        for at in range(0, len(view), _CHUNK):
            decoder.decode(view[at : at + _CHUNK])
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return False
    return True


def _first_reason(data: bytes, records: Records, width: int, widest: int) -> str | None:
    """The first reason why the file is malformed, once all its ``records`` were read."""
    if not _is_utf8(data):
        return BAD_ENCODING
    return UNTERMINATED_QUOTE if records.open_quote else OVER_WIDE_ROW if widest > width else None


def malformed_reason(data: bytes) -> str | None:
    """The first reason why the file is malformed, or None."""
    records = Records(data)
    rest = iter(records)
    width = len(next(rest, []))
    return _first_reason(data, records, width, max(map(len, rest), default=0))


def parse_csv_head(data: bytes) -> tuple[list[str], list[list[str]]]:
    """Return (header, the first data row if there is one), reading no further.

    Both are what ``parse_csv_body`` finds, whatever is wrong later in the file.
    """
    records = list(itertools.islice(Records(data), 2))
    return (records[0], records[1:]) if records else ([], [])


def parse_csv_body(data: bytes) -> tuple[list[str], list[list[str]], str | None]:
    """Return (header, data rows, malformed reason or None) of a small file, parsed once."""
    records = Records(data)
    header, *rows = list(records) or [[]]
    return header, rows, _first_reason(data, records, len(header), max(map(len, rows), default=0))


def row_pieces(data: bytes, most_chars: int) -> Iterator[tuple[int, list[list[str]]]]:
    """Yield (number of the first row, rows) of a file's data rows, about ``most_chars`` at a time.

    A file without data rows gives one empty piece.
    """
    start, rows, chars = 0, [], 0
    for row in itertools.islice(Records(data), 1, None):
        if chars >= most_chars:
            yield start, rows
            start, rows, chars = start + len(rows), [], 0
        rows.append(row)
        chars += sum(map(len, row)) + len(row)
    yield start, rows
