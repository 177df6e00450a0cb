"""The per-file CSV parse: quoting, line ends, blank lines and malformed files."""

from __future__ import annotations

from rigroll.functions.csvtext import (
    BAD_ENCODING,
    OVER_WIDE_ROW,
    UNTERMINATED_QUOTE,
    parse_csv_body,
    parse_csv_head,
    row_pieces,
)


def test_plain_file():
    assert parse_csv_body(b"host,lane\nn1,3\nn2,4\n") == (["host", "lane"], [["n1", "3"], ["n2", "4"]], None)


def test_bom_crlf_and_blank_lines():
    header, rows, reason = parse_csv_body(b"\xef\xbb\xbfhost,lane\r\n\r\nn1,3\r\n\r\n")
    assert header == ["host", "lane"] and rows == [["n1", "3"]] and reason is None


def test_quoted_cells_keep_commas_quotes_and_newlines():
    header, rows, reason = parse_csv_body(b'host,notes\nn1,"a, b ""c""\nd"\n')
    assert rows == [["n1", 'a, b "c"\nd']] and reason is None


def test_cells_are_not_trimmed_and_header_keeps_case():
    header, rows, _ = parse_csv_body(b" Host ,lane\n  n1 ,3\n")
    assert header == [" Host ", "lane"] and rows == [["  n1 ", "3"]]


def test_short_row_is_not_malformed():
    assert parse_csv_body(b"a,b,c\n1\n")[1:] == ([["1"]], None)


def test_over_wide_row():
    assert parse_csv_body(b"a,b\n1,2\n3,4,5\n")[2] == OVER_WIDE_ROW


def test_unterminated_quote_still_gives_first_row():
    header, rows, reason = parse_csv_body(b'host,notes\nn1,ok\nn2,"never closed\n')
    assert reason == UNTERMINATED_QUOTE and rows[0] == ["n1", "ok"]


def test_invalid_utf8_wins_over_other_reasons():
    header, rows, reason = parse_csv_body(b'host,x\nn\xff1,"open\n')
    assert reason == BAD_ENCODING and header == ["host", "x"]


def test_header_only_and_empty():
    assert parse_csv_body(b"host,lane\n") == (["host", "lane"], [], None)
    assert parse_csv_body(b"") == ([], [], None)


def test_unclosed_quote_after_a_stray_quote():
    # A quote closed mid-cell ("a"b) is lenient text; the later open quote still counts.
    assert parse_csv_body(b'h1,h2\n"a"b,1\n2,"open\n')[2] == UNTERMINATED_QUOTE
    assert parse_csv_body(b'h1,h2\n"a"b,1\n2,"closed"\n')[2] is None


def test_long_cells_are_read_whole():
    long_text = "x" * 300_000
    header, rows, reason = parse_csv_body(f'h1,notes\n1,"{long_text}"\n'.encode())
    assert reason is None and rows == [["1", long_text]]


def test_lone_carriage_return_ends_a_row():
    assert parse_csv_body(b"a,b\r1,2\r") == (["a", "b"], [["1", "2"]], None)


def test_head_is_the_start_of_the_whole_parse():
    long_row = b"h,n\r\n" + b"x" * 20_000 + "é".encode() * 5_000 + b",1\n2,3\n"
    files = [
        b"", b"\n\n", b"h,n\n", b"\xef\xbb\xbf\r\n\r\nh,n\r\n1,2\r\n3,4", b'h,n\n"a\nb""",2\n3,4\n', b'h,n\n1,"open\n2,3\n',
        b'h,n\n"a"b,1\n2,"open\n', b"h,\xffn\n1,2,3\n\xc3", b'"h\n1,2', b"h\r1\r2", long_row,
    ]
    for data in files:
        header, rows, _ = parse_csv_body(data)
        assert parse_csv_head(data) == (header, rows[:1]), data[:40]


def test_pieces_hold_every_row_once():
    rows = [[str(i), "x" * (i % 40) + '\n"'] for i in range(500)]
    text = "n,t\r\n" + "".join('{},"{}"\r\n'.format(n, t.replace('"', '""')) for n, t in rows)
    pieces = list(row_pieces(text.encode(), 100))
    assert len(pieces) > 50 and max(sum(len(c) for r in p for c in r) for _, p in pieces) < 150
    assert [start for start, _ in pieces] == [sum(len(p) for _, p in pieces[:i]) for i in range(len(pieces))]
    assert [r for _, p in pieces for r in p] == rows
    assert list(row_pieces(b"n,t\n", 100)) == list(row_pieces(b"", 100)) == [(0, [])]
