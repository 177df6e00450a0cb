"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("result_rows", "issues", "attachment_bodies", "ticket_requests", "wanted_systems")


def table_root(scale: str) -> str:
    """The folder of one table set, such as sf0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    """Equal, or numbers that fall to neighbouring values when rounded to nine digits."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1.01e-8)
    return a == b


def assert_same(df, root: str, sql: str, columns=None):
    cols, expected = duck(root, sql)
    columns = columns or df.columns
    got = df.select(*columns).collect()
    order = [cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in order) for r in expected]
    g, e = normalise(got), normalise(expected)
    if len(g) != len(e) or not all(map(_close, g, e)):
        missing = [r for r in e if r not in g][:5]
        extra = [r for r in g if r not in e][:5]
        raise AssertionError(
            f"rows differ: spark={len(g)} duckdb={len(e)}\n missing={missing}\n extra={extra}"
        )
