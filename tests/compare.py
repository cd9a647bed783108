"""Comparing a DataFrame with the result of a DuckDB query as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

from reachlens.sources.schemas import TABLES


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck(source_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def rows_of(df, columns):
    return [tuple(_norm(x) for x in r) for r in df.select(*columns).collect()]


def assert_same_rows(df, source_dir: str, sql: str, columns=None):
    cols, expected = duck(source_dir, sql)
    columns = list(columns or cols)
    idx = [cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in idx) for r in expected]
    got = rows_of(df, columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g, e = sorted(got, key=_key), sorted(expected, key=_key)
    for a, b in zip(g, e):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
