"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from starloom.schemas import RAW_TABLES


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_matches_sql(df, sql: str, tables_dir: str, ordered: bool = False):
    """The DataFrame holds exactly the rows of the DuckDB statement (as a multiset)."""
    got = [tuple(r) for r in df.collect()]
    con = duck(tables_dir)
    cur = con.execute(sql)
    want = cur.fetchall()
    names = [d[0] for d in cur.description]
    assert df.columns == names, (df.columns, names)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == \
               [tuple(_norm(v) for v in r) for r in want]
    g, w = norm_rows(got), norm_rows(want)
    assert len(g) == len(w), (len(g), len(w))
    assert g == w, [x for x in zip(g, w) if x[0] != x[1]][:5]
