"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, data_dir: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(data_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        got, exp = [tuple(_norm(v) for v in r) for r in got_rows], \
            [tuple(_norm(v) for v in r) for r in expected]
    else:
        got, exp = normalize(got_rows), normalize(expected)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e), f"{g} != {e}"


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b
