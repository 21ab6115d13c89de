"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LAB_TABLES = ("shipped_cases", "invoice_lines", "line_items", "cases", "accounts",
              "products", "tabs", "targets", "holidays")


def duck_connection(root: str, tables=LAB_TABLES):
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return normalised(tuple(r) for r in df.collect())


def duck_rows(con, sql):
    return normalised(con.execute(sql).fetchall())


def assert_same(df, con, sql, columns_only=False):
    """Same column names and the same multiset of rows (floats to 1e-9)."""
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    got_cols = df.columns
    assert got_cols == duck_cols, f"columns {got_cols} != {duck_cols}"
    if columns_only:
        return
    want = normalised(cur.fetchall())
    got = spark_rows(df)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(got, want):
        assert _close(g, w), f"row {g} != {w}"


def _close(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
