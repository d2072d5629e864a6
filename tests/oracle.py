"""Compare a Spark result with plain SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import os

import duckdb

from caterlink.schemas import TABLE_DDL


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_DDL:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def sql_rows(root: str, sql: str, columns):
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = [dict(zip(names, r)) for r in res.fetchall()]
    return sorted((tuple(_norm(r[c]) for c in columns) for r in out), key=_key)


def assert_same(df, root: str, sql: str, columns=None):
    cols = columns or df.columns
    got = rows_of(df, cols)
    want = sql_rows(root, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    assert got == want
    return len(got)
