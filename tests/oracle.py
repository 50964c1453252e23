"""Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = ["products", "brand_blocklist", "catalog_feed", "text_messages", "tick_messages"]


def duck_rows(sql: str, folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_key(r):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in r)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql: str, folder: str, rel: float = 1e-9):
    """Same rows (as a bag) in any order; floats equal within ``rel``."""
    cols, expected = duck_rows(sql, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(norm(x, 17) for x in r) for r in spark_rows(df)]
    exp = [tuple(norm(x, 17) for x in r) for r in expected]
    key = lambda r: rows_key(tuple(norm(x, 6) for x in r))
    got.sort(key=key)
    exp.sort(key=key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert close(g, e, rel), f"{g} != {e}"
