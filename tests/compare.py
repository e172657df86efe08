"""Compare a Spark result with DuckDB running a reference statement over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    rows = cur.fetchall()
    # DuckDB returns MAP values as plain dicts, like structs; mark them by column type.
    maps = [t.upper().startswith("MAP") for t in types]
    return cols, [tuple(_Map(v) if m and isinstance(v, dict) else v for v, m in zip(r, maps)) for r in rows]


class _Map(dict):
    """A DuckDB MAP value (compared as key-value pairs, not as a struct)."""


def norm(v, duck_side=False):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, _Map):
        return tuple(sorted((str(k), norm(x, duck_side)) for k, x in v.items()))
    if isinstance(v, dict):
        if duck_side and set(v) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted((str(k), norm(x, duck_side)) for k, x in zip(v["key"], v["value"])))
        if duck_side:
            return tuple(norm(x, duck_side) for x in v.values())
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, duck_side) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, root: str, sql: str) -> None:
    cols, rows = duck(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted(spark_rows(df), key=repr)
    want = sorted((tuple(norm(x, True) for x in r) for r in rows), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
