"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A sortable, comparable form of one value; NULL and NaN stay distinct."""
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("2num", float(v))
    if isinstance(v, float):
        return ("1nan",) if math.isnan(v) else ("2num", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, dt.datetime):
        return ("3str", v.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(v, dt.date):
        return ("3str", v.isoformat())
    if isinstance(v, dict):
        return ("4map", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(p, tuple) for p in v):
            return ("4map", tuple(sorted((k, norm(x)) for k, x in v)))
        return ("5seq", tuple(norm(x) for x in v))
    return ("3str", str(v))


def close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "4map":
        return len(a[1]) == len(b[1]) and all(p[0] == q[0] and close(p[1], q[1], rel) for p, q in zip(a[1], b[1]))
    if a[0] == "5seq":
        return len(a[1]) == len(b[1]) and all(close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = []
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            if isinstance(v, dict):
                v = dict(v)
            vals.append(norm(v))
        rows.append(tuple(vals))
    return cols, sorted(rows)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    tbl = con.sql(sql).to_arrow_table()
    cols = tbl.column_names
    rows = [tuple(norm(rec[c]) for c in cols) for rec in tbl.to_pylist()]
    return cols, sorted(rows)


def assert_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        ok = len(g) == len(w) and all(close(a, b, rel) for a, b in zip(g, w))
        assert ok, f"row {i} differs:\n spark={g}\n duck ={w}"


def assert_same(df, con, sql: str, rel: float = 1e-9) -> None:
    cols, got = spark_rows(df)
    wcols, want = duck_rows(con, sql)
    assert wcols == cols, (wcols, cols)
    assert_rows(got, want, rel)
