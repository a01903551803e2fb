"""Order-insensitive comparison of a Spark result with SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("num", format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", format(Decimal(repr(round(v, 9))).normalize(), "f"))
    if isinstance(v, int):
        return ("num", format(Decimal(v).normalize(), "f"))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def expected_rows(sql: str, data_dir: str) -> tuple[list[str], list]:
    con = duckdb_connection(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    cols, expected = expected_rows(sql, data_dir)
    got = [tuple(r) for r in spark_df.collect()]
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: sql {cols} vs spark {spark_df.columns}"
    a, b = normalized(got), normalized(expected)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:limit]
    only_sql = [r for r in b if r not in sa][:limit]
    return (f"rows spark={len(a)} sql={len(b)}; only in spark: {only_spark}; "
            f"only in sql: {only_sql}")
