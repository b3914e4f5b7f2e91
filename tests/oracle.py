"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized_rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    cols = rel.columns
    missing = [c for c in columns if c not in cols]
    if missing:
        raise AssertionError(f"oracle lacks columns {missing}")
    return rel.select(*[f'"{c}"' for c in columns]).fetchall()


def compare(df, con, sql) -> tuple[bool, str]:
    columns = df.columns
    got = normalized_rows(spark_rows(df))
    want = normalized_rows(duck_rows(con, sql, columns))
    if got == want:
        return True, f"{len(got)} rows"
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:3]
    miss = [r for r in want if r not in gs][:3]
    return False, f"spark {len(got)} rows, sql {len(want)} rows; extra {extra}; missing {miss}"
