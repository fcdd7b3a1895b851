"""Comparing Spark results with rows computed another way."""

from __future__ import annotations

import decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ("accounts", "load_batches", "batch_rows", "layouts", "events",
          "orders", "lineitem")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=repr)
    con.close()
    return names, out
