"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = ("raw_orders", "raw_order_items", "raw_delivery_logs", "raw_customers")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False):
    """Rows only in Spark, rows only in DuckDB, and whether columns agree."""
    got = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    want = rel.fetchall()
    cols_ok = list(spark_df.columns) == list(rel.columns)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
        return ([r for r, s in zip(g, w) if r != s], [s for r, s in zip(g, w) if r != s],
                cols_ok and len(g) == len(w))
    g, w = normalise(got), normalise(want)
    from collections import Counter
    cg, cw = Counter(g), Counter(w)
    return list((cg - cw).elements()), list((cw - cg).elements()), cols_ok
