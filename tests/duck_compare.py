"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["trade_orders", "order_exports", "quote_sheet_rows", "price_targets"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A zone with a half-hour offset, so a statement that depends on the session zone shows up.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_cell(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_cell(v) for v in row) for row in con.execute(sql).fetchall())


def difference(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_spark = list((spark_rows - duck_rows).elements())[:limit]
    only_duck = list((duck_rows - spark_rows).elements())[:limit]
    return f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"
