"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets after normalising values: timestamps become
UTC epoch microseconds, floats are rounded, structs and lists become tuples.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

SHOP_TABLES = ["customer_records", "book_orders", "book_export_lines", "country_feed",
               "currency_feed", "town_feed", "column_rules", "join_rules"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    cur = con.execute(sql)
    return [tuple(norm(x) for x in row) for row in cur.fetchall()]


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets; otherwise a short description."""
    a = Counter(spark_rows(df))
    b = Counter(duck_rows(con, sql))
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
