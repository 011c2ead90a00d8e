"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("checkins", "osm_polygons", "friends")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value, digits: int = 6):
    """A hashable, rounding-tolerant form of a Spark or DuckDB value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, normalise(v, digits)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalise(v, digits)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row) for row in rows)


def diff(spark_rows, duck_rows, digits: int = 6, show: int = 5) -> str:
    a, b = multiset(spark_rows, digits), multiset(duck_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).items())[:show]
    only_b = list((b - a).items())[:show]
    return (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in duckdb: {only_b}"
    )
