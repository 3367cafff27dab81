"""Comparing a Spark result with DuckDB reference SQL as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("issues", "issue_history", "status_matrix", "projects", "roster", "members", "dept_order")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_value(v) for v in row) for row in rows)


def compare(spark_df, con, sql: str, limit: int = 5) -> tuple[bool, str]:
    """(equal, message) for the Spark DataFrame against the SQL result."""
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    expected = normalised(cursor.fetchall())
    if list(spark_df.columns) != names:
        return False, f"columns differ: spark {spark_df.columns} vs sql {names}"
    actual = normalised(spark_df.collect())
    if actual == expected:
        return True, f"{sum(actual.values())} rows equal"
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return False, (
        f"spark {sum(actual.values())} rows, sql {sum(expected.values())} rows; "
        f"missing from spark {missing}; extra in spark {extra}"
    )
