"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of the folder as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    """A comparable, hashable form of a collected value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, _dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in records)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Whether the Spark rows equal the SQL rows as multisets, with a short report."""
    got = rows_of(spark_df.collect())
    relation = con.sql(sql)
    expected = rows_of(relation.fetchall())
    if got == expected:
        return True, f"{sum(got.values())} rows equal"
    only_spark = list((got - expected).items())[:3]
    only_sql = list((expected - got).items())[:3]
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(expected.values())} rows; "
        f"only in spark: {only_spark}; only in sql: {only_sql}"
    )
