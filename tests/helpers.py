"""Comparison of Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(sorted((k, normalise(v)) for k, v in value.asDict().items()))
    return value


def spark_rows(df: DataFrame) -> Counter:
    """Rows of ``df``; timestamps come back in the session's UTC zone."""
    spark = df.sparkSession
    df = df.select([c for c in df.columns])
    out = Counter()
    for row in df.toLocalIterator():
        out[tuple(normalise(v) for v in row)] += 1
    del spark
    return out


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(normalise(v) for v in row) for row in rel.fetchall())
