"""Every job that plain SQL can state returns the same rows as its reference SQL."""

from __future__ import annotations

import os
import time

import pytest

from procura.operators.sql import reference_sql
from procura.plans import jobs

from .helpers import duckdb_rows, normalise, spark_rows

SQL = reference_sql()


@pytest.fixture(scope="module", autouse=True)
def utc_clock():
    # Spark hands timestamps to Python in the process's local zone; compare in UTC.
    previous = os.environ.get("TZ")
    os.environ["TZ"] = "UTC"
    time.tzset()
    yield
    if previous is None:
        os.environ.pop("TZ", None)
    else:
        os.environ["TZ"] = previous
    time.tzset()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    columns, want = duckdb_rows(small, SQL[name])
    assert df.columns == columns
    got = spark_rows(df)
    assert got == want, f"only in Spark: {list(got - want)[:3]}; only in SQL: {list(want - got)[:3]}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    _, want = duckdb_rows(odd, SQL[name])
    assert spark_rows(df) == want


def test_normalise_is_type_stable():
    import datetime as dt
    import decimal

    assert normalise(decimal.Decimal("1.50")) == normalise(1.5)
    assert normalise(dt.datetime(2026, 6, 30, 8)) == "2026-06-30T08:00:00"
