"""Compare a Spark DataFrame with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

from roadledger.sources.tables import SCHEMAS


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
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
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall())


def assert_same_rows(df, con, sql: str, columns_of_sql=None) -> int:
    """Assert equal multisets of rows; return the row count."""
    got = rows_of_spark(df)
    rel = con.sql(sql)
    assert list(df.columns) == list(columns_of_sql or rel.columns), (df.columns, rel.columns)
    want = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
    return sum(got.values())
