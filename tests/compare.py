"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import os

import duckdb

from dinerlake.schemas import TABLES

ALL_TABLES = tuple(TABLES)


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return f"{value:.2f}" if value == value.quantize(decimal.Decimal("0.01")) else str(value.normalize())
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        if hasattr(value, "__fields__"):
            return tuple(norm(v) for v in value)
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df):
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(root: str, sql: str, tables=ALL_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        if os.path.exists(f"{root}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(norm(v) for v in row) for row in rows), key=repr)


def assert_same(df, root: str, sql: str):
    got = spark_rows(df)
    want = duck_rows(root, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for a, b in zip(got, want):
        assert a == b, f"\nspark: {a}\nsql:   {b}"


__all__ = ["assert_same", "duck_rows", "spark_rows"]
