"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "app_log",
    "binlog",
    "canal_batch",
    "order_info",
    "order_detail",
    "user_info",
    "base_province",
    "base_category3",
    "base_trademark",
    "spu_info",
    "sku_info",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of_spark(df) -> list:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def columns_of_duck(con, sql: str) -> list:
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def assert_same(spark_rows, duck_rows, name=""):
    if spark_rows == duck_rows:
        return
    s, d = set(spark_rows), set(duck_rows)
    only_s = [r for r in spark_rows if r not in d][:5]
    only_d = [r for r in duck_rows if r not in s][:5]
    raise AssertionError(
        f"{name}: {len(spark_rows)} spark rows vs {len(duck_rows)} duckdb rows\n"
        f"only in spark: {only_s}\nonly in duckdb: {only_d}"
    )
