"""Small helpers for building feed tables and comparing results in tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

from wardbook import schema
from wardbook.config import REQUEST_TABLES, TABLES

T0 = dt.datetime(2020, 1, 1, 8, 0, 0)


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return float(v)
    return v


def rows_of(records) -> list:
    out = [tuple(norm_value(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duckdb_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    for t in (*TABLES, *REQUEST_TABLES, "doctor_archive"):
        if not Path(f"{folder}/{t}.parquet").exists():
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return rows_of(con.execute(sql).fetchall())


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write {table: list of row tuples} as <folder>/<table>.parquet with the
    declared schemas; tables not given are written empty."""
    for t in TABLES:
        spark.createDataFrame(tables.get(t, []), schema.FEED[t]).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    for t in REQUEST_TABLES:
        spark.createDataFrame(tables.get(t, []), schema.REQUESTS[t]).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return folder
