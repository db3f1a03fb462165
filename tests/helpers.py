"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def duck(lake: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{lake}/{t}.parquet'")
    return con


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


LAKE_TABLES = ["raw_readings", "landing_files", "staged_readings", "sensor_readings",
               "customers", "score_requests", "score_replies"]
