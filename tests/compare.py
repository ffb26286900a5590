"""Order-insensitive comparison of Spark results with rows from another engine."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

RAW_TABLES = ("business_listings", "review_posts", "reviewer_profiles", "state_lookup")


def normalise(value, digits: int = 9):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, digits)) for k, v in value.items()))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def as_bag(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(normalise(v, digits) for v in r) for r in rows), key=_sort_key)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
