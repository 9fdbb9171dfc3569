"""Helpers to compare Spark results with the same results computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

LANDING_TABLES = (
    "country_feed",
    "customer_feed",
    "sale_feed",
    "store_feed",
    "discount_feed",
    "tick_events",
    "till_feed",
)


def normalize(value):
    """A hashable, order-insensitive-where-needed form of a result value."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        # Sums of many doubles differ in their last digits with the order of adding.
        return float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "NaN"
    if isinstance(value, int):
        return value
    if isinstance(value, dict):
        return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        # Structs: DuckDB returns dicts, Spark returns Rows; compare both by field.
        return normalize(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(r) for r in rel.fetchall()]


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def compare(df, sql: str, folder: str) -> tuple[bool, str]:
    """Compare a Spark DataFrame with SQL run by DuckDB over ``folder``."""
    cols, expected = duckdb_rows(sql, folder)
    if list(df.columns) != cols:
        return False, f"columns differ: spark {df.columns} duckdb {cols}"
    got = as_multiset(df.collect())
    want = as_multiset(expected)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, (
        f"spark {sum(got.values())} rows, duckdb {sum(want.values())};"
        f" only in spark {extra}; only in duckdb {missing}"
    )
