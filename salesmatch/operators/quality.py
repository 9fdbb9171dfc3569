"""Data-quality checks that guard the sales report.

The report needs unique lookup keys (country code, store id, currency) among
accepted lines and unique match keys within a region. Catalyst prunes unused
assertion columns, so the checks run as their own bounded actions: at most a
few offending rows are fetched, never the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FeedValidationError(ValueError):
    """Raised when input lines would make a run produce a wrong report."""


def repeated_keys(df: DataFrame, key: str, kind: str, scope: str | None = None) -> DataFrame:
    """Keys occurring on more than one row of ``df``, as ``kind, scope, key, n``.

    With ``scope`` the keys are counted per value of that column. Counting
    is a partial aggregate before the shuffle, so a hot key costs one row
    per task.
    """
    group = [scope, key] if scope else [key]
    counted = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return counted.select(
        F.lit(kind).alias("kind"),
        (F.col(scope) if scope else F.lit(None)).cast("string").alias("scope"),
        F.col(key).alias("key"),
        F.col("n").cast("long").alias("n"),
    )


def duplicate_keys(
    countries: DataFrame,
    stores: DataFrame,
    discounts: DataFrame,
    routed: DataFrame,
) -> DataFrame:
    """Keys that must be unique for the report but repeat.

    Lookup codes are counted among accepted lines (scope null); match keys
    are counted per region among routed customers (scope is the region).
    An empty result means the report may run.
    """
    return (
        repeated_keys(countries, "country_code", "country_code")
        .unionByName(repeated_keys(stores, "store_id", "store_id"))
        .unionByName(repeated_keys(discounts, "currency_code", "currency_code"))
        .unionByName(repeated_keys(routed, "match_key", "match_key", scope="region"))
    )


def require_empty(df: DataFrame, what: str, show: int = 5) -> None:
    """Raise :class:`FeedValidationError` when ``df`` has any row.

    Only ``show`` rows are fetched to describe the failure.
    """
    rows = df.limit(show).collect()
    if rows:
        sample = "; ".join(str(r.asDict()) for r in rows)
        raise FeedValidationError(f"{what}: {sample}")


def require_unique(df: DataFrame, key: str, kind: str) -> None:
    """Raise when ``key`` repeats among the rows of ``df``."""
    require_empty(repeated_keys(df, key, kind), f"repeated {kind}")
