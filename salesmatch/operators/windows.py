"""Event-time tumbling windows over ticks: unit rows, counts and sums.

Windows are half-open ``[window_start, window_start + L)`` and aligned to the
Unix epoch. Bounds are computed with integer arithmetic on microseconds, so
every tick keeps its row (a null ``ts`` gets null bounds) and a batch count
groups by one ``long`` key. Counts and sums are partial aggregates before the
shuffle, so a busy second costs one row per task.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def duration_us(length: str | dt.timedelta | int) -> int:
    """Microseconds in a duration: ``"1 second"``, ``"2 hours"``, a timedelta or an int."""
    if isinstance(length, int):
        return length
    if isinstance(length, dt.timedelta):
        return (length.days * 86_400 + length.seconds) * 1_000_000 + length.microseconds
    total = 0
    parts = re.findall(r"(\d+)\s*([a-z]+?)s?\b", length.strip().lower())
    if not parts:
        raise ValueError(f"not a duration: {length!r}")
    for amount, unit in parts:
        if unit not in _UNITS_US:
            raise ValueError(f"unknown unit {unit!r} in {length!r}")
        total += int(amount) * _UNITS_US[unit]
    return total


def _start_us(ts: Column, length_us: int) -> Column:
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(length_us))


def window_bounds(ts: Column, length: str | dt.timedelta | int) -> tuple[Column, Column]:
    """``window_start`` and ``window_end`` of the window holding ``ts``."""
    n = duration_us(length)
    start = _start_us(ts, n)
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(n))


def unit_rows(ticks: DataFrame) -> DataFrame:
    """Each tick replaced by the constant 1, keeping its event time."""
    return ticks.select("ts", F.lit(1).cast("long").alias("value"))


def tumbling_window(ticks: DataFrame, length: str = "1 second") -> DataFrame:
    """Each tick with the bounds of its window; null ``ts`` gives null bounds."""
    start, end = window_bounds(F.col("ts"), length)
    return ticks.select("tick_id", "ts", start.alias("window_start"), end.alias("window_end"))


def global_count(rows: DataFrame) -> DataFrame:
    """The number of rows as one row ``value``; empty input gives no row."""
    return rows.agg(F.count(F.lit(1)).alias("value")).where(F.col("value") > 0)


def _windowed(ticks: DataFrame, length: str, agg: Column) -> DataFrame:
    n = duration_us(length)
    keyed = ticks.where(F.col("ts").isNotNull()).select(
        _start_us(F.col("ts"), n).alias("_start"), "value"
    )
    out = keyed.groupBy("_start").agg(agg.alias("value"))
    return out.select(
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(n)).alias("window_end"),
        F.col("value").cast("long").alias("value"),
    )


def windowed_count(ticks: DataFrame, length: str = "1 second") -> DataFrame:
    """Rows with a non-null ``ts`` per non-empty window."""
    return _windowed(ticks, length, F.count(F.lit(1)))


def windowed_sum(ticks: DataFrame, length: str = "1 second") -> DataFrame:
    """Sum of ``value`` over rows with a non-null ``ts`` per non-empty window."""
    return _windowed(ticks, length, F.sum("value"))


def on_time(ticks: DataFrame, length: str = "1 second", lateness: str = "0 seconds") -> Column:
    """True for rows that arrive before their window closes (``arrived_at < end + D``)."""
    n, d = duration_us(length), duration_us(lateness)
    close_us = _start_us(F.col("ts"), n) + F.lit(n + d)
    return F.col("ts").isNotNull() & (F.unix_micros("arrived_at") < close_us)


def late_ticks(ticks: DataFrame, length: str = "1 second", lateness: str = "0 seconds") -> DataFrame:
    """Ticks that arrive at or after their window closed, and by how much."""
    n, d = duration_us(length), duration_us(lateness)
    start = _start_us(F.col("ts"), n)
    late_by = F.unix_micros("arrived_at") - (start + F.lit(n + d))
    return ticks.where(F.col("ts").isNotNull() & (late_by >= 0)).select(
        "tick_id",
        "ts",
        "arrived_at",
        F.timestamp_micros(start).alias("window_start"),
        late_by.alias("late_by_us"),
    )


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), for tests, with one-second windows.

SQL_SECOND = "time_bucket(INTERVAL 1 second, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')"

UNIT_ROWS_SQL = "SELECT ts, CAST(1 AS BIGINT) AS value FROM tick_events"

TUMBLING_WINDOW_SQL = f"""SELECT tick_id, ts, {SQL_SECOND} AS window_start,
       {SQL_SECOND} + INTERVAL 1 second AS window_end FROM tick_events"""

GLOBAL_COUNT_SQL = "SELECT count(*) AS value FROM tick_events HAVING count(*) > 0"

WINDOWED_COUNT_SQL = f"""SELECT {SQL_SECOND} AS window_start, {SQL_SECOND} + INTERVAL 1 second AS window_end,
       count(*) AS value FROM tick_events WHERE ts IS NOT NULL GROUP BY 1"""

WINDOWED_SUM_SQL = f"""SELECT {SQL_SECOND} AS window_start, {SQL_SECOND} + INTERVAL 1 second AS window_end,
       CAST(sum(value) AS BIGINT) AS value FROM tick_events WHERE ts IS NOT NULL GROUP BY 1"""

HOURLY_WINDOWED_COUNT_SQL = """SELECT date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 hour AS window_end, count(*) AS value
FROM tick_events WHERE ts IS NOT NULL GROUP BY 1"""

ON_TIME_WINDOWED_COUNT_SQL = f"""SELECT {SQL_SECOND} AS window_start,
       {SQL_SECOND} + INTERVAL 1 second AS window_end, count(*) AS value
FROM tick_events WHERE ts IS NOT NULL AND arrived_at < {SQL_SECOND} + INTERVAL 1 second GROUP BY 1"""

ON_TIME_WINDOWED_SUM_SQL = f"""SELECT {SQL_SECOND} AS window_start,
       {SQL_SECOND} + INTERVAL 1 second AS window_end, CAST(sum(value) AS BIGINT) AS value
FROM tick_events WHERE ts IS NOT NULL AND arrived_at < {SQL_SECOND} + INTERVAL 1 second GROUP BY 1"""

LATE_TICKS_SQL = f"""SELECT tick_id, ts, arrived_at, {SQL_SECOND} AS window_start,
       epoch_us(arrived_at) - epoch_us({SQL_SECOND} + INTERVAL 1 second) AS late_by_us
FROM tick_events WHERE ts IS NOT NULL AND arrived_at >= {SQL_SECOND} + INTERVAL 1 second"""
