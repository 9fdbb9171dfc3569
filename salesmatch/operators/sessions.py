"""Sessions: bursts of ticks in which each tick comes less than a gap after the one before.

Ticks of one gap-sized cell of time always share a session, so they are first added up
per cell, before the shuffle. Cells are then joined within long stretches of time, and
only the sessions that touch the edge of a stretch are compared across stretches. The
work after the first sum grows with the time covered, not with the ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmatch.operators.windows import duration_us

CELLS_PER_STRETCH = 10_000


def in_session_time(gap: str, lateness: str = "0 seconds") -> Column:
    """True for ticks that arrive less than the gap plus the allowed lateness after their event time."""
    return F.unix_micros("arrived_at") < F.unix_micros("ts") + F.lit(duration_us(gap) + duration_us(lateness))


def joined_spans(spans: DataFrame, gap_us: int, within: str) -> DataFrame:
    """Spans (first, last, ticks, value) with one value of ``within``, joined where less than the gap lies between them."""
    order = Window.partitionBy(within).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") - reached >= gap_us, F.lit(True)).cast("int")
    number = F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        spans.withColumn("starts", starts)
        .withColumn("number", number)
        .groupBy(within, "number")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("ticks").alias("ticks"), F.sum("value").alias("value"))
        .drop("number")
    )


def session_spans(ticks: DataFrame, gap: str) -> DataFrame:
    """The sessions of all ticks with a ``ts``: first and last event time (microseconds), ticks and sum of values."""
    size = duration_us(gap)
    stretch = size * CELLS_PER_STRETCH
    us = F.unix_micros("ts")
    cells = ticks.where("ts is not null").groupBy((us - F.pmod(us, F.lit(size))).alias("cell")).agg(
        F.min(us).alias("first"), F.max(us).alias("last"), F.count(F.lit(1)).alias("ticks"), F.sum("value").alias("value")
    )
    parts = joined_spans(cells.withColumn("stretch", F.col("cell") - F.pmod("cell", F.lit(stretch))), size, "stretch")
    inside = (F.col("first") >= F.col("stretch") + size) & (F.col("last") < F.col("stretch") + stretch - size)
    # Sessions inside a stretch stay alone; those at an edge, at most two a stretch, share the null group.
    return joined_spans(parts.withColumn("alone", F.when(inside, F.col("first"))), size, "alone").drop("alone")


def as_sessions(spans: DataFrame, gap: str) -> DataFrame:
    """Spans as half-open sessions, which end one gap after their last tick."""
    end = F.timestamp_micros(F.col("last") + F.lit(duration_us(gap)))
    return spans.select(F.timestamp_micros("first").alias("session_start"), end.alias("session_end"), "ticks", "value")


def tick_sessions(ticks: DataFrame, gap: str = "10 seconds") -> DataFrame:
    """One row per session: start, end, number of ticks and sum of their values."""
    return as_sessions(session_spans(ticks, gap), gap)


# The sessions of ticks that arrive in time, in SQL (DuckDB dialect), for tests, with a gap of ten seconds.
TICK_SESSIONS_SQL = """WITH marked AS (
  SELECT ts, value, coalesce(ts - lag(ts) OVER (ORDER BY ts) >= INTERVAL 10 second, true) AS starts
  FROM tick_events WHERE arrived_at < ts + INTERVAL 10 second
), numbered AS (
  SELECT ts, value, sum(CAST(starts AS INT)) OVER (ORDER BY ts) AS number FROM marked
)
SELECT min(ts) AS session_start, max(ts) + INTERVAL 10 second AS session_end, count(*) AS ticks,
       CAST(sum(value) AS BIGINT) AS value
FROM numbered GROUP BY number"""
