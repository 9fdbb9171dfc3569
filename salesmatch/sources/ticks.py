"""Timed tick events: the landing table and a deterministic sequence source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TICK_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Read a tick table stored as Parquet, with its declared schema."""
    return spark.read.schema(TICK_SCHEMA).parquet(path)


def sequence_source(
    spark: SparkSession,
    start: int = 0,
    end: int = 1000,
    rate: int = 4,
    duration_s: float = 20.0,
    origin: dt.datetime = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Integers ``start, start+1, ...`` stamped as if produced at ``rate`` per second.

    Produces ``min(end - start, rate * duration_s)`` rows with
    ``ts = origin + (value - start) / rate`` seconds; ``arrived_at`` equals
    ``ts``. This replaces a wall-clock generator with a repeatable table, so
    counts per window do not depend on timing.
    """
    n = max(0, min(end - start, int(rate * duration_s)))
    origin_us = int(origin.timestamp() * 1_000_000)
    step_us = 1_000_000 // rate if 1_000_000 % rate == 0 else None
    ids = spark.range(start, start + n)
    offset = (F.col("id") - F.lit(start)) * (
        F.lit(step_us) if step_us is not None else F.lit(1_000_000.0 / rate)
    )
    ts = F.timestamp_micros((F.lit(origin_us) + offset).cast("long"))
    return ids.select(
        F.col("id").alias("tick_id"),
        F.col("id").alias("value"),
        ts.alias("ts"),
        ts.alias("arrived_at"),
    )


def sequence_stream(
    spark: SparkSession,
    start: int = 0,
    end: int = 1000,
    rate: int = 4,
    duration_s: float = 20.0,
    origin: dt.datetime = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """The rows of :func:`sequence_source` as a stream, ``rate`` rows per micro-batch.

    Built on the ``rate-micro-batch`` source. Event times come from each
    row's value, as in the batch form, so they do not depend on when batches
    run. The stream keeps running after the last row; the caller stops it.
    """
    n = max(0, min(end - start, int(rate * duration_s)))
    origin_us = int(origin.timestamp() * 1_000_000)
    raw = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(rate))
        .option("advanceMillisPerBatch", "1000")
        .option("startTimestamp", str(origin_us // 1000))
        .load()
    )
    ts = F.timestamp_micros(
        (F.lit(origin_us) + F.col("value") * F.lit(1_000_000.0 / rate)).cast("long")
    )
    return raw.where(F.col("value") < F.lit(n)).select(
        (F.col("value") + F.lit(start)).alias("tick_id"),
        (F.col("value") + F.lit(start)).alias("value"),
        ts.alias("ts"),
        ts.alias("arrived_at"),
    )
