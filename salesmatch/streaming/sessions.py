"""Sessions of ticks as a stream: each burst is appended once, when no tick can extend it any more.

A tick counts when it arrives less than the gap plus the allowed lateness after its event
time. That rule looks at one row alone, so the result does not depend on how the input is
cut into micro-batches. A session stays open until arrivals have passed its last tick by
twice the gap plus the lateness: until then a tick may still come that extends it.

Open sessions and the latest arrival are saved per micro-batch under the checkpoint. A
batch reads what the one before it saved, and a replayed batch replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.operators.sessions import as_sessions, in_session_time, joined_spans, session_spans
from salesmatch.operators.windows import duration_us
from salesmatch.sources.sinks import write_table
from salesmatch.sources.ticks import TICK_SCHEMA
from salesmatch.streaming.ticks import read_stream, run_available

SESSION_SCHEMA = "session_start timestamp, session_end timestamp, ticks long, value long"
#: Open sessions, and one row without a session that holds the latest arrival (in microseconds).
OPEN_SCHEMA = "first long, last long, ticks long, value long, clock long"
SPAN = ["first", "last", "ticks", "value"]


def run_session_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    gap: str = "10 seconds",
    lateness: str = "0 seconds",
    disorder: str = "0 seconds",
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream new ticks from ``source`` and append the sessions that close to the folder ``target``.

    A run processes what is available and stops; the next one with the same ``checkpoint``
    goes on from there. Files may bring ticks up to ``disorder`` older than the latest
    arrival seen; one that could belong to a closed session makes the run fail.
    :func:`end_session_stream` closes the rest, :func:`read_sessions` reads the target.
    """
    base, size = checkpoint.rstrip("/"), duration_us(gap)
    for folder, schema in ((target, SESSION_SCHEMA), (f"{base}/ended", "clock long")):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    ended = not spark.read.schema("clock long").parquet(f"{base}/ended").isEmpty()
    allowed = size + duration_us(lateness) + duration_us(disorder)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        found = f"{base}/found/batch_id={batch_id}"
        write_table(session_spans(batch.where(in_session_time(gap, lateness)), gap), found)
        new = spark.read.schema(OPEN_SCHEMA).parquet(found).select(SPAN)
        saved = _open(spark, base, batch_id - 1)
        clock, reached = saved.agg(F.max("clock"), F.max("last")).first()
        earliest = new.agg(F.min("first")).first()[0]
        if earliest is not None and (ended or (clock is not None and earliest + allowed < clock)):
            raise RuntimeError("a tick came after its session had closed")

        latest = batch.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        clock = max([t for t in (clock, latest) if t is not None], default=None)
        # Only new sessions that start near the open ones can join them.
        beyond = F.when(F.col("first") >= F.lit(reached) + size, F.col("first")) if reached is not None else F.col("first")
        spans = saved.where("first is not null").select(SPAN).unionByName(new)
        spans = joined_spans(spans.withColumn("alone", beyond), size, "alone").select(SPAN)
        still_open = F.lit(True) if ended or clock is None else F.col("last") + size + allowed > clock
        write_table(as_sessions(spans.where(~still_open), gap), f"{target.rstrip('/')}/batch_id={batch_id}")
        mark = spark.createDataFrame([(None, None, None, None, clock)], OPEN_SCHEMA)
        left = spans.where(still_open).withColumn("clock", F.lit(clock).cast("long"))
        write_table(left.unionByName(mark), f"{base}/open/batch_id={batch_id}")

    ticks = read_stream(spark, source, TICK_SCHEMA, max_files_per_trigger)
    run_available(ticks.writeStream.foreachBatch(add_batch).option("checkpointLocation", f"{base}/query"))


def _open(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    """What a batch saved; nothing before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], OPEN_SCHEMA)
    return spark.read.schema(OPEN_SCHEMA).parquet(f"{base}/open/batch_id={batch_id}")


def end_session_stream(spark: SparkSession, target: str, checkpoint: str, gap: str = "10 seconds") -> None:
    """Close the sessions that are still open, because no more input will come.

    They are appended as batch -1. May be repeated; a later run that finds a tick in time fails.
    """
    base = checkpoint.rstrip("/")
    spark.createDataFrame([], OPEN_SCHEMA).write.mode("ignore").parquet(f"{base}/open")
    saved = spark.read.schema(f"{OPEN_SCHEMA}, batch_id long").parquet(f"{base}/open")
    last = saved.agg(F.max("batch_id")).first()[0]
    left = saved.where((F.col("batch_id") == F.lit(last)) & F.col("first").isNotNull())
    write_table(as_sessions(left, gap), f"{target.rstrip('/')}/batch_id=-1")
    spark.range(1).select(F.col("id").alias("clock")).write.mode("overwrite").parquet(f"{base}/ended")


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """All sessions appended to ``target`` so far."""
    return spark.read.schema(SESSION_SCHEMA).parquet(target).select("session_start", "session_end", "ticks", "value")
