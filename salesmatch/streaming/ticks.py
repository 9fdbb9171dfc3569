"""Structured Streaming counts and sums of ticks per event-time window.

A tick is on time when it arrives before its window's end plus the allowed
lateness ``D`` (``arrived_at < window_end + D``). That rule looks at one row
alone, so the result does not depend on how the input is cut into micro-batches.

A window is open until arrivals have passed its end plus ``D``. It is then appended
to the target, once. Open windows and the latest arrival are saved per micro-batch
under the checkpoint; a batch reads what the one before it saved and nothing older,
and a replayed batch replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmatch.operators.windows import duration_us, on_time, window_bounds, windowed_count
from salesmatch.sources.sinks import write_table
from salesmatch.sources.ticks import TICK_SCHEMA

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, value long"
#: Open windows by start, and one row without a start; each holds the latest arrival so far (both in microseconds).
OPEN_SCHEMA = "start long, value long, clock long"


def stream_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A folder or a glob is returned unchanged. A single table file (named
    ``*.parquet``) becomes a glob matching only that file, since the source
    reads folders.
    """
    base = path.rstrip("/")
    if any(ch in base for ch in "*?[{") or not base.endswith(".parquet"):
        return base
    return f"{base[:-1]}[{base[-1]}]"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files under ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def run_available(query_builder) -> None:
    """Run a stream over what is available, then stop; a failure is raised."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_windowed_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    agg: str = "count",
    length: str = "1 second",
    lateness: str = "0 seconds",
    disorder: str = "0 seconds",
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream new ticks from ``source`` and append the windows that close to the folder ``target``.

    A window's value is its number of on-time ticks, or the sum of their values. A
    run processes what is available and stops; the next one with the same
    ``checkpoint`` goes on from there, with the windows still open. Files may bring
    ticks up to ``disorder`` older than the latest arrival seen. An on-time tick
    that comes later still, for a window already closed, makes the run fail.
    :func:`end_windowed_stream` closes the rest, :func:`read_windows` reads the target.
    """
    if agg not in ("count", "sum"):
        raise ValueError("agg must be 'count' or 'sum'")
    base, added = checkpoint.rstrip("/"), F.count(F.lit(1)) if agg == "count" else F.sum("value")
    for folder, schema in ((target, WINDOW_SCHEMA), (f"{base}/ended", "clock long")):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    ended = not spark.read.schema("clock long").parquet(f"{base}/ended").isEmpty()
    size = duration_us(length)
    wait = F.lit(size + duration_us(lateness) + duration_us(disorder))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        start = F.when(on_time(batch, length, lateness), F.unix_micros(window_bounds(F.col("ts"), length)[0]))
        found = batch.groupBy(start.alias("start")).agg(added.alias("value"), F.max(F.unix_micros("arrived_at")).alias("clock"))
        write_table(found, f"{base}/found/batch_id={batch_id}")
        found = spark.read.schema(OPEN_SCHEMA).parquet(f"{base}/found/batch_id={batch_id}")
        saved = found.limit(0)
        if batch_id:
            saved = spark.read.schema(OPEN_SCHEMA).parquet(f"{base}/open/batch_id={batch_id - 1}")
        before = saved.agg(F.max("clock")).first()[0]
        closed = F.lit(True) if ended else F.col("start") + wait <= F.lit(before)
        if not found.where("start is not null").where(closed).isEmpty():
            raise RuntimeError("an on-time tick came after its window had closed")

        now = F.lit(max([t for t in (before, found.agg(F.max("clock")).first()[0]) if t is not None], default=None)).cast("long")
        windows = saved.unionAll(found).where("start is not null").groupBy("start").agg(F.sum("value").alias("value"))
        # After the end, open windows are in the target already.
        still_open = F.lit(True) if ended else F.coalesce(F.col("start") + wait > now, F.lit(True))
        _append_windows(windows.where(~still_open), size, f"{target.rstrip('/')}/batch_id={batch_id}")
        clock = spark.range(1).select(F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("value"), now.alias("clock"))
        write_table(windows.where(still_open).select("start", "value", now.alias("clock")).unionAll(clock), f"{base}/open/batch_id={batch_id}")

    ticks = read_stream(spark, source, TICK_SCHEMA, max_files_per_trigger)
    run_available(ticks.writeStream.foreachBatch(add_batch).option("checkpointLocation", f"{base}/query"))


def _append_windows(windows: DataFrame, size: int, folder: str) -> None:
    """Write closed windows to their own ``folder`` of the target."""
    start, end = F.timestamp_micros("start"), F.timestamp_micros(F.col("start") + F.lit(size))
    write_table(windows.select(start.alias("window_start"), end.alias("window_end"), "value"), folder)


def end_windowed_stream(spark: SparkSession, target: str, checkpoint: str, length: str = "1 second") -> None:
    """Close the windows that are still open, because no more input will come.

    They are appended as batch -1. May be repeated; a later run that finds an on-time tick fails.
    """
    base = checkpoint.rstrip("/")
    spark.createDataFrame([], OPEN_SCHEMA).write.mode("ignore").parquet(f"{base}/open")
    saved = spark.read.schema(f"{OPEN_SCHEMA}, batch_id long").parquet(f"{base}/open")
    last = saved.agg(F.max("batch_id")).first()[0]
    left = saved.where(F.col("batch_id") == F.lit(last)).where("start is not null")
    _append_windows(left, duration_us(length), f"{target.rstrip('/')}/batch_id=-1")
    spark.range(1).select(F.col("id").alias("clock")).write.mode("overwrite").parquet(f"{base}/ended")


def read_windows(spark: SparkSession, target: str) -> DataFrame:
    """All windows appended to ``target`` so far."""
    return spark.read.schema(WINDOW_SCHEMA).parquet(target).select("window_start", "window_end", "value")


def running_window_counts(ticks: DataFrame, length: str = "1 second") -> DataFrame:
    """Per window, the count of all ticks with a non-null ``ts`` seen so far.

    The batch count itself, applied to a stream: with output mode
    ``complete`` Spark keeps one count per window in its state store.
    """
    return windowed_count(ticks, length)


def run_windowed_complete_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    length: str = "1 second",
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream ticks and replace ``target`` with the full window counts after each batch.

    No tick is ever dropped for lateness: late ticks update their window's
    count in the next replacement. State holds one row per window, so it
    grows with the time span, not with the number of ticks.
    """
    counts = running_window_counts(read_stream(spark, source, TICK_SCHEMA, max_files_per_trigger), length)

    def replace(batch: DataFrame, epoch: int) -> None:
        write_table(batch, target, mode="overwrite")

    run_available(
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
    )


__all__ = [
    "end_windowed_stream",
    "read_stream",
    "read_windows",
    "run_available",
    "run_windowed_complete_stream",
    "run_windowed_stream",
    "running_window_counts",
    "stream_path",
]

