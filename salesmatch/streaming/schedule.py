"""Scheduled streaming counts: runs at a fixed period that share progress and open windows.

Each run reads the ticks that landed since the run before, adds them to the open
windows, and closes the windows whose time is up (``window_end`` plus the allowed
lateness). A window stays open from run to run until then, and is emitted once.

Counts are saved in a folder per run and batch, divided by the run that will close
them, so a run reads what it closes and nothing else. Every write replaces what a
stopped attempt of the same run or batch left behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.operators.windows import SQL_SECOND, duration_us, on_time, window_bounds
from salesmatch.sources.sinks import write_table
from salesmatch.sources.ticks import TICK_SCHEMA
from salesmatch.streaming.ticks import read_stream, run_available

OPEN_SCHEMA = "window_start timestamp, counted long, late long, undated long, run long, batch long, closes long"
RUN_SCHEMA = (
    "run_end timestamp, ticks_read long, ticks_late long, ticks_undated long, windows_closed long, ticks_counted long"
)


def _run_after(at: Column, period: str) -> Column:
    """End (in microseconds) of the run that covers the time ``at``; a run's end belongs to the next."""
    us = F.unix_micros(at)
    return us - F.pmod(us, F.lit(duration_us(period))) + F.lit(duration_us(period))


def _closing_run(length: str, lateness: str, period: str) -> Column:
    """End of the run that closes an on-time tick's window; null for other ticks."""
    last_moment = F.timestamp_micros(F.unix_micros(window_bounds(F.col("ts"), length)[1]) + F.lit(duration_us(lateness) - 1))
    return _run_after(last_moment, period)


def run_scheduled_count(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    run_end: int,
    period: str = "1 hour",
    length: str = "1 second",
    lateness: str = "5 minutes",
) -> None:
    """The run that ends at ``run_end`` (microseconds since the epoch, a multiple of ``period``).

    Reads the new files of ``source``, and writes the windows it closes to
    ``target``/windows and one row on itself to ``target``/runs. A tick must land in
    the run that covers its arrival; one from another run makes this one fail, since
    its window may be closed. A run that stopped half-way is started again with the
    same ``run_end`` before the next one.
    """
    opened = f"{checkpoint.rstrip('/')}/open"
    spark.createDataFrame([], OPEN_SCHEMA).write.mode("ignore").parquet(opened)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        in_run = F.assert_true(_run_after(F.col("arrived_at"), period) == run_end, "a tick arrived outside this run")
        counted = on_time(batch, length, lateness)
        ticks = batch.where(in_run.isNull()).select(
            F.when(counted, window_bounds(F.col("ts"), length)[0]).alias("window_start"),
            F.when(counted, _closing_run(length, lateness, period)).alias("closes"),
            counted.alias("counted"),
            F.isnull("ts").alias("undated"),
        )
        windows = ticks.groupBy("closes", "window_start").agg(
            F.count_if("counted").alias("counted"),
            F.count_if(~F.col("counted") & ~F.col("undated")).alias("late"),
            F.count_if("undated").alias("undated"),
        )
        write_table(windows.repartition("closes"), f"{opened}/run={run_end}/batch={batch_id}", ["closes"])

    ticks = read_stream(spark, source, TICK_SCHEMA)
    run_available(ticks.writeStream.foreachBatch(add_batch).option("checkpointLocation", f"{checkpoint.rstrip('/')}/query"))

    saved = spark.read.schema(OPEN_SCHEMA).parquet(opened)
    closed = saved.where(F.col("closes") == run_end).groupBy("window_start").agg(F.sum("counted").alias("value"))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(duration_us(length)))
    windows = f"{target.rstrip('/')}/windows/run={run_end}"
    write_table(closed.select("window_start", end.alias("window_end"), "value"), windows)

    zero = F.lit(0)
    read = saved.where(F.col("run") == run_end).select(F.expr("counted + late + undated"), "late", "undated", zero, zero)
    emitted = spark.read.schema("value long").parquet(windows).select(zero, zero, zero, F.lit(1), "value")
    names = [part.split()[0] for part in RUN_SCHEMA.split(", ")[1:]]
    sums = read.unionAll(emitted).toDF(*names).agg(*[F.coalesce(F.sum(n), zero).cast("long").alias(n) for n in names])
    write_table(sums.select(F.timestamp_micros(F.lit(run_end)).alias("run_end"), *names), f"{target.rstrip('/')}/runs/run={run_end}")


def replay_schedule(
    spark: SparkSession,
    ticks: DataFrame,
    folder: str,
    period: str = "1 hour",
    length: str = "1 second",
    lateness: str = "5 minutes",
) -> DataFrame:
    """Catch up on a stored tick table: land each period's ticks and run the schedule over them.

    Returns one row per run that read a tick or closed a window. All files go to
    ``folder``, which must be new. Periods in which nothing happens are skipped. The
    table is divided by period once, so each run reads its own ticks and no others.
    """
    arrived = _run_after(F.col("arrived_at"), period)
    closes = F.when(on_time(ticks, length, lateness), _closing_run(length, lateness, period))
    due = ticks.select(F.explode(F.array(arrived, closes)).alias("run")).where("run is not null").distinct()
    divided = ticks.withColumn("run", arrived).where("run is not null")
    write_table(divided.hint("rebalance", "run"), f"{folder}/periods", ["run"])
    periods = spark.read.schema(divided.schema).parquet(f"{folder}/periods")
    for (run_end,) in sorted(due.collect()):  # one value per period
        write_table(periods.where(F.col("run") == run_end).drop("run"), f"{folder}/landed", mode="append")
        run_scheduled_count(spark, f"{folder}/landed", f"{folder}/counts", f"{folder}/progress", run_end, period, length, lateness)
    spark.createDataFrame([], RUN_SCHEMA).write.mode("ignore").parquet(f"{folder}/counts/runs")
    return spark.read.schema(RUN_SCHEMA).parquet(f"{folder}/counts/runs").drop("run")


# The same result in SQL (DuckDB dialect), for tests: hourly runs, one-second windows, five minutes' lateness.
SCHEDULED_TICK_COUNTS_SQL = f"""WITH ticks AS (
    SELECT ts, arrived_at, {SQL_SECOND} + INTERVAL 301 second AS closes FROM tick_events
), events AS (
    SELECT arrived_at AS moment, 1 AS n_read, CAST(arrived_at >= closes AS INT) AS late, CAST(ts IS NULL AS INT) AS undated,
           0 AS closed, 0 AS counted FROM ticks
    UNION ALL
    SELECT closes - INTERVAL 1 microsecond, 0, 0, 0, 1, count(*) FROM ticks WHERE arrived_at < closes GROUP BY closes
)
SELECT time_bucket(INTERVAL 1 hour, moment, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 hour AS run_end,
       CAST(sum(n_read) AS BIGINT) AS ticks_read, CAST(coalesce(sum(late), 0) AS BIGINT) AS ticks_late,
       CAST(sum(undated) AS BIGINT) AS ticks_undated, CAST(sum(closed) AS BIGINT) AS windows_closed,
       CAST(sum(counted) AS BIGINT) AS ticks_counted
FROM events GROUP BY 1"""
