"""Ticks that may be delivered repeatedly, as a table that holds every tick once.

A copy arrives with the same ``arrived_at`` as its first delivery, so all copies of a
tick belong to one hour of arrival. The table is divided by that hour, and a
micro-batch compares its ticks with the hours it brings, nothing else. Nothing has to be
remembered beside the table, and no tick is lost however late it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.operators.windows import duration_us
from salesmatch.sources.sinks import write_table
from salesmatch.sources.ticks import TICK_SCHEMA
from salesmatch.streaming.ticks import read_stream, run_available

HOUR = duration_us("1 hour")


def run_distinct_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append each tick of ``source`` that the folder ``target`` does not hold yet.

    Rows with one ``tick_id`` are copies, equal in every column. A run processes what is
    available and stops; the next one goes on from ``checkpoint``. A replayed batch
    replaces what it wrote. :func:`read_distinct` reads the table.
    """
    spark.createDataFrame([], TICK_SCHEMA).write.mode("ignore").parquet(target)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        ticks = batch.withColumn("hour", F.coalesce(F.floor(F.unix_micros("arrived_at") / HOUR), F.lit(0)))
        hours = [r.hour for r in ticks.select("hour").distinct().collect()]
        held = spark.read.schema(f"{batch.schema.toDDL()}, batch_id long, hour long").parquet(target)
        held = held.where((F.col("batch_id") < batch_id) & F.col("hour").isin(hours))
        new = ticks.dropDuplicates(["tick_id"]).join(held.select("tick_id", "hour"), ["tick_id", "hour"], "left_anti")
        write_table(new.select(*batch.columns, "hour"), f"{target.rstrip('/')}/batch_id={batch_id}", ["hour"])

    ticks = read_stream(spark, source, TICK_SCHEMA, max_files_per_trigger)
    run_available(ticks.writeStream.foreachBatch(add_batch).option("checkpointLocation", f"{checkpoint.rstrip('/')}/query"))


def read_distinct(spark: SparkSession, target: str) -> DataFrame:
    """All ticks of ``target``, each once."""
    return spark.read.schema(TICK_SCHEMA).parquet(target).select(*TICK_SCHEMA.names)


# The same result in SQL (DuckDB dialect), for tests.
DISTINCT_TICKS_SQL = "SELECT DISTINCT tick_id, value, ts, arrived_at FROM tick_events"
