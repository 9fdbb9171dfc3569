"""Incremental ingestion of sale lines with Structured Streaming.

Each micro-batch of landing rows is parsed once and split into typed sales
and rejected lines. Both are written in one pass into a folder named after the
batch id, replacing that folder: if a batch is replayed after a failure it rewrites
the same folder, so every landing row ends up in exactly one place no matter
how often the job stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmatch.operators.ingest import parse_sales
from salesmatch.operators.staging import STATUS, StagedFeed, with_status
from salesmatch.sources.feeds import LANDING_SCHEMA
from salesmatch.sources.sinks import write_table
from salesmatch.streaming.ticks import read_stream

BATCH_COLUMN = "batch_id"


def run_sales_ingest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append typed sales and rejected lines from the sale landing files at ``source``.

    Files are taken oldest first, so lines are read in load order. The run
    processes what is available and stops; the next run resumes from
    ``checkpoint``. :func:`read_appended` and :func:`read_rejected` read ``target``.
    """
    lines = read_stream(spark, source, LANDING_SCHEMA, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = with_status(parse_sales(batch))
        write_table(rows, f"{target}/{BATCH_COLUMN}={batch_id}", partition_by=[STATUS])

    query = (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _appended(spark: SparkSession, target: str) -> StagedFeed:
    parsed = parse_sales(spark.createDataFrame([], LANDING_SCHEMA))
    return StagedFeed(parsed.feed, target, parsed.columns, with_status(parsed).schema)


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """All typed sales that the stream appended to ``target``."""
    return _appended(spark, target).typed(spark)


def read_rejected(spark: SparkSession, target: str) -> DataFrame:
    """All lines that the stream rejected, with their reasons."""
    return _appended(spark, target).rejected(spark)
