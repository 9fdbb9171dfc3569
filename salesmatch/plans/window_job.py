"""Batch job: count ticks per event-time window into a target table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from salesmatch.operators.windows import windowed_count
from salesmatch.sources.sinks import write_table
from salesmatch.sources.ticks import read_ticks


def run_windowed_count_job(
    spark: SparkSession, ticks: str, target: str, length: str = "1 second"
) -> str:
    """Count the ticks at ``ticks`` per window of ``length`` and replace ``target``.

    ``target`` is a folder or a catalog table; it is created when missing
    and its contents are replaced once per run, never appended to.
    """
    write_table(windowed_count(read_ticks(spark, ticks), length), target, mode="overwrite")
    return target
