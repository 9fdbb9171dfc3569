"""Writing results to tables or Parquet folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def write_table(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` to ``target``, replacing its contents by default.

    ``target`` is a folder path (written as Parquet) or a catalog table name
    (created when missing). With ``partition_by`` the output is split into
    one folder per value, so readers of one region or day prune the rest.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if _is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)


def read_table(spark, target: str) -> DataFrame:
    """Read back a target written by :func:`write_table`."""
    if _is_path(target):
        return spark.read.parquet(target)
    return spark.read.table(target)
