"""Tables of a folder, and staged intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmatch.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: later steps and lost executors read the files instead of
    recomputing what made them.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
