"""Landing tables of raw feed lines.

Every feed lands as one row per delivered text line: ``line_id`` (unique in
its table), ``src_file``, the 1-based ``line_no``, the raw ``line`` and
``loaded_at``, the load time of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The five feeds of the sales report, by landing table name.
COUNTRY_FEED = "country_feed"
CUSTOMER_FEED = "customer_feed"
SALE_FEED = "sale_feed"
STORE_FEED = "store_feed"
DISCOUNT_FEED = "discount_feed"
FEEDS = (COUNTRY_FEED, CUSTOMER_FEED, SALE_FEED, STORE_FEED, DISCOUNT_FEED)


#: Session setting: deal landing lines out over this many partitions before parsing them.
PARSE_PARTITIONS = "spark.salesmatch.parsePartitions"


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing table stored as Parquet, with its declared schema.

    Lines are parsed in the splits they are read in, without a shuffle. Files
    with a single large row group cannot be split; for such deliveries, the
    session setting ``spark.salesmatch.parsePartitions`` deals the lines out
    by a hash of ``line_id`` first.
    """
    df = spark.read.schema(LANDING_SCHEMA).parquet(path)
    partitions = spark.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions), "line_id") if partitions else df


def lines_from_text(spark: SparkSession, path: str, first_id: int = 0) -> DataFrame:
    """Land delimited text files as a landing table.

    Each text line becomes a row; ``loaded_at`` is the file's modification
    time. ``line_id`` is unique and rises from ``first_id`` with gaps; to append
    a later delivery, pass one more than the table's largest id. Large files are read as many splits; a line's number is its
    position within its split plus the lines of the file's earlier splits.
    Only one row per split is aggregated and ordered, never a whole file.
    """
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.monotonically_increasing_id().alias("pos"),
    )
    splits = raw.groupBy("src_file", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos")
    )
    earlier = Window.partitionBy("src_file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "src_file",
        "block",
        "first_pos",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
    )
    numbered = raw.join(offsets, ["src_file", "block"]).withColumn(
        "line_no", (F.col("before") + F.col("pos") - F.col("first_pos") + 1).cast("int")
    )
    return numbered.select(
        (F.col("pos") + F.lit(first_id)).alias("line_id"),
        "src_file",
        "line_no",
        "line",
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )
