"""Audits of feed deliveries: lines sent more than once, and files loaded late.

Both work on landing rows. Repeated lines are grouped by a hash of their text
and length, so the shuffle carries small fixed-size rows rather than the
lines themselves (sale lines carry notes of thousands of characters); only
the repeated groups fetch their text back. Late files are found per file, in
windows over the files of one load day; only one row per load day is compared
across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmatch.operators.ingest import SQL_BUSINESS_DAY
from salesmatch.operators.sales_figures import business_day
from salesmatch.session import ensure_checkpoint_dir


def repeated_lines(landing: DataFrame) -> DataFrame:
    """Line texts landed more than once, with how often, in how many files and when.

    Every delivery counts, in one file or across files. The first delivery
    is the one with the smallest ``line_id``.
    """
    keyed = landing.select(
        F.sha2("line", 256).alias("line_hash"),
        F.length("line").alias("n_chars"),
        "line_id",
        "src_file",
        "loaded_at",
    )
    per_file = keyed.groupBy("line_hash", "n_chars", "src_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("line_id").alias("first_line_id"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    groups = (
        per_file.groupBy("line_hash", "n_chars")
        .agg(
            F.sum("n").alias("deliveries"),
            F.count(F.lit(1)).alias("files"),
            F.min("first_line_id").alias("first_line_id"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("deliveries") > 1)
    )
    # The repeated groups are small next to the lines: written once to the
    # shared checkpoint folder, they are joined without being recomputed, and
    # the lines are read a second time only for text.
    ensure_checkpoint_dir(landing.sparkSession)
    repeated = groups.checkpoint()
    text = landing.select("line_id", "line")
    out = text.join(repeated, text["line_id"] == repeated["first_line_id"], "inner")
    return out.select(
        "line",
        F.col("deliveries").cast("long"),
        F.col("files").cast("long"),
        "first_line_id",
        "first_loaded_at",
        "last_loaded_at",
    )


def late_files(landing: DataFrame) -> DataFrame:
    """Delivered files that loaded after a file of a later business day.

    ``business_day`` comes from the file name; ``latest_day_before`` is the
    latest business day among files loaded earlier, and ``days_late`` how
    many days it is ahead of this file's day. A file without a day in its name is never late.
    """
    files = landing.groupBy("src_file").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("lines")
    )
    dated = files.select("src_file", business_day(F.col("src_file")).alias("business_day"), "loaded_at", "lines")
    dated = dated.withColumn("load_day", F.to_date("loaded_at"))
    before = (Window.unboundedPreceding, -1)
    days = dated.groupBy("load_day").agg(F.max("business_day").alias("latest")).select(
        F.col("load_day").alias("_day"), F.max("latest").over(Window.orderBy("load_day").rowsBetween(*before)).alias("_days_before")
    )
    same_day = Window.partitionBy("load_day").orderBy("loaded_at", "src_file").rowsBetween(*before)
    ranked = (
        dated.withColumn("_same_day", F.max("business_day").over(same_day))
        .join(days, F.col("load_day").eqNullSafe(F.col("_day")))
        .withColumn("latest_day_before", F.greatest("_same_day", "_days_before"))
    )
    return ranked.where(F.col("latest_day_before") > F.col("business_day")).select(
        "src_file",
        "business_day",
        "loaded_at",
        F.col("lines").cast("long"),
        "latest_day_before",
        F.datediff("latest_day_before", "business_day").alias("days_late"),
    )


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), for tests.

REPEATED_SALE_LINES_SQL = """
SELECT line, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT src_file) AS BIGINT) AS files,
       min(line_id) AS first_line_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM sale_feed GROUP BY line HAVING count(*) > 1"""

LATE_SALE_FILES_SQL = f"""
WITH files AS (
  SELECT src_file, min(loaded_at) AS loaded_at, count(*) AS lines,
         {SQL_BUSINESS_DAY} AS business_day
  FROM sale_feed GROUP BY src_file
),
ranked AS (
  SELECT *, max(business_day) OVER (ORDER BY loaded_at, src_file
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_day_before
  FROM files
)
SELECT src_file, business_day, loaded_at, CAST(lines AS BIGINT) AS lines, latest_day_before,
       CAST(latest_day_before - business_day AS INTEGER) AS days_late
FROM ranked WHERE latest_day_before > business_day"""
