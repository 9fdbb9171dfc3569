"""The corpus pipeline: from raw documents to a training mix, stage by stage.

Each stage takes (spark, documents, folder of tables) and returns the documents that
stay, with the same columns; the last one adds how often and where each stands in the
mix. Documents are told apart by ``doc_id``, and by their text where an id is missing or
used again, so different texts never stand in for each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.llm.decontaminate import find_items
from salesmatch.llm.mixing import count_tokens, mix_sources
from salesmatch.llm.near_duplicates import near_duplicates
from salesmatch.llm.quality_rules import default_rules, judge_quality
from salesmatch.llm.repeated_spans import remove_repeats
from salesmatch.llm.tables import staged, table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the weighted quality rules keep."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    rules = default_rules(F.col("rest.lang") if "lang" in docs.columns else None)
    return judge_quality(docs.select("text", rest), rules=rules).where("kept").select("text", "rest.*").select(docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: the id, or a hash of id and text where the id is null or repeated. Equal rows share it."""
    reused = docs.groupBy("doc_id").agg(F.count("*").alias("_rows")).where("_rows > 1 and doc_id is not null")
    reused = staged(reused, "reused_ids")
    rows = docs.withColumn("_rows", F.lit(1)) if reused.isEmpty() else docs.join(reused, "doc_id", "left")
    once = F.col("doc_id").isNotNull() & (F.coalesce("_rows", F.lit(1)) == 1)
    return rows.withColumn("_key", F.when(once, F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text"))).drop("_rows")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with a shingle similarity of 0.8 or more."""
    keyed = with_key(docs)
    kept = near_duplicates(keyed, doc_id="_key", percent=80).where("kept").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of 100 bytes that occur earlier; a text with nothing left goes.

    A character that the cut leaves incomplete goes with it, and ``n_chars`` is counted anew.
    Of repeated rows one stays.
    """
    keyed = with_key(docs)
    cut = remove_repeats(keyed, doc_id="_key", whole_characters=True).where("n_bytes = 0 or n_bytes > n_removed")
    cut = cut.select(F.col("doc_id").alias("_key"), "kept").dropDuplicates(["_key"])
    text = F.when(F.col("_empty"), F.lit(None)).otherwise(F.col("_kept").cast("string"))
    rest = keyed.withColumn("_empty", F.isnull("text")).drop("text").dropDuplicates(["_key"])
    left = rest.join(cut.withColumnRenamed("kept", "_kept"), "_key").withColumn("text", text)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = with_key(docs)
    found = find_items(keyed, table(spark, folder, "benchmark"), doc_id="_key")
    return keyed.join(found.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: a row per copy of a document, with its place."""
    return mix_sources(docs, count_tokens(), docs.columns)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
