"""URL filtering by host and path rules, with short hash prefixes and full digests.

A rule names a host and the start of a path. It fits the host itself, all its
subdomains, and every path that starts with the rule's path. Each URL is expanded
into its host suffixes and path folders; the expressions meet the rules in an
equi-join on four bytes of their SHA-256, the full digest and the rule's path
confirm a hit, and the longest fitting rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.llm.tables import table

#: (host, path, verdict) of the rules that the query over crawled pages applies.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_LENGTH_BASE = 1 << 24


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """(host, path, verdict) rules as a table whose size the optimizer knows."""
    rows = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), rule)]) for rule in rules])
    return spark.range(1).select(F.inline(rows))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``urls``.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``
    (``allow`` or ``block``). The longest rule that fits wins; of equally long
    ones the one with the longer host, then ``block``. A URL that no rule fits,
    or that has no host, gets a null ``rule`` and the ``default`` verdict.
    Repeated rows are judged one by one; other columns stay, except that
    columns named like a result are replaced. No rules or no rows is fine.

    URLs are expanded only as deep as the deepest rule, so very long URLs stay
    cheap without losing a hit. One shuffle carries one row per URL.
    """
    deepest = rules.select(
        F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split(_folder(F.col("path")), "/")) - 1)
    ).first()
    labels, folders = deepest[0] or 1, deepest[1] or 1
    rules = rules.where("host is not null and path is not null").select(
        F.sha2(F.concat("host", _folder(F.col("path"))), 256).alias("rule_digest"),
        F.col("path").alias("rule_path"),
        (
            ((F.length("host") + F.length("path")) * F.lit(_LENGTH_BASE) + F.length("host")) * 2
            + (F.col("verdict") == "block").cast("long")
        ).alias("rank"),
    ).withColumn("rule_prefix", F.substring("rule_digest", 1, 8))

    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    row = urls.select(
        F.struct(*kept).alias("row"),
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    suffixes = F.expr(
        f"transform(sequence(1, least(size(split(host, '[.]')), {labels})), n -> substring_index(host, '.', -n))"
    )
    prefixes = F.expr(
        f"""if(startswith(path, '/'), transform(
            sequence(1, least(size(split(path, '/')) - 1, {folders})), n -> substring_index(path, '/', n) || '/'
        ), null)"""
    )
    expressions = (
        row.withColumn("suffix", F.explode(suffixes))
        .withColumn("folder", F.explode_outer(prefixes))
        .withColumn("digest", F.sha2(F.concat("suffix", "folder"), 256))
        .withColumn("prefix", F.substring("digest", 1, 8))
    )
    confirmed = F.expr("digest = rule_digest and startswith(path, rule_path)")
    best = (
        expressions.join(rules, F.col("prefix") == F.col("rule_prefix"), "left")
        .groupBy("row_no")
        .agg(
            *[F.any_value(c).alias(c) for c in ("row", "host", "path")],
            F.max(F.when(confirmed, F.col("rank"))).alias("rank"),
        )
    )
    host_length = F.shiftright("rank", 1) % _LENGTH_BASE
    path_length = F.shiftright("rank", 25) - host_length
    return best.select(
        "row.*",
        "host",
        "path",
        F.when(F.col("rank").isNotNull(), F.concat(F.right("host", host_length), F.left("path", path_length))).alias("rule"),
        F.when(F.col("rank") % 2 == 1, "block").when(F.col("rank") % 2 == 0, "allow").otherwise(default).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")
