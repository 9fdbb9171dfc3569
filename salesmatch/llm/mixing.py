"""Mixing sources to target weights, by temperature.

A source's weight is its share of the tokens raised to an exponent between 0 (all
sources alike) and 1 (as they are), made to sum to one. The exponent is bisected to
meet a target entropy without repeating any source more often than allowed. The
weights are then realised as token budgets: each source's documents are dealt into
blocks, whole passes take every block, and the last pass takes blocks in the order of
a seeded permutation until the budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmatch.llm.tables import staged, table

BLOCK_TOKENS = 250_000


def choose_exponent(shares: DataFrame, target_entropy: float, max_repeats: float, budget_share: float) -> float:
    """The largest exponent that reaches the entropy, raised if a source would repeat too often.

    ``shares`` has one positive ``share`` per source; ``target_entropy`` is relative to
    the largest possible one. Each pass over the sources evaluates 31 exponents, which
    makes five bisection steps, so no list of sources reaches the driver.
    """

    def bisect(meets) -> float:
        low, high = 0.0, 1.0
        for _ in range(4):
            grid = [low + (high - low) * k / 32 for k in range(33)]
            sums = [F.sum(F.pow("share", F.lit(e))) for e in grid]
            logs = [F.sum(F.pow("share", F.lit(e)) * F.log("share")) for e in grid]
            least, n, *rest = shares.agg(F.min("share"), F.count("*"), *sums, *logs).first()
            ok = [meets(e, z, x, least, n) for e, z, x in zip(grid, rest[:33], rest[33:])]
            cut = next((k for k in range(33) if not ok[k]), 33) if ok[0] else 0
            if cut in (0, 33):
                return low if cut == 0 else high
            low, high = grid[cut - 1], grid[cut]
        return low

    entropy = bisect(lambda e, z, x, _, n: math.log(z) - e * x / z >= target_entropy * math.log(n) - 1e-12)
    too_often = bisect(lambda e, z, x, least, _: budget_share * least ** (e - 1) / z > max_repeats)
    return max(entropy, too_often if too_often == 0 else min(1.0, too_often + 1e-6))


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    keep: list[str],
    doc_id: str = "doc_id",
    source: str = "source",
    target_entropy: float = 0.95,
    max_repeats: float = 4.0,
    budget_share: float = 1.0,
    seed: int = 7,
) -> DataFrame:
    """The training mix: one row per copy of a document, with the columns ``keep``.

    Adds ``n_tokens``, ``epoch`` (from 0: how many copies came before) and ``position``
    (0 to 1: sorting by it interleaves the sources evenly). The mix has about
    ``budget_share`` times the tokens of ``docs``. Null and empty sources count as one
    source. A document without tokens comes with every whole pass over its source.
    Repeated rows are mixed one by one; no rows give no rows.
    """
    rows = staged(
        docs.select(
            F.struct(*[c for c in keep if c not in ("n_tokens", "epoch", "position")]).alias("_row"),
            F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
            F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens"),
            F.xxhash64(F.col(doc_id), F.lit(seed)).alias("_order"),
        ),
        "mixing",
    )
    totals = staged(rows.groupBy("_source").agg(F.sum("n_tokens").alias("total")).where("total > 0"), "source_totals")
    everything = totals.agg(F.sum("total")).first()[0] or 1
    shares = totals.withColumn("share", F.col("total") / everything)
    exponent = choose_exponent(shares, target_entropy, max_repeats, budget_share) if everything > 1 else 1.0
    weight = F.pow("share", F.lit(exponent))
    norm = shares.agg(F.sum(weight)).first()[0] or 1.0
    passes = weight / norm * budget_share / F.col("share")
    plan = shares.select(
        "_source",
        "total",
        # Whole passes must not lose a document to rounding.
        F.when(F.abs(passes - F.round(passes)) < 1e-9, F.round(passes)).otherwise(passes).alias("passes"),
        F.ceil(F.col("total") / BLOCK_TOKENS).alias("n_blocks"),
    )
    dealt = rows.join(plan, "_source", "left").na.fill({"passes": 1.0, "n_blocks": 1, "total": 0})
    dealt = dealt.withColumn("_block", F.pmod("_order", "n_blocks"))

    turn = Window.partitionBy("_source").orderBy(F.xxhash64("_block", F.floor("passes"), F.lit(seed)), "_block")
    blocks = dealt.groupBy("_source", "_block").agg(
        F.sum("n_tokens").alias("size"), *[F.any_value(c).alias(c) for c in ("passes", "total")]
    )
    blocks = blocks.select(
        "_source",
        "_block",
        F.row_number().over(turn).alias("turn"),
        "size",
        ((F.col("passes") - F.floor("passes")) * F.col("total") - F.sum("size").over(turn) + F.col("size")).alias("left"),
    )
    placed = dealt.join(blocks, ["_source", "_block"])
    inside = Window.partitionBy("_source", "_block").orderBy("_order", "n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    cut = "left > 0 and left < size"
    taken = placed.where(f"not ({cut})").withColumn("more", F.expr("int(left >= size and size > 0)")).unionAll(
        placed.where(cut).withColumn("more", (F.sum("n_tokens").over(inside) <= F.col("left")).cast("int"))
    )
    at = (F.col("epoch") + (F.col("turn") - 1 + F.pmod("_order", F.lit(1 << 20)) / (1 << 20)) / F.col("n_blocks")) / F.ceil("passes")
    copies = F.expr("if(floor(passes) + more > 0, sequence(0, cast(floor(passes) + more - 1 as int)), array())")
    return taken.withColumn("epoch", F.explode(copies)).select("_row.*", "n_tokens", "epoch", at.alias("position"))


def count_tokens(text: str = "text") -> Column:
    """White-space separated words of a text."""
    return F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents by source, without their texts."""
    return mix_sources(table(spark, folder, "documents"), count_tokens(), ["doc_id", "source"])
