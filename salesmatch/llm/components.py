"""Connected components of a link table, by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmatch.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (``a``, ``b``), named by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours link
    to its smallest neighbour, then its smaller ones do. The links turn into stars
    around the smallest nodes in a logarithmic number of rounds, never exceed their
    first number, and are staged after each round. Links with a null, loops and
    repeated links are ignored; no links give no rows. The joins are merges whatever
    the size: the links grow with the input, and a broadcast holds them on the driver.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.where("b > a") if larger else both
        linked = moved.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            linked = linked.unionAll(least.select("a", F.col("m").alias("b")))
        return linked.where("a != b").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    larger_first = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = staged(links.where("a != b").select(*larger_first).distinct(), "components")
    before, now = None, mark(edges)
    while now != before:
        stars = star(edges, larger=True).select(*larger_first)
        edges = staged(star(stars, larger=False), "components")
        before, now = now, mark(edges)
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
