"""A Merkle manifest of a table: one root digest, and per row a witness that proves it.

The rows of a group are the leaves of a tree in which every three neighbours become
one node; the groups' roots are the leaves of a last tree. A tree grows by appending.
A subtree that waits for its siblings holds a partial witness, the siblings to its
left, and each sibling completed later extends it. Stretches of ``BLOCK`` leaves are
aligned with the tree, so tasks append them side by side and their roots are appended
one level up in the same way: no task sees more than one stretch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmatch.llm.tables import staged

ARITY = 3
BLOCK = ARITY**9
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<left:string,right:string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the values, each as its length in bytes, ``:`` and its text, or ``-`` when null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to with a witness's siblings."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 over all siblings of a witness, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(steps, lambda step: F.concat(step["left"], step["right"]))), 256)


class Node:
    """A subtree with its partial witness: the digests of its siblings on either side."""

    __slots__ = ("digest", "left", "right", "parent")

    def __init__(self, digest: str) -> None:
        self.digest, self.left, self.right, self.parent = digest, "", "", None


def height(leaves: int) -> int:
    levels = 0
    while ARITY**levels < leaves:
        levels += 1
    return levels


def append(runs: list[list[Node]], digest: str) -> Node:
    """Append a leaf to the open ``runs`` of siblings (one per level); full runs become a node one level up."""
    leaf = node = Node(digest)
    for run in runs:
        place(run, node)
        if len(run) < ARITY:
            break
        node = close(run)
    return leaf


def place(run: list[Node], node: Node) -> None:
    node.left = "".join(n.digest for n in run)
    for n in run:
        n.right += node.digest
    run.append(node)


def close(run: list[Node]) -> Node:
    parent = Node(sha256("".join(n.digest for n in run).encode()).hexdigest())
    for n in run:
        n.parent = parent
    run.clear()
    return parent


def grow(digests: list[str], levels: int) -> tuple[list[list[dict]], str]:
    """The witness of every leaf of a subtree with ``levels`` levels, and the subtree's root."""
    runs: list[list[Node]] = [[] for _ in range(levels)]
    leaves = [append(runs, d) for d in digests]
    for level, run in enumerate(runs):
        if run:
            node = close(run)
            if level + 1 < levels:
                place(runs[level + 1], node)
    witnesses = []
    for node in leaves:
        steps = []
        while node.parent:
            steps.append({"left": node.left, "right": node.right})
            node = node.parent
        witnesses.append(steps)
    return witnesses, node.digest


def _append_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Witness and root within its block of ``size`` leaves for each row; rows come block by block, in order."""

    def finished(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for first, end in zip(starts, [*starts[1:], len(rows)]):
            block = rows.slice(first, end - first)
            levels = height(min(block["size"][0].as_py(), size))
            steps, top = grow(block["digest"].to_pylist(), levels)
            block = block.append_column("steps", pa.array(steps, pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))))
            yield from block.append_column("top", pa.array([top] * len(steps), pa.string())).to_batches()

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest else rows
        starts = np.flatnonzero(rows["position"].to_numpy() % size == 0)
        yield from finished(rows.slice(0, starts[-1]), starts[:-1])
        rest = rows.slice(starts[-1])
    if rest:
        yield from finished(rest, np.zeros(1, np.int64))


def ordered(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree`` by the columns ``by``, and the tree's ``size``.

    The nodes are sorted over all tasks; only one row per tree and task is numbered in a window.
    """
    rows = nodes.repartitionByRange("tree", *by).sortWithinPartitions("tree", *by)
    rows = staged(rows.withColumn("at", F.monotonically_increasing_id()), "manifest_order")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree",
        "part",
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    return rows.join(parts, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def witnessed(nodes: DataFrame, size: int) -> DataFrame:
    """``nodes`` (``tree``, ``position``, ``size``, ``digest``) with ``steps``, their siblings up to the ``root``."""
    block = F.floor(F.col("position") / size).alias("block")
    dealt = nodes.select("*", block).repartition("tree", "block").sortWithinPartitions("tree", "position")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    grown = staged(dealt.mapInArrow(lambda batches: _append_blocks(batches, size), f"{schema}, steps {STEPS}, top string"), "manifest_blocks")
    if grown.where(F.col("size") > size).isEmpty():
        return grown.withColumnRenamed("top", "root").drop("block")
    tops = grown.where(F.col("position") % size == 0).select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / size).alias("size"), F.col("top").alias("digest")
    )
    above = witnessed(tops, size).select("tree", F.col("position").alias("block"), F.col("steps").alias("more"), "root")
    joined = grown.join(above, ["tree", "block"]).withColumn("steps", F.concat("steps", "more"))
    return joined.drop("block", "top", "more")


def manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    doc_id: str = "doc_id",
    group: str = "source",
    received: Mapping[str, str] | None = None,
    block: int = BLOCK,
) -> DataFrame:
    """(doc_id, leaf, subroot, root, steps, received) for each row of ``docs``.

    ``leaf`` is the digest of the row's ``fields``, ``subroot`` that of its group,
    ``root`` that of the table, and ``steps`` the row's witness: :func:`fold` leads from
    the leaf to the root. ``received`` names, per field, a column with the value that
    arrived elsewhere, and gives the digest of the row so received.

    Groups are ordered by their text's bytes, rows of a group by ``doc_id``, nulls first;
    rows with equal ids by their leaf. Repeated rows are leaves of their own. An empty
    table gives no rows. A task appends ``block`` leaves (a power of three) at a time.
    """
    came = {f: f for f in fields} | dict(received or {})
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(doc_id).alias("doc_id"),
        row_digest([F.col(f) for f in fields]).alias("digest"),
        row_digest([F.col(came[f]) for f in fields]).alias("received"),
    )
    grown = witnessed(ordered(staged(leaves, "manifest_leaves"), ["doc_id", "digest"]), block)
    groups = grown.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest"))
    top = witnessed(ordered(groups, ["of"]), block).select(F.col("of").alias("tree"), F.col("steps").alias("more"), F.col("root").alias("all"))
    return grown.join(top, "tree").select(
        "doc_id",
        F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("all").alias("root"),
        F.concat("steps", "more").alias("steps"),
        "received",
    )


def checked_manifest(docs: DataFrame, received: Mapping[str, str], **columns) -> DataFrame:
    """The manifest of ``docs``, and whether each row as ``received`` still leads to the root.

    ``folded_root`` is the root that the received row gives with the witness of the
    original; ``verified`` says whether it is the table's. See :func:`manifest` for the rest.
    """
    rows = manifest(docs, received=received, **columns).withColumn("folded_root", fold(F.col("received"), F.col("steps")))
    return rows.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("steps")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
