"""The Merkle manifest against a plain tree, on rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salesmatch.llm.manifest import checked_manifest, fold, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, steps int, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def plain_tree(nodes):
    """The root, and per leaf its (left, right) siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            first = p // 3 * 3
            paths[i].append(("".join(nodes[first:p]), "".join(nodes[p + 1 : first + 3])))
            at[i] = p // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    groups = [sorted(groups[s], key=lambda r: r[0]) for s in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))]
    trees = [plain_tree([leaf_of(r) for r in g]) for g in groups]
    root, above = plain_tree([t[0] for t in trees])
    return {
        r[0]: (leaf_of(r), tree[0], root, path + more)
        for g, tree, more in zip(groups, trees, above)
        for r, path in zip(g, tree[1])
    }


def made_up_rows():
    sources = ["wéb", None, "", "news", "books"]
    rows = [(i, sources[0 if i % 2 else i % 5], None if i % 7 == 0 else "en", i, None if i % 11 == 0 else f"ünï {i}\n" * (i % 4), 1, "x") for i in range(150)]
    return rows[::-1]


@pytest.mark.parametrize("block", [3, 9, 19_683])
def test_witnesses_equal_a_plain_tree(spark, block):
    rows = made_up_rows()
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), block=block)
    found = found.withColumn("folded", fold(F.col("leaf"), F.col("steps"))).collect()
    got = {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in found}
    assert got == plain_manifest(rows)
    assert all(r.folded == r.root for r in found)


def test_changed_rows_fail_and_repeated_rows_are_leaves(spark):
    rows = made_up_rows()[:20]
    docs = spark.createDataFrame(rows + rows[:3] + [(None,) * 7], SCHEMA)
    # A made-up transfer fault: line breaks are lost.
    docs = docs.withColumn("arrived", F.replace("text", F.lit("\n"), F.lit("")))
    found = checked_manifest(docs, {"text": "arrived"}, block=3).collect()
    broken = {r[0] for r in rows if r[4] and "\n" in r[4]}
    assert len(found) == 24 and {r.doc_id for r in found if not r.verified} == broken
    assert len({r.root for r in found}) == 1


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    one = spark.createDataFrame(made_up_rows()[:1], SCHEMA)
    row = manifest(one).first()
    assert row.leaf == row.subroot == row.root and row.steps == []
    assert manifest(one.limit(0)).count() == 0
