"""Near-duplicate vectors against all pairs, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from salesmatch.llm.near_vectors import calibrated, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, row int, ball string"


def all_pairs(rows, cosine=0.93):
    """(vec_id, n_links, component_id, kept) by comparing every two rows; ids are unique."""
    usable = lambda v: v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    ids = [r[0] for r in rows]
    near = {i: set() for i in ids}
    for label in {r[2] for r in rows} - {None}:
        own = [(r[0], np.array(r[1], np.float32).astype(float)) for r in rows if r[2] == label and usable(r[1])]
        for size in {len(v) for _, v in own}:
            group = [(i, v / np.linalg.norm(v)) for i, v in own if len(v) == size]
            matrix = np.array([v for _, v in group])
            for a, b in zip(*np.nonzero(matrix @ matrix.T >= cosine)):
                if a != b:
                    near[group[a][0]].add(group[b][0])
    found = {}
    for i in sorted(ids):
        if i not in found:
            reached, todo = {i}, [i]
            while todo:
                new = near[todo.pop()] - reached
                reached |= new
                todo += new
            found |= dict.fromkeys(reached, i)
    return {(i, len(near[i]), found[i], found[i] == i) for i in ids}


def made_up_vectors(seed):
    """Noise, tight groups of copies, chains at the limit and unusable vectors."""
    rng = np.random.default_rng(seed)
    vectors = [(rng.standard_normal(24), i % 3) for i in range(600)]
    for noise, size in [(0.01, 60), (0.05, 300), (0.25, 40), (0.4, 40)]:
        centre = rng.standard_normal(24)
        vectors += [(centre + noise * rng.standard_normal(24), 1) for _ in range(size)]
    one, two = rng.standard_normal(24), rng.standard_normal(24)
    vectors += [(math.cos(a) * one + math.sin(a) * two, 2) for a in np.arange(0, 1.5, 0.05)]
    vectors += [(v * 1e-20, label) for v, label in vectors[:5]] + [(one, None), (one, None), (one[:7], 2), (one[:7] * 3, 2)]
    rows = [([float(x) for x in v], label) for v, label in vectors]
    rows += [(None, 1), ([], 1), ([0.0] * 24, 1), ([math.nan] * 24, 1), ([math.inf] + [1.0] * 23, 1), ([None] + [1.0] * 23, 1)]
    order = rng.permutation(len(rows))
    return [(int(i), *rows[k], 0, "x") for i, k in enumerate(order)]


@pytest.mark.parametrize("seed", [1, 2])
def test_links_equal_all_pairs(spark, seed):
    rows = made_up_vectors(seed)
    found = {tuple(r) for r in near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    want = all_pairs(rows)
    assert len(found) == len(rows)
    # A few pairs right at the limit may stay unseen; nothing below it is linked.
    links = [sum(r[1] for r in x) for x in (found, want)]
    assert links[1] * 0.999 <= links[0] <= links[1]
    assert len(found & want) >= 0.99 * len(rows)


def test_copies_beyond_one_block_are_counted_not_paired(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(16)
    rows = [(i, [float(x) for x in centre + 0.02 * rng.standard_normal(16)], 1, 0, "") for i in range(9000)]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(8999, 0)}
    assert [r.vec_id for r in found if r.kept] == [0]


def test_null_and_repeated_ids_and_empty_tables(spark):
    rows = [(None, [1.0, 0.0], 1, 0, ""), (5, [1.0, 0.01], 1, 0, ""), (5, [1.0, 0.02], 1, 0, ""), (None, [0.0, 1.0], 1, 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((tuple(r) for r in near_vectors(docs).collect()), key=str)
    assert found == [(5, 2, 5, True), (5, 2, 5, True), (None, 0, None, True), (None, 2, 5, False)]
    assert near_vectors(docs.limit(0)).count() == 0


def test_calibration_reaches_the_recall():
    for largest in (10, 1_000, 1_000_000):
        signs, lists, needed = calibrated(largest, 0.93, 0.999)
        meet = (1 - math.acos(0.93) / math.pi) ** signs * math.erf(2.5 / math.sqrt(2))
        assert sum(math.comb(lists, k) * meet**k * (1 - meet) ** (lists - k) for k in range(needed)) <= 0.001
