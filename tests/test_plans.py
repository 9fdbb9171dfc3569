"""Physical plans: one pass over sales, broadcast lookups, pruned scans, no Python."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from salesmatch.operators import ingest, matching
from salesmatch.plans.feeds import Feeds
from salesmatch.sources.feeds import PARSE_PARTITIONS, read_landing
from tests.helpers import settings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    return Feeds.in_folder(spark, os.path.join(data_dir, "sf0.001"), validate=False)


def final_plan_of(df) -> str:
    """The plan adaptive execution settled on, after ``df`` has run."""
    df.collect()
    return plan_of(df).split("== Initial Plan ==")[0]


def test_accepted_sales_scan_reads_two_columns(spark, data_dir):
    raw = read_landing(spark, os.path.join(data_dir, "sf0.001", "sale_feed.parquet"))
    plan = plan_of(ingest.parse_sales(raw).accepted)
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    # The accepted filter sits above the parse, on the computed reason.
    assert "Filter isnull(reason" in plan


def test_reconciliation_counts_before_the_shuffle(feeds):
    plan = plan_of(ingest.feed_reconciliation(feeds.parsed))
    assert "partial_count" in plan


SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("join, method", [
    (lambda f: matching.matched_sales(f.sales.accepted, f.routed), "SortMergeJoin"),
    (lambda f: matching.orphan_sales(f.sales.accepted, f.routed), "ShuffledHashJoin"),
    (lambda f: matching.with_holders(f.sales.accepted, f.routed), "ShuffledHashJoin"),
], ids=["matched", "orphans", "holders"])
def test_hot_sale_keys_are_split_at_run_time(spark, data_dir, no_broadcasts, join, method):
    """Walk-in sales share one key; the join's partition for it is split.

    Thresholds are lowered so that the small table counts as skewed, and its
    lines are dealt out, since a split needs several map tasks; the result must
    not change.
    """
    folder = os.path.join(data_dir, "sf0.01")
    plain = sorted(map(tuple, join(Feeds.in_folder(spark, folder, validate=False)).collect()))
    with settings(spark, SKEW_CONF | {PARSE_PARTITIONS: "8"}):
        df = join(Feeds.in_folder(spark, folder, validate=False))
        split = sorted(map(tuple, df.collect()))
        assert f"{method}(skew=true)" in final_plan_of(df)
    assert split == plain
