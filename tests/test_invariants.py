"""Invariants on the shared tables: nothing lost, counts add up, partitioning irrelevant."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmatch.operators import windows
from salesmatch.plans.feeds import Feeds
from salesmatch.sources.ticks import read_ticks


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    return Feeds.in_folder(spark, os.path.join(data_dir, "odd"))


def test_accepted_plus_rejected_equals_landing(feeds):
    for parsed in feeds.parsed:
        landing = parsed.landing.count()
        assert parsed.accepted.count() + parsed.rejected.count() == landing, parsed.feed


def test_window_counts_add_up(spark, data_dir):
    ticks = read_ticks(spark, os.path.join(data_dir, "odd", "tick_events.parquet"))
    with_ts = ticks.where(F.col("ts").isNotNull()).count()
    for length in ("1 second", "1 minute", "1 hour"):
        total = windows.windowed_count(ticks, length).agg(F.sum("value")).first()[0]
        assert total == with_ts, length
    on_time = ticks.where(windows.on_time(ticks)).count()
    assert on_time + windows.late_ticks(ticks).count() == with_ts
