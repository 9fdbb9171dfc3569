"""Scheduled tick counts: each window is emitted once, by the run in which its time is up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from salesmatch.plans import queries as q
from salesmatch.sources.ticks import TICK_SCHEMA
from salesmatch.streaming.schedule import SCHEDULED_TICK_COUNTS_SQL, replay_schedule, run_scheduled_count
from tests.compare import compare

MINUTE = 60_000_000


def _ticks(spark, rows):
    """Ticks from (event second, arrival second) pairs after the epoch."""
    at = lambda s: None if s is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    return spark.createDataFrame([(i, 1, at(e), at(a)) for i, (e, a) in enumerate(rows)], TICK_SCHEMA)


def _runs(df):
    return {r.run_end.minute: tuple(r)[1:6] for r in df.collect()}


def test_windows_stay_open_between_runs(spark, scratch):
    # The window [50, 60) closes at 70 s: ticks at 59 s and 61 s count, the one at 75 s is late.
    rows = [(51.0, 59.0), (52.0, 61.0), (53.0, 75.0), (None, 62.0), (200.0, 200.0)]
    found = replay_schedule(spark, _ticks(spark, rows), scratch + "/replay", "1 minute", "10 seconds", "10 seconds")
    # run 1 reads one tick and closes nothing; run 2 closes the window with both; run 4 reads and closes the last one
    assert _runs(found) == {1: (1, 0, 0, 0, 0), 2: (3, 1, 1, 1, 2), 4: (1, 0, 0, 1, 1)}
    windows = spark.read.parquet(scratch + "/replay/counts/windows")
    assert sorted((r.window_start.second, r.value) for r in windows.collect()) == [(20, 1), (50, 2)]


def test_a_repeated_run_changes_nothing_and_stray_ticks_fail(spark, scratch):
    args = (spark, scratch + "/landed", scratch + "/counts", scratch + "/progress")
    lengths = ("1 minute", "10 seconds", "0 seconds")
    _ticks(spark, [(5.0, 6.0), (6.0, 7.0)]).write.parquet(scratch + "/landed")
    for _ in range(2):
        run_scheduled_count(*args, MINUTE, *lengths)
        assert _runs(spark.read.parquet(scratch + "/counts/runs")) == {1: (2, 0, 0, 1, 2)}
    _ticks(spark, [(7.0, 8.0)]).write.mode("append").parquet(scratch + "/landed")
    with pytest.raises(Exception, match="outside this run"):
        run_scheduled_count(*args, 2 * MINUTE, *lengths)


def test_no_ticks_give_no_runs(spark, scratch):
    assert replay_schedule(spark, _ticks(spark, [(1.0, 1.0)]).limit(0), scratch + "/replay").count() == 0


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_hourly_runs_equal_their_sql(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    ok, message = compare(q.scheduled_tick_counts(spark, folder), SCHEDULED_TICK_COUNTS_SQL, folder)
    assert ok, message
