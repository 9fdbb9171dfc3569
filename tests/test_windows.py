"""Tumbling windows, counts and sums in batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesmatch.operators import windows
from salesmatch.sources.ticks import TICK_SCHEMA, sequence_source

T0 = dt.datetime(2026, 11, 16, 0, 0, 0)


def _ticks(spark, offsets_s, arrive_after_s=0.01):
    rows = [
        (i, i, None if o is None else T0 + dt.timedelta(seconds=o),
         T0 + dt.timedelta(seconds=(o or 0) + arrive_after_s))
        for i, o in enumerate(offsets_s)
    ]
    return spark.createDataFrame(rows, TICK_SCHEMA)


def test_boundaries(spark):
    ticks = _ticks(spark, [0.0, 0.999, 1.0, 3.5])
    got = {(r.window_start - T0).total_seconds(): r.value for r in windows.windowed_count(ticks).collect()}
    assert got == {0.0: 2, 1.0: 1, 3.0: 1}


def test_tumbling_window_keeps_null_ts(spark):
    ticks = _ticks(spark, [0.25, None])
    rows = {r.tick_id: r for r in windows.tumbling_window(ticks).collect()}
    assert rows[0].window_start == T0 and rows[0].window_end == T0 + dt.timedelta(seconds=1)
    assert rows[1].window_start is None and rows[1].window_end is None


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], TICK_SCHEMA)
    assert windows.global_count(empty).count() == 0
    assert windows.windowed_count(empty).count() == 0


def test_global_count_counts_rows(spark):
    two = windows.unit_rows(_ticks(spark, [0.1, 0.2]))
    assert windows.global_count(two).first().value == 2


def test_sequence_source_windows(spark):
    ticks = sequence_source(spark, rate=4, duration_s=20)
    counts = windows.windowed_count(ticks).collect()
    assert len(counts) == 20 and {r.value for r in counts} == {4}
    three = windows.windowed_sum(windows.unit_rows(sequence_source(spark, end=100, rate=3, duration_s=5)).withColumn("tick_id", F.lit(0)))
    assert sorted(r.value for r in three.collect()) == [3, 3, 3, 3, 3]


def test_hourly_counts_sum_the_seconds(spark):
    ticks = _ticks(spark, [1, 2, 3600.5, 3601, 7300, None])
    hours = {r.window_start: r.value for r in windows.windowed_count(ticks, "1 hour").collect()}
    seconds = windows.windowed_count(ticks).withColumn("h", F.date_trunc("hour", "window_start"))
    by_hour = {r.h: r.s for r in seconds.groupBy("h").agg(F.sum("value").alias("s")).collect()}
    assert hours == by_hour and sum(hours.values()) == 5


def test_late_and_on_time_rows_make_up_the_input(spark):
    base = _ticks(spark, [0.5, 1.5, 2.5])
    late = spark.createDataFrame(
        [(9, 9, T0 + dt.timedelta(seconds=0.2), T0 + dt.timedelta(seconds=30))], TICK_SCHEMA
    )
    ticks = base.unionByName(late)
    lt = windows.late_ticks(ticks).collect()
    assert [(r.tick_id, r.late_by_us) for r in lt] == [(9, 29_000_000)]
    assert ticks.where(windows.on_time(ticks)).count() + len(lt) == 4
    assert windows.late_ticks(ticks, lateness="1 minute").count() == 0


def test_duration_parsing():
    assert windows.duration_us("1 second") == 1_000_000
    assert windows.duration_us("2 hours") == 7_200_000_000
    assert windows.duration_us(dt.timedelta(milliseconds=5)) == 5_000
