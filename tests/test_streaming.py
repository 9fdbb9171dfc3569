"""Streaming jobs: equal to batch, independent of batching, safe across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmatch.operators import ingest, windows
from salesmatch.sources.ticks import TICK_SCHEMA
from salesmatch.streaming.distinct import read_distinct, run_distinct_stream
from salesmatch.streaming.sales import read_appended, read_rejected, run_sales_ingest_stream
from salesmatch.streaming.ticks import (
    end_windowed_stream,
    read_windows,
    run_windowed_complete_stream,
    run_windowed_stream,
)
from salesmatch.streaming.waiting import end_customer_match_stream, read_matches, run_customer_match_stream
from tests.conftest import landing

T0 = dt.datetime(2026, 11, 16, 0, 0, 0)


def _rows(start_id, offsets):
    """Ticks as (event offset s, arrival offset s) pairs."""
    return [
        (start_id + i, (start_id + i) % 7, T0 + dt.timedelta(seconds=e), T0 + dt.timedelta(seconds=a))
        for i, (e, a) in enumerate(offsets)
    ]


def _deliver(spark, folder, rows):
    """Land one more file of ticks, as a source would."""
    spark.createDataFrame(rows, TICK_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _as_set(df):
    return {(r.window_start, r.window_end, r.value) for r in df.collect()}


FIRST = [(0.1, 0.11), (0.5, 0.52), (1.2, 1.25), (1.9, 1.95)]
# A row for [0,1) arriving at 2.6 s is late; a repeated delivery counts twice.
SECOND = [(2.1, 2.2), (0.3, 2.6), (2.4, 2.45), (2.4, 2.45), (5.0, 5.01)]


def _files(folder):
    """Every data file under ``folder`` with its time of writing."""
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def _on_time(spark, source, agg=windows.windowed_count):
    ticks = spark.read.parquet(source)
    return _as_set(agg(ticks.where(windows.on_time(ticks))))


def test_runs_append_each_window_once_when_it_closes(spark, scratch):
    source, out, cp = f"{scratch}/ticks", f"{scratch}/windows", f"{scratch}/cp"
    _deliver(spark, source, _rows(0, FIRST))
    run_windowed_stream(spark, source, out, cp)
    first = _as_set(read_windows(spark, out))
    # The latest arrival is at 1.95 s, so the window [1, 2) stays open.
    assert first == {(T0, T0 + dt.timedelta(seconds=1), 2)}
    written = _files(out)
    _deliver(spark, source, _rows(100, SECOND))
    for _ in range(2):  # the second run finds nothing new
        run_windowed_stream(spark, source, out, cp)
        assert written.items() <= _files(out).items()
        assert sorted((r.window_start - T0).seconds for r in read_windows(spark, out).collect()) == [0, 1, 2]
    for _ in range(2):
        end_windowed_stream(spark, out, cp)
        assert read_windows(spark, out).count() == 4 and _as_set(read_windows(spark, out)) == _on_time(spark, source)
    _deliver(spark, source, _rows(200, [(0.2, 90)]))  # late, so it may come after the end
    run_windowed_stream(spark, source, out, cp)
    assert read_windows(spark, out).count() == 4 and _as_set(read_windows(spark, out)) == _on_time(spark, source)
    _deliver(spark, source, _rows(300, [(5.5, 5.6)]))
    with pytest.raises(Exception, match="after its window had closed"):
        run_windowed_stream(spark, source, out, cp)


def test_sums_do_not_depend_on_batches(spark, scratch):
    source = f"{scratch}/ticks"
    for start, rows in ((0, FIRST), (100, SECOND), (200, [(5.9, 5.95), (9.0, 9.1)])):
        _deliver(spark, source, _rows(start, rows))
    for files in (1, None):
        args = f"{scratch}/sums{files}", f"{scratch}/cp{files}"
        run_windowed_stream(spark, source, *args, agg="sum", max_files_per_trigger=files)
        end_windowed_stream(spark, *args)
        assert _as_set(read_windows(spark, args[0])) == _on_time(spark, source, windows.windowed_sum)


def test_a_replayed_batch_changes_nothing(spark, scratch):
    source, out, cp = f"{scratch}/ticks", f"{scratch}/windows", f"{scratch}/cp"
    _deliver(spark, source, _rows(0, FIRST))
    run_windowed_stream(spark, source, out, cp)
    _deliver(spark, source, _rows(100, SECOND))
    run_windowed_stream(spark, source, out, cp)
    # As if the job had died after writing the second batch but before noting it as done.
    os.remove(f"{cp}/query/commits/1")
    crc = f"{cp}/query/commits/.1.crc"
    if os.path.exists(crc):
        os.remove(crc)
    run_windowed_stream(spark, source, out, cp)
    end_windowed_stream(spark, out, cp)
    assert read_windows(spark, out).count() == 4 and _as_set(read_windows(spark, out)) == _on_time(spark, source)


def test_files_out_of_arrival_order_lose_no_tick(spark, scratch):
    source = f"{scratch}/ticks"
    for n, seconds in enumerate((30, 2, 10, 0)):
        _deliver(spark, source, _rows(10 * n, [(seconds + 0.1, seconds + 0.2), (seconds + 0.4, seconds + 0.5)]))
    args = f"{scratch}/w", f"{scratch}/cp"
    run_windowed_stream(spark, source, *args, disorder="1 minute", max_files_per_trigger=1)
    end_windowed_stream(spark, *args)
    got = read_windows(spark, args[0]).collect()
    assert sorted((r.window_start - T0).seconds for r in got) == [0, 2, 10, 30]
    assert {r.value for r in got} == {2}
    with pytest.raises(Exception, match="after its window had closed"):
        run_windowed_stream(spark, source, f"{scratch}/strict", f"{scratch}/cp2", max_files_per_trigger=1)


def test_lateness_keeps_the_late_row(spark, scratch):
    source, args = f"{scratch}/ticks", (f"{scratch}/w", f"{scratch}/cp")
    _deliver(spark, source, _rows(0, FIRST))
    _deliver(spark, source, _rows(100, SECOND))
    run_windowed_stream(spark, source, *args, lateness="5 seconds")
    end_windowed_stream(spark, *args)
    first_window = [r for r in read_windows(spark, args[0]).collect() if r.window_start == T0]
    assert first_window[0].value == 3


def test_streams_may_start_before_their_first_file(spark, scratch):
    source, args = f"{scratch}/ticks", (f"{scratch}/w", f"{scratch}/cp")
    os.mkdir(source)
    run_windowed_stream(spark, source, *args)
    assert read_windows(spark, args[0]).count() == 0
    run_windowed_complete_stream(spark, source, f"{scratch}/counts", f"{scratch}/cp2")
    _deliver(spark, source, _rows(0, FIRST))
    run_windowed_stream(spark, source, *args)
    end_windowed_stream(spark, *args)
    assert _as_set(read_windows(spark, args[0])) == _on_time(spark, source)


def test_complete_stream_counts_every_row(spark, scratch):
    source, out, cp = f"{scratch}/ticks", f"{scratch}/counts", f"{scratch}/cp"
    _deliver(spark, source, _rows(0, FIRST))
    run_windowed_complete_stream(spark, source, out, cp, max_files_per_trigger=1)
    _deliver(spark, source, _rows(100, SECOND))
    run_windowed_complete_stream(spark, source, out, cp, max_files_per_trigger=1)
    want = _as_set(windows.windowed_count(spark.read.parquet(source)))
    assert _as_set(spark.read.parquet(out)) == want


def test_sales_ingest_stream_processes_each_line_once(spark, scratch):
    source = f"{scratch}/sales"
    day1 = [
        "Yildiz, 01482210, H7, tea, s1, 3, 2.25, 0.00, GBP",
        "Yildiz, 01482210, H7, tea, s1, 3, 2.25, 0.00, GBP",
        "bad line",
    ]
    day2 = ["Cole, 54177, M3, bag, s2, x, 1.00, 0.00, SEK", ", , S, P, TX-3, 2, 3.5, 0, USD"]
    landing(spark, day1, "pos/day1.csv", 1).coalesce(1).write.mode("append").parquet(source)
    args = (spark, source, f"{scratch}/out", f"{scratch}/cp")
    run_sales_ingest_stream(*args, max_files_per_trigger=1)
    run_sales_ingest_stream(*args, max_files_per_trigger=1)
    landing(spark, day2, "pos/day2.csv", 10).coalesce(1).write.mode("append").parquet(source)
    run_sales_ingest_stream(*args, max_files_per_trigger=1)
    typed = read_appended(spark, f"{scratch}/out")
    rejected = read_rejected(spark, f"{scratch}/out")
    batch = ingest.parse_sales(spark.read.parquet(source))
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, batch.accepted.collect()))
    assert sorted(r.line_id for r in rejected.collect()) == [3, 10]
    assert typed.count() == 3


def test_repeated_deliveries_are_kept_once(spark, scratch):
    source, args = f"{scratch}/ticks", (f"{scratch}/once", f"{scratch}/cp")
    rows = _rows(0, [(0.1, 0.2), (5.0, 4000.0), (6.0, 8000.0)])
    undated = (77, 5, None, T0)
    for delivery in ([*rows, rows[0]], [rows[1], *_rows(10, [(7.0, 8000.0)])], [*rows, undated, undated]):
        _deliver(spark, source, delivery)
        run_distinct_stream(spark, source, *args, max_files_per_trigger=1)
    want = set(spark.read.parquet(source).distinct().collect())
    got = read_distinct(spark, args[0])
    assert got.count() == len(want) == 5 and set(got.collect()) == want


def test_sales_wait_for_customers_who_come_later(spark, scratch):
    def land(feed, day, *lines):
        rows = landing(spark, list(lines), f"{feed}/{day}.csv", 100 * day)
        at = F.lit(dt.datetime(2026, 9, 1) + dt.timedelta(days=day))
        rows.withColumn("loaded_at", at).coalesce(1).write.mode("append").parquet(f"{scratch}/{feed}")

    def run():
        sales = {"pos": f"{scratch}/pos", "till": f"{scratch}/till"}
        run_customer_match_stream(spark, f"{scratch}/customers", sales, f"{scratch}/out", f"{scratch}/cp", max_files_per_trigger=1)
        rows = read_matches(spark, f"{scratch}/out").collect()
        return sorted([(r.feed, r.sale_line_id, r.customer_line_id or 0, r.matched_at.day if r.matched_at else 0) for r in rows])

    sale = "{}, {}, H7, tea, s1, 3, 2.25, 0.00, GBP"
    # Customers and phones made up for the test.
    land("customers", 1, "Ada, Low, UK, Hull, Dock 1, 11", "Bo, Low, US, Reno, Dock 2, 11")
    land("pos", 2, sale.format("Low", "11"), sale.format("Kim", "22"), sale.format("Kim", "33"), "short")
    land("till", 2, sale.format("Kim", "22"))
    now = [("pos", 200, 100, 3), ("pos", 200, 101, 3)]
    assert run() == now
    # Lines are parsed once, into a table that later steps read.
    assert sorted(r.sale_line_id for r in spark.read.parquet(f"{scratch}/cp/sold").collect()) == [200, 200, 201, 202]
    land("customers", 9, "Cy, Kim, UK, Hull, Dock 3, 22")
    now = sorted([*now, ("pos", 201, 900, 10), ("till", 200, 900, 10)])
    assert run() == now
    # The customer feed has passed a week: the third sale's wait is over, and later customers come too late for it.
    land("customers", 10, "Di, Kim, UK, Hull, Dock 4, 33", "Ed, Kim, US, Reno, Dock 5, 22")
    now = sorted([*now, ("pos", 202, 0, 0)])
    assert run() == now == run()
    land("pos", 11, sale.format("Kim", "33"), sale.format("Nobody", "44"))
    now = sorted([*now, ("pos", 1100, 1000, 12)])
    assert run() == now
    for _ in range(2):
        end_customer_match_stream(spark, f"{scratch}/out", f"{scratch}/cp")
    assert run() == sorted([*now, ("pos", 1101, 0, 0)])


def test_sequence_stream_has_the_batch_timestamps(spark):
    import time

    from salesmatch.sources.ticks import sequence_source, sequence_stream

    query = (
        sequence_stream(spark, rate=4, duration_s=3)
        .writeStream.format("memory")
        .queryName("sequence_ticks")
        .trigger(processingTime="50 milliseconds")
        .start()
    )
    try:
        deadline = time.time() + 60
        while time.time() < deadline:
            progress = query.lastProgress
            if progress and progress["batchId"] >= 4:
                break
            time.sleep(0.2)
    finally:
        query.stop()
    got = {(r.tick_id, r.ts) for r in spark.sql("SELECT * FROM sequence_ticks").collect()}
    want = {(r.tick_id, r.ts) for r in sequence_source(spark, rate=4, duration_s=3).collect()}
    assert got == want and len(got) == 12
