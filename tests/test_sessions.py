"""Sessions of ticks: equal to a plain loop, in batch and as a stream that is stopped and replayed."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from salesmatch.operators import sessions
from salesmatch.sources.ticks import TICK_SCHEMA
from salesmatch.streaming.sessions import end_session_stream, read_sessions, run_session_stream

T0 = dt.datetime(2026, 11, 16)
GAP = 10


def _ticks(pairs, first_id=0):
    """Ticks from (event second, arrival second) pairs; a missing event second gives no ``ts``."""
    at = lambda s: None if s is None else T0 + dt.timedelta(seconds=s)
    return [(first_id + i, i % 7, at(e), at(a)) for i, (e, a) in enumerate(pairs)]


def _plain(rows, in_time=True):
    """The sessions of ``rows``, found by walking through them in order."""
    out, gap = [], dt.timedelta(seconds=GAP)
    for _, value, ts, arrived in sorted((r for r in rows if r[2]), key=lambda r: r[2]):
        if in_time and arrived >= ts + gap:
            continue
        if out and ts < out[-1][1]:
            start, _, n, total = out.pop()
            out.append((start, ts + gap, n + 1, total + value))
        else:
            out.append((ts, ts + gap, 1, value))
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sessions_equal_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(sessions, "CELLS_PER_STRETCH", 3)  # many edges between stretches
    rng = random.Random(5)
    seconds = [rng.choice([rng.uniform(0, 3000), rng.randrange(0, 3000, 5)]) for _ in range(400)]
    # Ticks exactly one gap apart, copies, a long busy time over many stretches, and no event time.
    seconds += [-40, -30, -20.5, -20.5, None, *[4000 + 7 * i for i in range(60)]]
    rows = _ticks([(s, 9000) for s in seconds])
    got = _rows(sessions.tick_sessions(spark.createDataFrame(rows, TICK_SCHEMA)))
    assert got == _plain(rows, in_time=False) and len(got) > 50
    assert _rows(sessions.tick_sessions(spark.createDataFrame([], TICK_SCHEMA))) == []


def test_stream_appends_each_session_once(spark, scratch):
    source, args = f"{scratch}/ticks", (f"{scratch}/sessions", f"{scratch}/cp")
    os.mkdir(source)
    # The third file's first tick joins two open sessions; its second comes too late to count.
    files = [
        [(0, 0.1), (4, 4.1), (30, 30.1)],
        [(47, 47.1), (None, 47.5)],
        [(38.5, 48.2), (12, 48.5), (60, 60.1)],
        [(90, 90.1), (200, 200.1)],
    ]
    batches = [_ticks(pairs, 10 * n) for n, pairs in enumerate(files)]
    landed = [row for rows in batches for row in rows]
    run_session_stream(spark, source, *args)
    for rows in batches:
        spark.createDataFrame(rows, TICK_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_session_stream(spark, source, *args)
        # What is appended is final: later files do not change it.
        assert set(_rows(read_sessions(spark, args[0]))) <= set(_plain(landed))
    assert _rows(read_sessions(spark, args[0])) == _plain(landed)[:4]
    # As if the job had died after writing its last batch but before noting it as done.
    for name in ("3", ".3.crc"):
        if os.path.exists(f"{args[1]}/query/commits/{name}"):
            os.remove(f"{args[1]}/query/commits/{name}")
    run_session_stream(spark, source, *args)
    for _ in range(2):
        end_session_stream(spark, *args)
        assert _rows(read_sessions(spark, args[0])) == _plain(landed)

    # After the end, ticks too late to count change nothing, and one in time makes the run fail.
    spark.createDataFrame(_ticks([(100, 900)]), TICK_SCHEMA).write.mode("append").parquet(source)
    run_session_stream(spark, source, *args)
    assert _rows(read_sessions(spark, args[0])) == _plain(landed)
    spark.createDataFrame(_ticks([(901, 902)]), TICK_SCHEMA).write.mode("append").parquet(source)
    with pytest.raises(Exception, match="after its session had closed"):
        run_session_stream(spark, source, *args)


def test_files_out_of_arrival_order(spark, scratch):
    source, rows = f"{scratch}/ticks", []
    for n, second in enumerate((300, 20, 100, 28)):
        rows += (new := _ticks([(second, second + 0.1), (second + 3, second + 3.1)], 10 * n))
        spark.createDataFrame(new, TICK_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    args = f"{scratch}/sessions", f"{scratch}/cp"
    run_session_stream(spark, source, *args, disorder="5 minutes", max_files_per_trigger=1)
    end_session_stream(spark, *args)
    assert _rows(read_sessions(spark, args[0])) == _plain(rows)
    with pytest.raises(Exception, match="after its session had closed"):
        run_session_stream(spark, source, f"{scratch}/strict", f"{scratch}/cp2", max_files_per_trigger=1)
