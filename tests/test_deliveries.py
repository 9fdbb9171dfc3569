"""Delivery audits on files built by the test."""

from __future__ import annotations

import datetime as dt

from salesmatch.operators import deliveries
from salesmatch.sources.feeds import LANDING_SCHEMA


def _rows(spark, files):
    rows, line_id = [], 1
    for name, loaded_at, lines in files:
        for i, line in enumerate(lines):
            rows.append((line_id, name, i + 1, line, loaded_at))
            line_id += 1
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_late_files_and_repeats(spark):
    day = dt.datetime(2026, 10, 1)
    landing = _rows(
        spark,
        [
            ("pos/sales_20261001_030000.csv", day, ["A, 1", "B, 2"]),
            ("pos/sales_20261003_030000.csv", day + dt.timedelta(days=2), ["C, 3", "A, 1"]),
            # The business day of 2 October lands after the file of 3 October.
            ("pos/sales_20261002_030000.csv", day + dt.timedelta(days=4), ["A, 1", "D"]),
        ],
    )
    late = deliveries.late_files(landing).collect()
    assert [(r.src_file, r.days_late, r.lines) for r in late] == [("pos/sales_20261002_030000.csv", 1, 2)]
    repeated = deliveries.repeated_lines(landing).collect()
    assert [(r.line, r.deliveries, r.files, r.first_line_id) for r in repeated] == [("A, 1", 3, 3, 1)]


def test_files_without_a_day_in_their_name_are_never_late(spark):
    day = dt.datetime(2026, 10, 1)
    files = [("till/a_20261003_1.csv", day, ["A, 1"]), ("till/recount.csv", day + dt.timedelta(days=1), ["B, 2"])]
    late = deliveries.late_files(_rows(spark, [*files, ("till/b_20261001_2.csv", day + dt.timedelta(days=2), ["C, 3"])]))
    assert [(r.src_file, r.days_late) for r in late.collect()] == [("till/b_20261001_2.csv", 2)]
