"""The report per business day, over sale lines and feeds made up for the tests."""

from __future__ import annotations

import datetime as dt

from salesmatch.operators.sales_figures import business_day
from tests.conftest import landing


def test_business_day_is_the_first_run_of_eight_digits_in_the_name(spark):
    days = {
        "till/20260101/ST-1_20261012_0000017.csv": dt.date(2026, 10, 12),
        "a_123456789_20261013.csv": dt.date(2026, 10, 13),
        "till/ST-1_recount_0000017.csv": None,
        "20260230.csv": None,
    }
    rows = spark.createDataFrame([(f,) for f in days], "f string")
    assert {r.f: r.d for r in rows.select("f", business_day(rows.f).alias("d")).collect()} == days
