"""Numeric fields: integers, money amounts and percentages."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmatch.functions.numbers import to_double, to_int, to_money

INTS = [
    ("1", 1),
    ("+5", 5),
    ("-0", 0),
    ("007", 7),
    ("-2147483648", -2147483648),
    ("2147483647", 2147483647),
    ("2147483648", None),
    ("x", None),
    ("1.0", None),
    ("", None),
    (" 1", None),
    ("１", None),
]

MONEY = [
    ("10.21", Decimal("10.21")),
    ("12.34", Decimal("12.34")),
    ("1e2", Decimal("100")),
    ("1.5e0", Decimal("1.5")),
    ("-0.00", Decimal("0")),
    ("6", Decimal("6")),
    (".5", Decimal("0.5")),
    ("5.", Decimal("5")),
    ("9.99e19", Decimal("99900000000000000000")),
    ("1e20", None),
    ("-1e20", None),
    ("abc", None),
    ("NaN", None),
    ("Infinity", None),
    ("-Infinity", None),
    ("0x10", None),
    ("1.5d", None),
    ("12,50", None),
    ("", None),
]

DOUBLES = [
    ("1.5e0", 1.5),
    ("-1.0", -1.0),
    ("0.0", 0.0),
    ("6", 6.0),
    ("n/a", None),
    ("NaN", None),
    ("1e400", None),
    ("Infinity", None),
]


def _eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_int(spark):
    assert _eval(spark, [v for v, _ in INTS], to_int) == [w for _, w in INTS]


def test_money(spark):
    got = _eval(spark, [v for v, _ in MONEY], to_money)
    for (text, want), value in zip(MONEY, got):
        assert value == want, text


def test_money_is_shortest_decimal_of_the_double(spark):
    # 0.1 + tiny noise has more than 15 significant digits: it goes through the double.
    got = _eval(spark, ["0.10000000000000000555"], to_money)
    assert got == [Decimal("0.1")]


def test_double(spark):
    assert _eval(spark, [v for v, _ in DOUBLES], to_double) == [w for _, w in DOUBLES]


@pytest.mark.parametrize("text", ["12.345678901234", "0.000001", "123456789.5"])
def test_money_round_trips_ordinary_prices(spark, text):
    assert _eval(spark, [text], to_money) == [Decimal(text)]
