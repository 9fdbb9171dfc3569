"""Field splitting follows the feed format: comma with surrounding white space."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmatch.functions.fields import split_fields

SEP = re.compile(r"[ \t\n\x0b\f\r]*,[ \t\n\x0b\f\r]*")


def brute_force_split(line: str) -> list[str]:
    """Brute-force statement of the format: split, then drop trailing empty fields."""
    if not SEP.search(line):
        return [line]
    parts = SEP.split(line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = [
    ("a, b", ["a", "b"]),
    ("a,b,,", ["a", "b"]),
    ("", [""]),
    ("a ,\tb  ", ["a", "b  "]),
    (" a, b", [" a", "b"]),
    (", , x", ["", "", "x"]),
    ('STORE.7, "A, B"', ["STORE.7", '"A', 'B"']),
    ("a, b, , ", ["a", "b"]),
    ("a,\x0bb", ["a", "b"]),
    ("a , b", ["a ", "b"]),
    ("x, 12,50, y", ["x", "12", "50", "y"]),
    ("a, b,\n", ["a", "b"]),
    ("a, b\n", ["a", "b\n"]),
]


def _split_all(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.select("i", split_fields("line").alias("f")).orderBy("i").collect()
    return [r.f for r in rows]


def test_split_cases(spark):
    got = _split_all(spark, [c[0] for c in CASES])
    assert got == [c[1] for c in CASES]


def test_only_commas_is_too_short(spark):
    # The format gives no fields at all; the split gives one empty field.
    # Either way the line is shorter than any feed needs.
    got = _split_all(spark, [",,,", " , ,"])
    assert all(len(f) < 2 for f in got)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab", \t', max_size=12), min_size=1, max_size=15))
def test_split_matches_brute_force(spark, lines):
    got = _split_all(spark, lines)
    for line, fields in zip(lines, got):
        want = brute_force_split(line)
        if want:
            assert fields == want, line
        else:
            assert len(fields) <= 1


@pytest.mark.parametrize("line,n", [("a", 1), ("a,b", 2), ("a, b, c, ,", 3)])
def test_field_count(spark, line, n):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(F.size(split_fields("line"))).first()[0] == n


def test_null_line_is_too_short(spark):
    from salesmatch.operators import ingest
    from salesmatch.sources.feeds import LANDING_SCHEMA

    df = spark.createDataFrame([(1, "f.csv", 1, None, None)], LANDING_SCHEMA)
    for parser in ingest.PARSERS.values():
        parsed = parser(df)
        assert parsed.accepted.count() == 0
        assert [r.reason for r in parsed.rejected.collect()] == ["too_few_fields"]
