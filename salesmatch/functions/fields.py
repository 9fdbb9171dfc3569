"""Splitting of feed lines into fields.

Feed lines use a simple delimited format: fields are separated by a comma
together with any white space on either side of it, quotes are ordinary
characters, empty fields at the end of a line do not count, and white space at
either end of the line is kept. ``spark.read.csv`` cannot express this (it
honours quotes and keeps trailing empty fields), so lines are split with
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that may surround a separator: space, tab, LF, VT, FF and CR.
WHITE = r"[ \t\n\x0B\f\r]"
# One separator: a comma with the white space around it.
SEPARATOR = WHITE + r"*," + WHITE + r"*"
# Separators and blank fields at the end of a line, which do not form fields.
TRAILING_EMPTY_FIELDS = WHITE + r"*,[ \t\n\x0B\f\r,]*\z"


def split_fields(line: Column | str) -> Column:
    """Array of the fields of a feed line (never null for a non-null line)."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(col, TRAILING_EMPTY_FIELDS, ""), SEPARATOR, -1)


def field_count(fields: Column) -> Column:
    """Number of fields in an array built by :func:`split_fields`."""
    return F.size(fields)


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position, null when the line is shorter."""
    return F.get(fields, position - 1)
