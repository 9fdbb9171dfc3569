"""Validation and conversion of numeric feed fields.

Quantities are 32-bit integers written with an optional sign and ASCII digits.
Prices, sale discounts and discount percentages are decimal numbers with an
optional sign, point and exponent; NaN, infinities and other text are
malformed. Money amounts are read as a double and kept as the shortest decimal
text of that double, in ``decimal(38,18)``; amounts of 1e20 or more in
magnitude do not fit and are malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,18)"
# Largest magnitude (exclusive) of a money amount.
MONEY_LIMIT = 1e20

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# Any decimal text with at most this many significant digits is the shortest
# form of the double it parses to, so it can be converted without the double.
EXACT_DIGITS = 15


def is_valid_int(text: Column) -> Column:
    """True when ``text`` is an integer within the 32-bit range."""
    return F.coalesce(to_int(text).isNotNull(), F.lit(False))


def to_int(text: Column) -> Column:
    """The 32-bit integer written in ``text``, or null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """The finite double written in ``text`` as a decimal number, or null."""
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def is_valid_double(text: Column) -> Column:
    """True when ``text`` is a decimal number with a finite double value."""
    return F.coalesce(to_double(text).isNotNull(), F.lit(False))


def _significant_digits(text: Column) -> Column:
    mantissa = F.regexp_replace(F.regexp_replace(text, r"[eE].*\z", ""), r"[^0-9]", "")
    return F.length(F.regexp_replace(mantissa, r"\A0+|0+\z", ""))


# Characters a decimal number may contain; the decimal cast alone would also
# accept non-ASCII digits.
NON_DECIMAL_CHARS = r"[^0-9.eE+-]"


def to_money(text: Column) -> Column:
    """The amount in ``text`` as ``decimal(38,18)``, or null when malformed.

    The decimal cast accepts exactly the decimal-number grammar (sign,
    digits, point, exponent) and fails beyond 1e20, so for the usual short
    amounts it is the whole check. Text with more than 15 significant digits
    goes through the double, whose shortest form is kept.
    """
    exact = F.when(~text.rlike(NON_DECIMAL_CHARS), text.try_cast(MONEY_TYPE))
    # The grammar is already checked, so the double cast sees a decimal number;
    # the decimal cast of the double fails beyond 1e20 in magnitude.
    via_double = text.try_cast("double").try_cast(MONEY_TYPE)
    # Short text is decided first and alone: evaluating the long-text branch
    # for every row would triple the cost of the common case.
    long_text = F.when(
        exact.isNotNull(),
        F.when(_significant_digits(text) <= EXACT_DIGITS, exact).otherwise(via_double),
    )
    return F.when(F.length(text) <= EXACT_DIGITS, exact).otherwise(long_text)


def is_valid_money(text: Column) -> Column:
    """True when ``text`` is a finite amount below 1e20 in magnitude."""
    return F.coalesce(to_money(text).isNotNull(), F.lit(False))
