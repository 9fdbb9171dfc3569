"""Text predicates and the customer-sale match key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's notion of white space: Unicode space separators except the no-break
# spaces, line and paragraph separators, and the ASCII controls TAB, LF, VT,
# FF, CR and FS, GS, RS, US.
BLANK_TEXT = r"\A\p{javaWhitespace}*\z"

KEY_SEPARATOR = ";"


def is_blank(text: Column) -> Column:
    """True when ``text`` is null, empty or made only of white space."""
    return text.isNull() | text.rlike(BLANK_TEXT)


def remove_spaces(text: Column) -> Column:
    """``text`` without U+0020 spaces; every other character is kept."""
    return F.replace(text, F.lit(" "), F.lit(""))


def match_key(phone: Column, last_name: Column) -> Column:
    """Key linking sales to customers: phone without spaces, ``;``, last name.

    A null part counts as empty text, so the key itself is never null.
    """
    return F.concat(
        F.coalesce(remove_spaces(phone), F.lit("")),
        F.lit(KEY_SEPARATOR),
        F.coalesce(last_name, F.lit("")),
    )
