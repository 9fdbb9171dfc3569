"""Column expressions shared by the ingestion and matching steps."""

from salesmatch.functions.fields import field, field_count, split_fields
from salesmatch.functions.numbers import (
    is_valid_double,
    is_valid_int,
    is_valid_money,
    to_double,
    to_int,
    to_money,
)
from salesmatch.functions.text import is_blank, match_key, remove_spaces

__all__ = [
    "field",
    "field_count",
    "split_fields",
    "is_valid_double",
    "is_valid_int",
    "is_valid_money",
    "to_double",
    "to_int",
    "to_money",
    "is_blank",
    "match_key",
    "remove_spaces",
]
