"""Routing of customers to sales regions by country code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region of each country code; codes are compared exactly and case-sensitively.
DEFAULT_REGIONS: Mapping[str, Sequence[str]] = {"EU": ("POL", "UK"), "US": ("US",)}
# Region of every other non-blank code.
DEFAULT_OTHER_REGION = "UNDEF"


def region_of(
    country_code: Column,
    regions: Mapping[str, Sequence[str]] = DEFAULT_REGIONS,
    other: str = DEFAULT_OTHER_REGION,
) -> Column:
    """Region name for a country code, ``other`` when no region lists it."""
    expr = None
    for region, codes in regions.items():
        cond = country_code.isin(list(codes))
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def region_names(
    regions: Mapping[str, Sequence[str]] = DEFAULT_REGIONS,
    other: str = DEFAULT_OTHER_REGION,
) -> list[str]:
    """All region names, the catch-all region last."""
    return [*regions.keys(), other]
