"""Repeated keys and strict modes make the report fail instead of guessing."""

from __future__ import annotations

import pytest

from salesmatch.operators import matching, quality
from tests import fixtures
from tests.helpers import write_feeds


def _with(extra: dict[str, list[str]]) -> dict[str, list[str]]:
    feeds = fixtures.shop_day()
    for k, v in extra.items():
        feeds[k] = feeds[k] + v
    return feeds


def test_identical_repeated_lines_still_count(spark, scratch):
    feeds = write_feeds(spark, _with({"store_feed": ["H8, Harbour"]}), f"{scratch}/in", validate=False)
    assert [(d.kind, d.key, d.n) for d in feeds.duplicate_keys().collect()] == [("store_id", "H8", 2)]


def test_strict_country_enrichment(spark, scratch):
    feeds = write_feeds(spark, fixtures.shop_day(), f"{scratch}/in")
    missing = {
        (m.country_code, m.customers)
        for m in matching.missing_country_codes(feeds.customers.accepted, feeds.countries.accepted).collect()
    }
    assert missing == {("PT", 1), ("us", 1)}
    with pytest.raises(quality.FeedValidationError):
        matching.enrich_country(feeds.customers.accepted, feeds.countries.accepted, on_missing="error")
    kept = matching.enrich_country(feeds.customers.accepted, feeds.countries.accepted)
    assert kept.count() == 7
