"""The sales report on a small day of feeds, checked row by row."""

from __future__ import annotations

import pytest

from salesmatch.operators import  matching
from salesmatch.plans import queries
from tests import fixtures
from tests.helpers import write_feeds


@pytest.fixture()
def shop_feeds(spark, scratch):
    return write_feeds(spark, fixtures.shop_day(), f"{scratch}/in")


def _by_first_name(rows):
    return {r.first_name: r for r in rows}


def test_split_by_region_partitions_routed_customers(shop_feeds):
    f = shop_feeds
    parts = matching.split_by_region(f.routed, f.region_names)
    sizes = {name: df.count() for name, df in parts.items()}
    assert sizes == {"EU": 2, "US": 2, "UNDEF": 2}
    assert sum(sizes.values()) == f.routed.count()


def test_views_answer_sql(spark, shop_feeds):
    names = shop_feeds.register_views(prefix="shop_")
    assert "shop_priced_sales" in names
    rows = spark.sql(
        "SELECT r.region, count(*) AS n FROM shop_routed_customers r "
        "JOIN shop_priced_sales p ON r.match_key = p.match_key WHERE p.priced "
        "GROUP BY r.region ORDER BY r.region"
    ).collect()
    assert [(r.region, r.n) for r in rows] == [("EU", 3), ("US", 4)]


def test_lookups_ignore_faults_in_the_other_feed(spark, scratch):
    feeds = fixtures.shop_day()
    write_feeds(spark, feeds | {"discount_feed": ["GBP, 1", "GBP, 2"]}, f"{scratch}/a")
    write_feeds(spark, feeds | {"store_feed": ["H7, A", "H7, B"]}, f"{scratch}/b")
    stores = {r.store_id: r.store_name for r in queries.lookup_stores(spark, f"{scratch}/a").collect()}
    assert stores == {"H7": "Harbour", "H8": "Harbour", "K1": "Kiosk", "M3": "Market", "Z9": None}
    rates = {r.currency_code: r.discount_pct for r in queries.lookup_discounts(spark, f"{scratch}/b").collect()}
    assert rates == {"GBP": 1.5, "SEK": 7.0, "TRY": 12.0, "EUR": None}
