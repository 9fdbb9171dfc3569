"""Store figures: subtotals, early limits and estimates over many days."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from salesmatch.operators import store_figures
from salesmatch.plans import queries as q
from tests.compare import duckdb_rows


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_subtotals_are_the_sums_of_their_parts(spark, data_dir, table_set):
    rows = q.sales_totals_cube(spark, os.path.join(data_dir, table_set)).collect()
    parts, totals = defaultdict(int), {}
    for r in rows:
        if r.by_month and r.by_region and r.by_store:
            for month in (r.business_month, "all"):
                for region in (r.region, "all"):
                    for store in (r.store_name, "all"):
                        parts[r.currency_code, month, region, store] += r.sales
        split = (r.by_month, r.business_month), (r.by_region, r.region), (r.by_store, r.store_name)
        totals[(r.currency_code, *[v if by else "all" for by, v in split])] = r.sales
    assert len(rows) == len(totals) and totals == parts


def test_top_customers_are_limited_before_the_shuffle_by_store(spark, data_dir):
    df = q.top_customers_by_store(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    limit = plan.index("WindowGroupLimit")
    assert "Exchange" in plan[limit : plan.index("WindowGroupLimit", limit + 1)]


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_active_customers_come_close_to_the_exact_numbers(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    _, exact = duckdb_rows(store_figures.ACTIVE_CUSTOMERS_SQL, folder)
    exact = {(store, day): n for store, day, n in exact}
    found = {(r.store_name, r.business_day): r.active_customers for r in q.active_customers_by_store(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert max(abs(found[k] - n) / n for k, n in exact.items()) < 0.1
