"""Named queries over a folder of landing tables.

Every function takes a session and a folder holding the landing tables as
``<table>.parquet`` and returns a DataFrame. Queries that are jobs (they write
tables or run a stream) write into a new folder under the shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.operators import (
    deliveries,
    ingest,
    lookups,
    matching,
    quality,
    sales_figures,
    store_figures,
    windows,
)
from salesmatch.plans.feeds import Feeds, checked_feeds
from salesmatch.plans.window_job import run_windowed_count_job
from salesmatch.session import work_dir
from salesmatch.sources.feeds import (
    COUNTRY_FEED,
    CUSTOMER_FEED,
    DISCOUNT_FEED,
    SALE_FEED,
    STORE_FEED,
)
from salesmatch.sources.feeds import read_landing
from salesmatch.sources.sinks import read_table, write_table
from salesmatch.sources.ticks import read_ticks
from salesmatch.streaming.distinct import read_distinct, run_distinct_stream
from salesmatch.streaming.sales import read_appended, run_sales_ingest_stream
from salesmatch.streaming.schedule import replay_schedule
from salesmatch.streaming.sessions import end_session_stream, read_sessions, run_session_stream
from salesmatch.streaming.ticks import (
    end_windowed_stream,
    read_windows,
    run_windowed_complete_stream,
    run_windowed_stream,
)
from salesmatch.streaming.waiting import end_customer_match_stream, read_matches, run_customer_match_stream

TICKS = "tick_events"
TILL_FEED = "till_feed"


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_ticks(spark, _table(folder, TICKS))


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new work folder and read back."""
    target = work_dir(df.sparkSession, name)
    write_table(df, target)
    return read_table(df.sparkSession, target)


# -- ingestion ---------------------------------------------------------------


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing row of the five feeds that its parser refused, with feed and reason."""
    return ingest.rejected_lines(Feeds.in_folder(spark, folder).parsed)


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and delivered file: lines read, accepted and rejected by reason."""
    return ingest.feed_reconciliation(Feeds.in_folder(spark, folder).parsed)


def strict_feed_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that would make a run with the strict original parsing fail."""
    f = Feeds.in_folder(spark, folder)
    return ingest.strict_feed_check(f.customers, f.sales, f.discounts)


# -- customers and matching ---------------------------------------------------


def key_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed customer's match key."""
    return matching.key_customers(Feeds.in_folder(spark, folder).customers.accepted)


def enrich_country(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed customers with the name of the country with their exact code (null when unknown)."""
    return Feeds.in_folder(spark, folder).enriched


def missing_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank customer country codes that no country line defines, with customer counts."""
    f = Feeds.in_folder(spark, folder)
    return matching.missing_country_codes(f.customers.accepted, f.countries.accepted)


def blank_country_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers dropped before routing for a missing or blank country code."""
    return matching.blank_country_customers(Feeds.in_folder(spark, folder).customers.accepted)


def assign_region(spark: SparkSession, folder: str) -> DataFrame:
    """The region of every enriched customer with a non-blank country code."""
    return matching.assign_region(Feeds.in_folder(spark, folder).routed)


def region_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Routed customers per region and exact country code."""
    return matching.region_country_counts(Feeds.in_folder(spark, folder).routed)


def shared_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys held by routed customers of two or more regions."""
    return matching.shared_match_keys(Feeds.in_folder(spark, folder).routed)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup codes and region match keys that repeat; the report refuses to run on any."""
    return Feeds.in_folder(spark, folder, validate=False).duplicate_keys()


def attach_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per routed customer, the sorted array of all sales with its key."""
    f = Feeds.in_folder(spark, folder)
    return matching.attach_sales(f.routed, f.sales.accepted)


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose key no routed customer holds, written as a table."""
    f = Feeds.in_folder(spark, folder)
    return _written(matching.orphan_sales(f.sales.accepted, f.routed), "orphan_sales")


def customers_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Routed customers whose key no sale carries."""
    f = Feeds.in_folder(spark, folder)
    return matching.customers_without_sales(f.routed, f.sales.accepted)


# -- lookups and discounts ----------------------------------------------------


def lookup_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale's store name by exact store id (null when unknown)."""
    f = Feeds.in_folder(spark, folder)
    return lookups.lookup_stores(f.sales.accepted, f.stores.accepted)


def lookup_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale's currency discount percentage (null when unknown)."""
    f = Feeds.in_folder(spark, folder)
    return lookups.lookup_discounts(f.sales.accepted, f.discounts.accepted)


def store_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Store names shared by two or more store ids."""
    return lookups.store_chains(Feeds.in_folder(spark, folder).stores.accepted)


def integrity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Attached sales whose store or currency is unknown, per customer and sale, written as a table."""
    f = Feeds.in_folder(spark, folder)
    matched = matching.matched_sales(f.sales.accepted, f.routed)
    found = lookups.violations_of_matched(matched, f.routed, f.stores.accepted, f.discounts.accepted)
    return _written(found, "integrity_violations")


def enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its lookups, priced flag and number of routed customers holding its key."""
    f = Feeds.in_folder(spark, folder)
    return lookups.enriched_sales(f.priced, f.routed)


# -- the report ---------------------------------------------------------------


def vendor_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, sales, units and amounts per region, store name and currency."""
    f = Feeds.in_folder(spark, folder)
    return sales_figures.vendor_sales_report(f.routed, *f.report_sources)


def orphan_sale_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that orphan sales would match if phone punctuation and name case were ignored."""
    f = Feeds.in_folder(spark, folder)
    return sales_figures.orphan_sale_candidates(f.sales.accepted, f.routed)


def orphan_sales_one_digit_off(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose phone differs in one digit from that of an orphan sale without a candidate."""
    f = Feeds.in_folder(spark, folder)
    return sales_figures.orphan_sales_one_digit_off(f.sales.accepted, f.routed)


def sales_totals_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per region, store name and currency with all subtotals, over the sale and till files."""
    f = Feeds.in_folder(spark, folder)
    return store_figures.sales_totals_cube(f.routed, f.every_sale([_table(folder, TILL_FEED)]), f.stores.accepted)


def top_customers_by_store(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The customers with the most sales in each store name, over the sale and till files."""
    f = Feeds.in_folder(spark, folder)
    return store_figures.top_customers_by_store(f.routed, f.every_sale([_table(folder, TILL_FEED)]), f.stores.accepted, k)


def active_customers_by_store(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Distinct customers per store name over the last days, from daily summaries written as a table."""
    f = Feeds.in_folder(spark, folder)
    sales = f.every_sale([_table(folder, TILL_FEED)])
    summaries = _written(store_figures.daily_customer_summaries(f.routed, sales, f.stores.accepted), "customer_summaries")
    return store_figures.active_customers(summaries, days)


# -- ticks ----------------------------------------------------------------------


def unit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick replaced by the constant 1, keeping its event time."""
    return windows.unit_rows(_ticks(spark, folder))


def tumbling_window(spark: SparkSession, folder: str, length: str = "1 second") -> DataFrame:
    """Each tick with the bounds of its event-time window."""
    return windows.tumbling_window(_ticks(spark, folder), length)


def global_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of ticks; no row for an empty table."""
    return windows.global_count(_ticks(spark, folder))


def windowed_sum(spark: SparkSession, folder: str, length: str = "1 second") -> DataFrame:
    """The sum of tick values per non-empty event-time window."""
    return windows.windowed_sum(_ticks(spark, folder), length)


def hourly_windowed_count(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks per one-hour event-time window."""
    return windows.windowed_count(_ticks(spark, folder), "1 hour")


def late_ticks(
    spark: SparkSession, folder: str, length: str = "1 second", lateness: str = "0 seconds"
) -> DataFrame:
    """Ticks that arrived after their window closed, and by how much."""
    return windows.late_ticks(_ticks(spark, folder), length, lateness)


def windowed_count_job(spark: SparkSession, folder: str, length: str = "1 second") -> DataFrame:
    """Runs the batch count job into a new target; returns the written counts."""
    target = f"{work_dir(spark, 'windowed_count_job')}/counts"
    run_windowed_count_job(spark, _table(folder, TICKS), target, length)
    return read_table(spark, target)


def _stream_windows(spark: SparkSession, folder: str, name: str, agg: str) -> DataFrame:
    base = work_dir(spark, name)
    run_windowed_stream(spark, _table(folder, TICKS), f"{base}/windows", f"{base}/checkpoint", agg)
    end_windowed_stream(spark, f"{base}/windows", f"{base}/checkpoint")
    return read_windows(spark, f"{base}/windows")


def windowed_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the ticks and appends each closed window's count of on-time ticks."""
    return _stream_windows(spark, folder, "windowed_count_stream", "count")


def windowed_sum_stream(spark: SparkSession, folder: str) -> DataFrame:
    """As windowed_count_stream, with the sum of tick values."""
    return _stream_windows(spark, folder, "windowed_sum_stream", "sum")


def windowed_count_complete_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the ticks and keeps the full count table, late ticks included."""
    base = work_dir(spark, "windowed_count_complete_stream")
    run_windowed_complete_stream(
        spark, _table(folder, TICKS), f"{base}/windows", f"{base}/checkpoint"
    )
    return spark.read.parquet(f"{base}/windows")


def scheduled_tick_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly streaming runs that count ticks per second, and what each run read, dropped and closed."""
    return replay_schedule(spark, _ticks(spark, folder), work_dir(spark, "scheduled_tick_counts"))


def sales_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the sale lines into appended typed sales and rejected lines."""
    base = work_dir(spark, "sales_ingest_stream")
    run_sales_ingest_stream(
        spark,
        _table(folder, SALE_FEED),
        f"{base}/sales",
        f"{base}/checkpoint",
    )
    return read_appended(spark, f"{base}/sales")


def deduplicated_tick_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the ticks into a table that holds each of them once, however often it was delivered."""
    base = work_dir(spark, "deduplicated_tick_stream")
    run_distinct_stream(spark, _table(folder, TICKS), f"{base}/ticks", f"{base}/checkpoint")
    return read_distinct(spark, f"{base}/ticks")


def tick_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the ticks and appends each burst of them once, when it is over."""
    base = work_dir(spark, "tick_sessions_stream")
    run_session_stream(spark, _table(folder, TICKS), f"{base}/sessions", f"{base}/checkpoint")
    end_session_stream(spark, f"{base}/sessions", f"{base}/checkpoint")
    return read_sessions(spark, f"{base}/sessions")


def sales_customer_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams customers and sales into their matches; a sale waits a week for its customer."""
    base = work_dir(spark, "sales_customer_stream")
    sales = {feed: _table(folder, feed) for feed in (SALE_FEED, TILL_FEED)}
    run_customer_match_stream(spark, _table(folder, CUSTOMER_FEED), sales, f"{base}/matches", f"{base}/checkpoint")
    end_customer_match_stream(spark, f"{base}/matches", f"{base}/checkpoint")
    return read_matches(spark, f"{base}/matches")


# -- delivery audits --------------------------------------------------------------


def repeated_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sale line texts delivered more than once."""
    return deliveries.repeated_lines(read_landing(spark, _table(folder, SALE_FEED)))


def late_sale_files(spark: SparkSession, folder: str) -> DataFrame:
    """Sale files loaded after a file of a later business day."""
    return deliveries.late_files(read_landing(spark, _table(folder, SALE_FEED)))
