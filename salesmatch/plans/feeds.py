"""The five raw feeds of the sales report, parsed and combined on demand."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmatch.functions.regions import DEFAULT_OTHER_REGION, DEFAULT_REGIONS, region_names
from salesmatch.operators import ingest, lookups, matching, quality, sales_figures
from salesmatch.sources.feeds import (
    COUNTRY_FEED,
    CUSTOMER_FEED,
    DISCOUNT_FEED,
    FEEDS,
    SALE_FEED,
    STORE_FEED,
    read_landing,
)


class Feeds:
    """Landing tables of one delivery, with their parsed and derived forms.

    ``sources`` maps each feed name to a Parquet path; :meth:`in_folder`
    builds it for a folder holding ``<feed>.parquet`` tables. Every property
    is a lazy DataFrame; only the key checks run Spark jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, str],
        regions: Mapping[str, Sequence[str]] = DEFAULT_REGIONS,
        other_region: str = DEFAULT_OTHER_REGION,
        validate: bool = True,
    ) -> None:
        missing = [f for f in FEEDS if f not in sources]
        if missing:
            raise ValueError(f"missing feeds: {missing}")
        self.spark = spark
        self.sources = dict(sources)
        self.regions = regions
        self.other_region = other_region
        self.validate = validate

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "Feeds":
        folder = folder.rstrip("/")
        return cls(spark, {f: f"{folder}/{f}.parquet" for f in FEEDS}, **kwargs)

    def landing(self, feed: str) -> DataFrame:
        return read_landing(self.spark, self.sources[feed])

    @cached_property
    def countries(self) -> ingest.Parsed:
        return ingest.parse_countries(self.landing(COUNTRY_FEED))

    @cached_property
    def customers(self) -> ingest.Parsed:
        return ingest.parse_customers(self.landing(CUSTOMER_FEED))

    @cached_property
    def sales(self) -> ingest.Parsed:
        return ingest.parse_sales(self.landing(SALE_FEED))

    @cached_property
    def stores(self) -> ingest.Parsed:
        return ingest.parse_stores(self.landing(STORE_FEED))

    @cached_property
    def discounts(self) -> ingest.Parsed:
        return ingest.parse_discounts(self.landing(DISCOUNT_FEED))

    @property
    def parsed(self) -> list[ingest.Parsed]:
        return [self.countries, self.customers, self.sales, self.stores, self.discounts]

    @property
    def region_names(self) -> list[str]:
        return region_names(self.regions, self.other_region)

    @cached_property
    def enriched(self) -> DataFrame:
        return matching.enrich_country(
            self.customers.accepted, self.countries.accepted, validate=self.validate
        )

    @cached_property
    def routed(self) -> DataFrame:
        return matching.route_customers(self.enriched, self.regions, self.other_region)

    @property
    def report_sources(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Accepted sales, stores and discounts, the report's inputs beside customers."""
        return self.sales.accepted, self.stores.accepted, self.discounts.accepted

    def every_sale(self, tills: Sequence[str] = ()) -> DataFrame:
        """Accepted sales of the sale feed and of the landing tables ``tills``, with business day and load time.

        ``line_id`` is unique only within each of these tables.
        """
        sales = sales_figures.dated_sales(self.sales)
        for path in tills:
            sales = sales.unionByName(sales_figures.dated_sales(ingest.parse_sales(read_landing(self.spark, path))))
        return sales

    @cached_property
    def priced(self) -> DataFrame:
        return lookups.price_sales(
            self.sales.accepted,
            self.stores.accepted,
            self.discounts.accepted,
            validate=self.validate,
        )

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the parsed and derived tables as temporary views for SQL.

        Views: ``countries``, ``customers``, ``sales``, ``stores``,
        ``discounts`` (accepted rows), ``rejected_lines``, ``routed_customers``
        and ``priced_sales``, each name preceded by ``prefix``. Returns the
        names registered.
        """
        from salesmatch.operators.ingest import rejected_lines

        views = {
            "countries": self.countries.accepted,
            "customers": self.customers.accepted,
            "sales": self.sales.accepted,
            "stores": self.stores.accepted,
            "discounts": self.discounts.accepted,
            "rejected_lines": rejected_lines(self.parsed),
            "routed_customers": self.routed,
            "priced_sales": self.priced,
        }
        names = []
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    @cached_property
    def priced_for_totals(self) -> DataFrame:
        """Input for per-key discount maxima and sale counts.

        These are the distinct key, store and currency combinations with
        their sale counts, so the store list is never joined per sale.
        """
        if self.validate:
            lookups.store_names(self.stores.accepted)
            lookups.discount_rates(self.discounts.accepted)
        return lookups.price_combinations(*self.report_sources)

    def duplicate_keys(self) -> DataFrame:
        """Repeated lookup codes, and match keys repeated within a region.

        Regions depend only on the country code, so customers are routed
        without the country join here; a repeated country code cannot
        multiply customers and show up twice.
        """
        unenriched = matching.route_customers(
            self.customers.accepted, self.regions, self.other_region
        )
        return quality.duplicate_keys(
            self.countries.accepted, self.stores.accepted, self.discounts.accepted, unenriched
        )

    def check_report_keys(self) -> None:
        """Raise when a lookup key or a region's match key repeats."""
        quality.require_empty(self.duplicate_keys(), "keys that must be unique repeat")


def checked_feeds(spark: SparkSession, folder: str, **kwargs) -> Feeds:
    """Feeds of ``folder`` after the report's key checks passed (one Spark job)."""
    feeds = Feeds.in_folder(spark, folder, validate=False, **kwargs)
    feeds.check_report_keys()
    return feeds
