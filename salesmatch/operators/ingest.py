"""Ingestion of raw feed lines into typed tables and rejected lines.

Each parser takes a landing table (one row per raw line) and classifies every
row with a ``reason``: null when the line is accepted, ``too_few_fields`` when
it has fewer fields than its feed needs, ``bad_number`` when a numeric field
is malformed. Accepted rows become typed records keyed by ``line_id``; the
others form the rejected-lines table. Both are column expressions over the
scan, so ingestion is a single narrow stage with no shuffle.

The SQL constants at the end state the same results in DuckDB's dialect over
views named like the landing tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmatch.functions.fields import field, split_fields
from salesmatch.functions.numbers import MONEY_TYPE, to_double, to_int, to_money
from salesmatch.functions.text import match_key, remove_spaces
from salesmatch.operators.fences import fence
from salesmatch.sources.feeds import (
    COUNTRY_FEED,
    CUSTOMER_FEED,
    DISCOUNT_FEED,
    SALE_FEED,
    STORE_FEED,
)

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"

# Fields each feed needs; extra fields are ignored.
MIN_FIELDS = {
    COUNTRY_FEED: 2,
    CUSTOMER_FEED: 6,
    SALE_FEED: 9,
    STORE_FEED: 2,
    DISCOUNT_FEED: 2,
}

SALE_FIELDS = (
    "last_customer_name",
    "normalized_phone",
    "store_id",
    "product_code",
    "tx_id",
    "quantity",
    "price",
    "discount",
    "currency_code",
)
CUSTOMER_FIELDS = (
    "first_name",
    "last_name",
    "country_code",
    "city",
    "line_address",
    "phone_no",
)


LANDING_COLUMNS = ("line_id", "src_file", "line_no", "line", "loaded_at")


@dataclass(frozen=True)
class Parsed:
    """A feed's landing rows, classified into accepted typed rows and rejected lines.

    ``typed`` maps the array of a line's fields to the typed columns and the
    ``reason`` column. Each output keeps only the landing columns it needs,
    so the scan reads no more than that.
    """

    feed: str
    landing: DataFrame
    typed: Callable[[Column], list[Column]]
    columns: tuple[str, ...]

    def classify(self, keep: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
        """Landing columns ``keep`` with the typed columns and ``reason``."""
        fields = self.landing.select(*keep, split_fields("line").alias("_f"))
        return fence(fields.select(*keep, *self.typed(F.col("_f"))))

    @property
    def classified(self) -> DataFrame:
        return self.classify()

    @property
    def accepted(self) -> DataFrame:
        rows = self.classify(("line_id",))
        return rows.where(F.col("reason").isNull()).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        rows = self.classify(("line_id", "src_file", "line_no", "line"))
        return rows.where(F.col("reason").isNotNull()).select(
            F.lit(self.feed).alias("feed"), "line_id", "src_file", "line_no", "line", "reason"
        )


def _reason(n_fields: Column, need: int, numbers_ok: Column | None = None) -> Column:
    # A null line has no fields at all.
    reason = F.when(F.coalesce(n_fields, F.lit(0)) < need, F.lit(TOO_FEW_FIELDS))
    if numbers_ok is not None:
        reason = reason.when(~numbers_ok, F.lit(BAD_NUMBER))
    return reason


def _pair(first: str, second: str, feed: str) -> Callable[[Column], list[Column]]:
    def typed(f: Column) -> list[Column]:
        return [
            field(f, 1).alias(first),
            field(f, 2).alias(second),
            _reason(F.size(f), MIN_FIELDS[feed]).alias("reason"),
        ]

    return typed


def parse_countries(landing: DataFrame) -> Parsed:
    """Country lines to ``country_code, country_name``; short lines rejected."""
    typed = _pair("country_code", "country_name", COUNTRY_FEED)
    return Parsed(COUNTRY_FEED, landing, typed, ("line_id", "country_code", "country_name"))


def parse_stores(landing: DataFrame) -> Parsed:
    """Store lines to ``store_id, store_name``; short lines rejected."""
    typed = _pair("store_id", "store_name", STORE_FEED)
    return Parsed(STORE_FEED, landing, typed, ("line_id", "store_id", "store_name"))


def _discount_columns(f: Column) -> list[Column]:
    pct = to_double(field(f, 2))
    return [
        field(f, 1).alias("currency_code"),
        pct.alias("discount_pct"),
        _reason(F.size(f), MIN_FIELDS[DISCOUNT_FEED], pct.isNotNull()).alias("reason"),
    ]


def parse_discounts(landing: DataFrame) -> Parsed:
    """Discount lines to ``currency_code, discount_pct``.

    Lines with fewer than two fields, and lines whose percentage is not a
    finite decimal number, are rejected.
    """
    return Parsed(
        DISCOUNT_FEED, landing, _discount_columns, ("line_id", "currency_code", "discount_pct")
    )


def _customer_columns(f: Column) -> list[Column]:
    return [
        *[field(f, i + 1).alias(name) for i, name in enumerate(CUSTOMER_FIELDS)],
        F.lit(None).cast("string").alias("country_name"),
        _reason(F.size(f), MIN_FIELDS[CUSTOMER_FEED]).alias("reason"),
    ]


def parse_customers(landing: DataFrame) -> Parsed:
    """Customer lines to the six customer fields and a null ``country_name``.

    Lines with fewer than six fields are rejected. The phone keeps its spaces
    and dashes; a header-like line with six fields is an ordinary customer.
    """
    return Parsed(
        CUSTOMER_FEED, landing, _customer_columns, ("line_id", *CUSTOMER_FIELDS, "country_name")
    )


def _sale_columns(f: Column) -> list[Column]:
    # The columns below are named, not computed again: Java runs the larger generated code several times as slowly.
    numbers_ok = F.col("quantity").isNotNull() & F.col("price").isNotNull() & F.col("discount").isNotNull()
    return [
        field(f, 1).alias("last_customer_name"),
        remove_spaces(field(f, 2)).alias("normalized_phone"),
        field(f, 3).alias("store_id"),
        field(f, 4).alias("product_code"),
        field(f, 5).alias("tx_id"),
        to_int(field(f, 6)).alias("quantity"),
        to_money(field(f, 7)).cast(MONEY_TYPE).alias("price"),
        to_money(field(f, 8)).cast(MONEY_TYPE).alias("discount"),
        field(f, 9).alias("currency_code"),
        match_key(field(f, 2), field(f, 1)).alias("match_key"),
        _reason(F.size(f), MIN_FIELDS[SALE_FEED], numbers_ok).alias("reason"),
    ]


def parse_sales(landing: DataFrame) -> Parsed:
    """Sale lines to typed sales with their ``match_key``.

    A line is accepted when it has nine fields or more and its quantity,
    price and discount are valid; the phone loses its U+0020 spaces, and the
    key is ``normalized_phone;last_customer_name``.
    """
    return Parsed(SALE_FEED, landing, _sale_columns, ("line_id", *SALE_FIELDS, "match_key"))


PARSERS = {
    COUNTRY_FEED: parse_countries,
    CUSTOMER_FEED: parse_customers,
    SALE_FEED: parse_sales,
    STORE_FEED: parse_stores,
    DISCOUNT_FEED: parse_discounts,
}


def rejected_lines(parsed: list[Parsed]) -> DataFrame:
    """Every landing row refused by its parser, with its feed and reason."""
    out = None
    for p in parsed:
        out = p.rejected if out is None else out.unionByName(p.rejected)
    return out


def feed_reconciliation(parsed: list[Parsed]) -> DataFrame:
    """Per feed and delivered file: lines read, accepted and rejected by reason.

    ``lines = accepted + too_few_fields + bad_number`` for every file. The
    counts are partial aggregates per task before the shuffle, so a file with
    a very large share of the lines costs no more than any other.
    """
    rows = None
    for p in parsed:
        part = p.classify(("src_file", "loaded_at")).select(
            F.lit(p.feed).alias("feed"), "src_file", "reason", "loaded_at"
        )
        rows = part if rows is None else rows.unionByName(part)
    reason = F.col("reason")
    return rows.groupBy("feed", "src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason == TOO_FEW_FIELDS).alias("too_few_fields"),
        F.count_if(reason == BAD_NUMBER).alias("bad_number"),
        F.min("loaded_at").alias("first_loaded_at"),
    )


def strict_feed_check(customers: Parsed, sales: Parsed, discounts: Parsed) -> DataFrame:
    """Lines that make a run with the original, strict parsing fail.

    Strict parsing fails on a customer line with fewer than six fields and on
    a bad number in a sale or discount line that has enough fields; short
    country, store, discount and sale lines are only skipped, so they are not
    listed here.
    """
    cols = ("feed", "line_id", "line", "reason")
    short_customers = customers.rejected.select(*cols)
    bad_sales = sales.rejected.where(F.col("reason") == BAD_NUMBER).select(*cols)
    bad_discounts = discounts.rejected.where(F.col("reason") == BAD_NUMBER).select(*cols)
    return short_customers.unionByName(bad_sales).unionByName(bad_discounts)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), for tests over views named like the landing tables.

SQL_FIELDS = (
    r"string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r,]*\z', ''),"
    r" '[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r]*')"
)
SQL_DECIMAL_TEXT = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _sql_double(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, {SQL_DECIMAL_TEXT}) AND isfinite(try_cast({x} AS DOUBLE))"
        f" THEN try_cast({x} AS DOUBLE) END"
    )


def _sql_money(x: str) -> str:
    d = _sql_double(x)
    return (
        f"CASE WHEN abs({d}) < 1e20"
        f" THEN CAST(CAST({d} AS VARCHAR) AS DECIMAL(38,18)) END"
    )


SQL_INT = "CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN try_cast(f[6] AS INTEGER) END"

SQL_SALES_CHECKED = f"""
sale_checked AS (
  SELECT line_id, src_file, line_no, line, loaded_at, f, len(f) AS n,
         {SQL_INT} AS quantity, {_sql_money('f[7]')} AS price, {_sql_money('f[8]')} AS discount
  FROM (SELECT *, {SQL_FIELDS} AS f FROM sale_feed)
)"""


def _sql_sales(also: str = "") -> str:
    return f"""
{SQL_SALES_CHECKED},
sales AS (
  SELECT line_id, f[1] AS last_customer_name, replace(f[2], ' ', '') AS normalized_phone,
         f[3] AS store_id, f[4] AS product_code, f[5] AS tx_id, quantity, price, discount,
         f[9] AS currency_code, replace(f[2], ' ', '') || ';' || f[1] AS match_key{also}
  FROM sale_checked
  WHERE n >= 9 AND quantity IS NOT NULL AND price IS NOT NULL AND discount IS NOT NULL
)"""


SQL_SALES = _sql_sales()

SQL_BUSINESS_DAY = (
    "CAST(try_strptime(regexp_extract(regexp_extract(src_file, '[^/]*$'),"
    " '(?:^|[^0-9])([0-9]{8})(?:[^0-9]|$)', 1), '%Y%m%d') AS DATE)"
)

# As SQL_SALES, with the lines that stores send by themselves, and each sale's feed, business day and load time.
SQL_EVERY_SALE = f"""
sale_lines AS (SELECT 'sale_feed' AS feed, * FROM sale_feed UNION ALL SELECT 'till_feed', * FROM till_feed),
{
    _sql_sales(f", feed, {SQL_BUSINESS_DAY} AS business_day, loaded_at")
    .replace("FROM sale_feed", "FROM sale_lines")
    .replace("SELECT line_id, src_file", "SELECT feed, line_id, src_file")
}"""

SQL_CUSTOMERS = f"""
customers AS (
  SELECT line_id, f[1] AS first_name, f[2] AS last_name, f[3] AS country_code, f[4] AS city,
         f[5] AS line_address, f[6] AS phone_no, CAST(NULL AS VARCHAR) AS country_name
  FROM (SELECT *, {SQL_FIELDS} AS f FROM customer_feed)
  WHERE len(f) >= 6
)"""

SQL_COUNTRIES = f"""
countries AS (
  SELECT line_id, f[1] AS country_code, f[2] AS country_name
  FROM (SELECT *, {SQL_FIELDS} AS f FROM country_feed) WHERE len(f) >= 2
)"""

SQL_STORES = f"""
stores AS (
  SELECT line_id, f[1] AS store_id, f[2] AS store_name
  FROM (SELECT *, {SQL_FIELDS} AS f FROM store_feed) WHERE len(f) >= 2
)"""

SQL_DISCOUNTS_CHECKED = f"""
discount_checked AS (
  SELECT line_id, src_file, line_no, line, loaded_at, f, len(f) AS n,
         {_sql_double('f[2]')} AS discount_pct
  FROM (SELECT *, {SQL_FIELDS} AS f FROM discount_feed)
)"""

SQL_DISCOUNTS = f"""
{SQL_DISCOUNTS_CHECKED},
discounts AS (
  SELECT line_id, f[1] AS currency_code, discount_pct
  FROM discount_checked WHERE n >= 2 AND discount_pct IS NOT NULL
)"""

INGEST_SALES_SQL = f"WITH {SQL_SALES} SELECT * FROM sales"
INGEST_CUSTOMERS_SQL = f"WITH {SQL_CUSTOMERS} SELECT * FROM customers"
INGEST_COUNTRIES_SQL = f"WITH {SQL_COUNTRIES} SELECT * FROM countries"
INGEST_STORES_SQL = f"WITH {SQL_STORES} SELECT * FROM stores"
INGEST_DISCOUNTS_SQL = f"WITH {SQL_DISCOUNTS} SELECT * FROM discounts"

SQL_CLASSIFIED = f"""
{SQL_SALES_CHECKED},
{SQL_DISCOUNTS_CHECKED},
classified AS (
  SELECT 'sale_feed' AS feed, line_id, src_file, line_no, line, loaded_at,
         CASE WHEN n < 9 THEN 'too_few_fields'
              WHEN quantity IS NULL OR price IS NULL OR discount IS NULL THEN 'bad_number' END AS reason
  FROM sale_checked
  UNION ALL
  SELECT 'discount_feed', line_id, src_file, line_no, line, loaded_at,
         CASE WHEN n < 2 THEN 'too_few_fields' WHEN discount_pct IS NULL THEN 'bad_number' END
  FROM discount_checked
  UNION ALL
  SELECT 'customer_feed', line_id, src_file, line_no, line, loaded_at,
         CASE WHEN len({SQL_FIELDS}) < 6 THEN 'too_few_fields' END FROM customer_feed
  UNION ALL
  SELECT 'country_feed', line_id, src_file, line_no, line, loaded_at,
         CASE WHEN len({SQL_FIELDS}) < 2 THEN 'too_few_fields' END FROM country_feed
  UNION ALL
  SELECT 'store_feed', line_id, src_file, line_no, line, loaded_at,
         CASE WHEN len({SQL_FIELDS}) < 2 THEN 'too_few_fields' END FROM store_feed
)"""

REJECTED_LINES_SQL = f"""WITH {SQL_CLASSIFIED}
SELECT feed, line_id, src_file, line_no, line, reason FROM classified WHERE reason IS NOT NULL"""

FEED_RECONCILIATION_SQL = f"""WITH {SQL_CLASSIFIED}
SELECT feed, src_file, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_number') AS bad_number,
       min(loaded_at) AS first_loaded_at
FROM classified GROUP BY feed, src_file"""

STRICT_FEED_CHECK_SQL = f"""WITH {SQL_CLASSIFIED}
SELECT feed, line_id, line, reason FROM classified
WHERE (feed = 'customer_feed' AND reason = 'too_few_fields')
   OR (feed IN ('sale_feed', 'discount_feed') AND reason = 'bad_number')"""
