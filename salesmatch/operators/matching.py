"""Country enrichment, routing to regions and matching of sales to customers.

A customer and a sale match when their ``match_key`` values are equal: the
phone without U+0020 spaces, ``;``, and the last name, compared exactly.
Customers with a blank country code are dropped before routing; every other
customer goes to exactly one region. Routing happens before matching, so a
key held by customers of two regions gives each of them all its sales.

Sales are the large side everywhere. The steps keep them on one hash
partitioning by ``match_key``: they are restricted to the keys of routed
customers before any nesting, so orphan sales (including walk-in sales with
an empty name and phone) never reach a collected list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmatch.functions.regions import DEFAULT_OTHER_REGION, DEFAULT_REGIONS, region_of
from salesmatch.functions.text import is_blank, match_key
from salesmatch.operators.ingest import (
    CUSTOMER_FIELDS,
    SALE_FIELDS,
    SQL_COUNTRIES,
    SQL_CUSTOMERS,
    SQL_DECIMAL_TEXT,
    SQL_FIELDS,
    SQL_SALES,
)
from salesmatch.operators.fences import fence
from salesmatch.operators.quality import FeedValidationError, require_empty, require_unique

CUSTOMER_COLUMNS = ("line_id", *CUSTOMER_FIELDS, "country_name")
SALE_STRUCT = (
    "struct<last_customer_name:string,normalized_phone:string,store_id:string,"
    "product_code:string,tx_id:string,quantity:int,price:decimal(38,18),"
    "discount:decimal(38,18),currency_code:string>"
)
SALES_ARRAY = f"array<{SALE_STRUCT}>"


def key_customers(customers: DataFrame) -> DataFrame:
    """Each parsed customer's ``line_id`` and ``match_key``."""
    return customers.select("line_id", match_key(F.col("phone_no"), F.col("last_name")).alias("match_key"))


def missing_country_codes(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Non-blank customer country codes that no accepted country line defines.

    Customers are counted per code first (a partial aggregate), then the few
    distinct codes are compared with the country list.
    """
    per_code = (
        customers.where(~is_blank(F.col("country_code")))
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    known = countries.select("country_code")
    return per_code.join(known, "country_code", "left_anti").select(
        "country_code", F.col("customers").cast("long")
    )


def enrich_country(
    customers: DataFrame,
    countries: DataFrame,
    on_missing: str = "keep",
    validate: bool = True,
) -> DataFrame:
    """Set each customer's ``country_name`` from the country with its exact code.

    The country list is small and fixed, so the planner broadcasts it and
    customers are not shuffled. With ``validate`` a country
    code repeated among accepted lines raises :class:`FeedValidationError`.
    ``on_missing="error"`` also raises when a non-blank customer code is
    unknown; the default keeps such customers with a null name.
    """
    if on_missing not in ("keep", "error"):
        raise ValueError("on_missing must be 'keep' or 'error'")
    if validate:
        require_unique(countries, "country_code", "country_code")
    if on_missing == "error":
        require_empty(missing_country_codes(customers, countries), "unknown country codes")
    names = countries.select("country_code", "country_name")
    return customers.drop("country_name").join(names, "country_code", "left").select(*CUSTOMER_COLUMNS)


def blank_country_customers(customers: DataFrame) -> DataFrame:
    """Customers whose country code is null, empty or white space only."""
    return customers.where(is_blank(F.col("country_code"))).select("line_id", *CUSTOMER_FIELDS)


def route_customers(
    enriched: DataFrame,
    regions: Mapping[str, Sequence[str]] = DEFAULT_REGIONS,
    other: str = DEFAULT_OTHER_REGION,
) -> DataFrame:
    """Enriched customers with a non-blank code, with ``region`` and ``match_key``."""
    return enriched.where(~is_blank(F.col("country_code"))).select(
        *CUSTOMER_COLUMNS,
        region_of(F.col("country_code"), regions, other).alias("region"),
        match_key(F.col("phone_no"), F.col("last_name")).alias("match_key"),
    )


def assign_region(routed: DataFrame) -> DataFrame:
    """The routing result: ``line_id, region, country_code, country_name``."""
    return routed.select("line_id", "region", "country_code", "country_name")


def split_by_region(routed: DataFrame, names: Sequence[str]) -> dict[str, DataFrame]:
    """One DataFrame per region name; together they partition ``routed``."""
    return {name: routed.where(F.col("region") == name) for name in names}


def matched_sales(sales: DataFrame, routed: DataFrame) -> DataFrame:
    """Sales whose key is held by at least one routed customer.

    A left semi join on ``match_key``: sales are shuffled once by key, and
    the result keeps that partitioning for the per-key aggregates after it.
    """
    return sales.join(routed.select("match_key"), "match_key", "left_semi")


def sales_by_key(matched: DataFrame) -> DataFrame:
    """Per key, all its sales as a sorted array of the nine sale fields."""
    sale = F.struct(*[F.col(c) for c in SALE_FIELDS])
    return matched.groupBy("match_key").agg(F.array_sort(F.collect_list(sale)).alias("sales"))


def attach_sales(routed: DataFrame, sales: DataFrame) -> DataFrame:
    """Per routed customer, every sale with its key; an empty array when none."""
    per_key = sales_by_key(matched_sales(sales, routed))
    joined = routed.join(per_key, "match_key", "left")
    arr = F.coalesce(F.col("sales"), F.array().cast(SALES_ARRAY))
    return joined.select(
        "line_id",
        "region",
        "match_key",
        F.size(arr).cast("long").alias("n_sales"),
        arr.alias("sales"),
    )


def with_holders(sales: DataFrame, routed: DataFrame) -> DataFrame:
    """``sales`` with ``matched_customers``, the number of routed customers holding each key.

    Customers are counted per key first, so the join adds one row per key and
    the sales are shuffled once. The fence gives the counts a shuffle of their
    own right below the join: only then may adaptive execution split the
    partition of a hot key, such as that of all walk-in sales. Each task hashes its
    counts and lets the sales pass by unsorted, so such a key takes no memory.
    """
    holders = fence(routed.groupBy("match_key").agg(F.count(F.lit(1)).alias("_holders")))
    out = sales.join(holders.hint("shuffle_hash"), "match_key", "left")
    return out.select(
        *sales.columns,
        F.coalesce(F.col("_holders"), F.lit(0)).cast("long").alias("matched_customers"),
    )


def sale_keys(sales: DataFrame) -> DataFrame:
    """Distinct sale keys, deduplicated per task before the shuffle."""
    return sales.select("match_key").distinct()


def orphan_sales(sales: DataFrame, routed: DataFrame) -> DataFrame:
    """Sales whose key no routed customer holds; they are left out of the report.

    Each task hashes its customers' keys and lets the sales pass by unsorted, so the
    many walk-in sales with one key take no memory.
    """
    keys = routed.select("match_key").hint("shuffle_hash")
    return sales.join(keys, "match_key", "left_anti").select(
        "line_id", *SALE_FIELDS, "match_key"
    )


def customers_without_sales(routed: DataFrame, sales: DataFrame) -> DataFrame:
    """Routed customers whose key no accepted sale carries."""
    return routed.join(sale_keys(sales), "match_key", "left_anti").select(
        "line_id", "region", "match_key", "country_code"
    )


def shared_match_keys(routed: DataFrame) -> DataFrame:
    """Keys held by routed customers of two or more regions."""
    per_key = routed.groupBy("match_key").agg(
        F.sort_array(F.collect_set("region")).alias("regions"),
        F.count(F.lit(1)).alias("customers"),
    )
    return per_key.where(F.size("regions") >= 2).select(
        "match_key", "regions", F.col("customers").cast("long")
    )


def region_country_counts(routed: DataFrame) -> DataFrame:
    """Routed customers per region and exact country code."""
    return (
        routed.groupBy("region", "country_code")
        .agg(F.max("country_name").alias("country_name"), F.count(F.lit(1)).alias("customers"))
        .select("region", "country_code", "country_name", F.col("customers").cast("long"))
    )


__all__ = [
    "FeedValidationError",
    "assign_region",
    "attach_sales",
    "blank_country_customers",
    "customers_without_sales",
    "enrich_country",
    "key_customers",
    "matched_sales",
    "missing_country_codes",
    "orphan_sales",
    "region_country_counts",
    "route_customers",
    "sales_by_key",
    "shared_match_keys",
    "split_by_region",
]

# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), for tests.

# The white space of a blank country code (Java's definition, see ``is_blank``).
SQL_BLANK = (
    r"'[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]*'"
)

SQL_ROUTED = f"""
{SQL_CUSTOMERS},
{SQL_COUNTRIES},
enriched AS (
  SELECT c.line_id, c.first_name, c.last_name, c.country_code, c.city, c.line_address,
         c.phone_no, k.country_name
  FROM customers c LEFT JOIN countries k ON c.country_code = k.country_code
),
routed AS (
  SELECT *, CASE WHEN country_code IN ('POL', 'UK') THEN 'EU' WHEN country_code = 'US' THEN 'US'
                 ELSE 'UNDEF' END AS region,
         replace(phone_no, ' ', '') || ';' || last_name AS match_key
  FROM enriched
  WHERE NOT (country_code IS NULL OR regexp_full_match(country_code, {SQL_BLANK}))
)"""

SQL_SALE_STRUCT = (
    "struct_pack(last_customer_name := last_customer_name, normalized_phone := normalized_phone,"
    " store_id := store_id, product_code := product_code, tx_id := tx_id, quantity := quantity,"
    " price := price, discount := discount, currency_code := currency_code)"
)
SQL_SALE_ORDER = (
    "last_customer_name, normalized_phone, store_id, product_code, tx_id, quantity, price,"
    " discount, currency_code"
)

SQL_SALES_BY_KEY = f"""
{SQL_SALES},
sales_by_key AS (
  SELECT match_key, list({SQL_SALE_STRUCT} ORDER BY {SQL_SALE_ORDER}) AS sales
  FROM sales WHERE match_key IN (SELECT match_key FROM routed) GROUP BY match_key
)"""

KEY_CUSTOMERS_SQL = f"""WITH {SQL_CUSTOMERS}
SELECT line_id, replace(phone_no, ' ', '') || ';' || last_name AS match_key FROM customers"""

ENRICH_COUNTRY_SQL = f"WITH {SQL_ROUTED} SELECT * FROM enriched"

BLANK_COUNTRY_CUSTOMERS_SQL = f"""WITH {SQL_CUSTOMERS}
SELECT line_id, first_name, last_name, country_code, city, line_address, phone_no FROM customers
WHERE country_code IS NULL OR regexp_full_match(country_code, {SQL_BLANK})"""

ASSIGN_REGION_SQL = f"WITH {SQL_ROUTED} SELECT line_id, region, country_code, country_name FROM routed"

MISSING_COUNTRY_CODES_SQL = f"""WITH {SQL_ROUTED}
SELECT country_code, count(*) AS customers FROM customers
WHERE NOT (country_code IS NULL OR regexp_full_match(country_code, {SQL_BLANK}))
  AND country_code NOT IN (SELECT country_code FROM countries)
GROUP BY country_code"""

ATTACH_SALES_SQL = f"""WITH {SQL_ROUTED}, {SQL_SALES_BY_KEY}
SELECT r.line_id, r.region, r.match_key, CAST(coalesce(len(s.sales), 0) AS BIGINT) AS n_sales,
       coalesce(s.sales, []) AS sales
FROM routed r LEFT JOIN sales_by_key s ON r.match_key = s.match_key"""

ORPHAN_SALES_SQL = f"""WITH {SQL_ROUTED}, {SQL_SALES}
SELECT * FROM sales WHERE match_key NOT IN (SELECT match_key FROM routed)"""

CUSTOMERS_WITHOUT_SALES_SQL = f"""WITH {SQL_ROUTED}, {SQL_SALES}
SELECT line_id, region, match_key, country_code FROM routed
WHERE match_key NOT IN (SELECT match_key FROM sales)"""

SHARED_MATCH_KEYS_SQL = f"""WITH {SQL_ROUTED}
SELECT match_key, list(DISTINCT region ORDER BY region) AS regions, count(*) AS customers
FROM routed GROUP BY match_key HAVING count(DISTINCT region) >= 2"""

REGION_COUNTRY_COUNTS_SQL = f"""WITH {SQL_ROUTED}
SELECT region, country_code, max(country_name) AS country_name, count(*) AS customers
FROM routed GROUP BY region, country_code"""

DUPLICATE_KEYS_SQL = f"""WITH {SQL_ROUTED},
stores AS (
  SELECT f[1] AS store_id FROM (SELECT {SQL_FIELDS} AS f FROM store_feed) WHERE len(f) >= 2
),
discount_codes AS (
  SELECT f[1] AS currency_code FROM (SELECT {SQL_FIELDS} AS f FROM discount_feed)
  WHERE len(f) >= 2 AND regexp_full_match(f[2], {SQL_DECIMAL_TEXT})
    AND isfinite(try_cast(f[2] AS DOUBLE))
)
SELECT 'country_code' AS kind, CAST(NULL AS VARCHAR) AS scope, country_code AS key, count(*) AS n
FROM countries GROUP BY country_code HAVING count(*) > 1
UNION ALL
SELECT 'store_id', NULL, store_id, count(*) FROM stores GROUP BY store_id HAVING count(*) > 1
UNION ALL
SELECT 'currency_code', NULL, currency_code, count(*) FROM discount_codes
GROUP BY currency_code HAVING count(*) > 1
UNION ALL
SELECT 'match_key', region, match_key, count(*) FROM routed
GROUP BY region, match_key HAVING count(*) > 1"""
