"""Store and currency lookups for sales, and their integrity checks.

A sale is *priced* when its store id names an accepted store and its currency
has an accepted discount percentage; only priced sales feed the discount map.
Both lookups are plain joins: the planner broadcasts a list that is small (the
currencies always are) and otherwise shuffles by ``store_id``, where adaptive
execution splits partitions of very popular stores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmatch.operators.ingest import SALE_FIELDS, SQL_DISCOUNTS, SQL_SALES, SQL_STORES
from salesmatch.operators.matching import SQL_ROUTED, with_holders
from salesmatch.operators.quality import require_unique


def store_names(stores: DataFrame, validate: bool = True) -> DataFrame:
    """``store_id, store_name`` of accepted stores, checked for unique ids."""
    if validate:
        require_unique(stores, "store_id", "store_id")
    return stores.select("store_id", "store_name")


def discount_rates(discounts: DataFrame, validate: bool = True) -> DataFrame:
    """``currency_code, discount_pct`` of accepted discounts, checked for unique codes."""
    if validate:
        require_unique(discounts, "currency_code", "currency_code")
    return discounts.select("currency_code", "discount_pct")


def price_sales(
    sales: DataFrame,
    stores: DataFrame,
    discounts: DataFrame,
    validate: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sales with ``store_name``, ``discount_pct``, the ``priced`` flag and the columns ``keep``.

    Both lookups are left joins, so every sale is kept; a miss gives null.
    """
    names = store_names(stores, validate)
    rates = discount_rates(discounts, validate)
    out = sales.join(names, "store_id", "left").join(rates, "currency_code", "left")
    priced = F.col("store_name").isNotNull() & F.col("discount_pct").isNotNull()
    return out.select(
        "line_id", *SALE_FIELDS, "match_key", "store_name", "discount_pct", priced.alias("priced"), *keep
    )


def price_combinations(
    sales: DataFrame,
    stores: DataFrame,
    discounts: DataFrame,
) -> DataFrame:
    """Distinct ``(match_key, store_id, currency_code)`` of ``sales``, priced.

    A key's sales use only a few stores and currencies, so the lookups see
    far fewer rows than there are sales. The combinations are counted in each
    task before any shuffle, so neither a hot key nor a large store list moves
    the sales themselves.
    """
    combos = sales.groupBy("match_key", "store_id", "currency_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    names, rates = store_names(stores, validate=False), discount_rates(discounts, validate=False)
    out = combos.join(names, "store_id", "left").join(rates, "currency_code", "left")
    priced = F.col("store_name").isNotNull() & F.col("discount_pct").isNotNull()
    return out.select(
        "match_key", "store_id", "currency_code", "n", "store_name", "discount_pct", priced.alias("priced")
    )


def lookup_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Each sale's ``line_id``, ``store_id`` and store name (null when unknown)."""
    names = store_names(stores)
    return sales.join(names, "store_id", "left").select("line_id", "store_id", "store_name")


def lookup_discounts(sales: DataFrame, discounts: DataFrame) -> DataFrame:
    """Each sale's ``line_id``, ``currency_code`` and percentage (null when unknown)."""
    rates = discount_rates(discounts)
    return sales.join(rates, "currency_code", "left").select("line_id", "currency_code", "discount_pct")


def integrity_violations(priced: DataFrame, routed: DataFrame) -> DataFrame:
    """Attached sales whose store or currency is unknown, one row per customer and sale.

    Only unpriced sales are joined to customers, so the join sees a small
    share of the sales.
    """
    bad = priced.where(~F.col("priced"))
    customers = routed.select(
        F.col("line_id").alias("customer_line_id"), "region", "match_key"
    )
    return bad.join(customers, "match_key", "inner").select(
        "region",
        "customer_line_id",
        "match_key",
        F.col("line_id").alias("sale_line_id"),
        "tx_id",
        "store_id",
        "currency_code",
        F.col("store_name").isNull().alias("unknown_store"),
        F.col("discount_pct").isNull().alias("unknown_currency"),
    )


def violations_of_matched(
    matched: DataFrame, routed: DataFrame, stores: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Integrity violations of ``matched``, the typed sales of routed customers' keys."""
    return integrity_violations(price_sales(matched, stores, discounts, validate=False), routed)


def enriched_sales(priced: DataFrame, routed: DataFrame) -> DataFrame:
    """Every sale with its lookups and the number of routed customers holding its key."""
    out = with_holders(priced, routed)
    return out.select(
        "line_id",
        *SALE_FIELDS,
        "match_key",
        "store_name",
        "discount_pct",
        "priced",
        "matched_customers",
    )


def store_chains(stores: DataFrame) -> DataFrame:
    """Store names used by two or more distinct store ids."""
    return (
        stores.groupBy("store_name")
        .agg(F.count_distinct("store_id").alias("store_ids"))
        .where(F.col("store_ids") >= 2)
        .select("store_name", F.col("store_ids").cast("long"))
    )


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), for tests.

SQL_PRICED = f"""
{SQL_SALES},
{SQL_STORES},
{SQL_DISCOUNTS},
priced AS (
  SELECT s.*, t.store_name, d.discount_pct,
         (t.store_name IS NOT NULL AND d.discount_pct IS NOT NULL) AS priced
  FROM sales s LEFT JOIN stores t ON s.store_id = t.store_id
               LEFT JOIN discounts d ON s.currency_code = d.currency_code
)"""

LOOKUP_STORES_SQL = f"WITH {SQL_PRICED} SELECT line_id, store_id, store_name FROM priced"

LOOKUP_DISCOUNTS_SQL = f"WITH {SQL_PRICED} SELECT line_id, currency_code, discount_pct FROM priced"

INTEGRITY_VIOLATIONS_SQL = f"""WITH {SQL_ROUTED}, {SQL_PRICED}
SELECT r.region, r.line_id AS customer_line_id, r.match_key, p.line_id AS sale_line_id, p.tx_id,
       p.store_id, p.currency_code, p.store_name IS NULL AS unknown_store,
       p.discount_pct IS NULL AS unknown_currency
FROM priced p JOIN routed r ON p.match_key = r.match_key
WHERE NOT p.priced"""

ENRICHED_SALES_SQL = f"""WITH {SQL_ROUTED}, {SQL_PRICED},
holders AS (SELECT match_key, count(*) AS n FROM routed GROUP BY match_key)
SELECT p.line_id, p.last_customer_name, p.normalized_phone, p.store_id, p.product_code, p.tx_id,
       p.quantity, p.price, p.discount, p.currency_code, p.match_key, p.store_name,
       p.discount_pct, p.priced, CAST(coalesce(h.n, 0) AS BIGINT) AS matched_customers
FROM priced p LEFT JOIN holders h ON p.match_key = h.match_key"""

STORE_CHAINS_SQL = f"""WITH {SQL_STORES}
SELECT store_name, count(DISTINCT store_id) AS store_ids FROM stores
GROUP BY store_name HAVING count(DISTINCT store_id) >= 2"""
