"""Figures per store name: totals with subtotals, the best customers, and active customers over many days.

All work on pairs of a routed customer and a sale with its key. Sales are first summed
per key and store in each task, so a busy account or store moves a few rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmatch.operators.ingest import SQL_EVERY_SALE, SQL_STORES
from salesmatch.operators.lookups import store_names
from salesmatch.operators.matching import SQL_ROUTED, matched_sales

#: Sketches of 2**12 registers err by about 2%.
SKETCH_SIZE = 12


def sales_totals_cube(routed: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Totals per currency, split by any choice of business month, region and store name.

    ``by_month``, ``by_region`` and ``by_store`` tell which columns split a row; the
    others are null. A splitting column may be null too: a file without a day, a store
    that no line defines. Totals are taken per customer first, so each customer counts
    once in every subtotal without keeping lists of customers.
    """
    amount = F.col("quantity") * F.col("price").cast("double")
    figures = ("sales", "units", "gross_amount", "refund_amount")
    sums = [F.sum(c).alias(c) for c in figures]
    month = F.trunc("business_day", "month").alias("business_month")
    combos = sales.groupBy("match_key", "store_id", "currency_code", month).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(F.greatest(amount, F.lit(0.0))).alias("gross_amount"),
        F.sum(F.least(amount, F.lit(0.0))).alias("refund_amount"),
    )
    customers = routed.select("match_key", F.col("line_id").alias("customer"), "region")
    pairs = combos.join(store_names(stores), "store_id", "left").join(customers, "match_key")

    fixed = ["currency_code", "customer", "region"]
    split = [[], ["business_month"], ["store_name"], ["business_month", "store_name"]]
    per_customer = pairs.groupingSets([[*fixed, *s] for s in split], *fixed, "business_month", "store_name").agg(
        (F.grouping("business_month") == 0).alias("by_month"), (F.grouping("store_name") == 0).alias("by_store"), *sums
    )
    fixed = ["currency_code", "by_month", "by_store", "business_month", "store_name"]
    totals = per_customer.groupingSets([fixed, [*fixed, "region"]], *fixed, "region").agg(
        (F.grouping("region") == 0).alias("by_region"), F.count(F.lit(1)).alias("customers"), *sums
    )
    return totals.select(
        "currency_code", "by_month", "by_region", "by_store", "business_month", "region", "store_name", "customers", *figures
    )


def top_customers_by_store(routed: DataFrame, sales: DataFrame, stores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most sales in each store name; among equals the smallest ``line_id`` comes first.

    The limit is applied in each task before customers of one store meet.
    """
    counts = sales.groupBy("match_key", "store_id").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(store_names(stores), "store_id").groupBy("match_key", "store_name").agg(F.sum("n").alias("sales"))
    customers = routed.select("match_key", F.col("line_id").alias("customer_line_id"), "region")
    order = Window.partitionBy("store_name").orderBy(F.desc("sales"), "customer_line_id")
    ranked = named.join(customers, "match_key").withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= k).select(
        "store_name", "position", "customer_line_id", "region", "match_key", "sales"
    )


def daily_customer_summaries(routed: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """(store_name, business_day, customers): a mergeable sketch of the match keys with a sale that day."""
    known = matched_sales(sales.where("business_day is not null"), routed)
    seen = known.select("match_key", "store_id", "business_day").distinct().join(store_names(stores), "store_id")
    return seen.groupBy("store_name", "business_day").agg(F.hll_sketch_agg("match_key", F.lit(SKETCH_SIZE)).alias("customers"))


def active_customers(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Distinct customers per store name in the ``days`` days that end with each day of ``summaries``, as an estimate."""
    reach = F.explode(F.sequence("business_day", F.date_add("business_day", days - 1))).alias("business_day")
    wanted = summaries.select("store_name", "business_day")
    merged = summaries.select("store_name", "customers", reach).join(wanted, ["store_name", "business_day"], "left_semi")
    merged = merged.groupBy("store_name", "business_day").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select("store_name", "business_day", F.hll_sketch_estimate("customers").cast("double").alias("active_customers"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), for tests.

SQL_STORE_PAIRS = f"""{SQL_ROUTED}, {SQL_EVERY_SALE}, {SQL_STORES},
pairs AS (
  SELECT r.line_id AS customer, r.region, s.*, t.store_name, s.quantity * CAST(s.price AS DOUBLE) AS amount,
         CAST(date_trunc('month', business_day) AS DATE) AS business_month
  FROM routed r JOIN sales s ON r.match_key = s.match_key LEFT JOIN stores t ON s.store_id = t.store_id
)"""

SALES_TOTALS_CUBE_SQL = f"""WITH {SQL_STORE_PAIRS}
SELECT currency_code, grouping(business_month) = 0 AS by_month, grouping(region) = 0 AS by_region,
       grouping(store_name) = 0 AS by_store, business_month, region, store_name,
       count(DISTINCT customer) AS customers, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS gross_amount,
       coalesce(sum(amount) FILTER (amount < 0), 0) AS refund_amount
FROM pairs GROUP BY currency_code, CUBE (business_month, region, store_name)"""

TOP_CUSTOMERS_BY_STORE_SQL = f"""WITH {SQL_STORE_PAIRS}
SELECT store_name, CAST(row_number() OVER (PARTITION BY store_name ORDER BY count(*) DESC, customer) AS INTEGER) AS position,
       customer AS customer_line_id, region, match_key, count(*) AS sales
FROM pairs WHERE store_name IS NOT NULL GROUP BY store_name, customer, region, match_key QUALIFY position <= 10"""

# Exact numbers, which the estimates come close to.
ACTIVE_CUSTOMERS_SQL = f"""WITH {SQL_STORE_PAIRS},
days AS (SELECT DISTINCT store_name, business_day, match_key FROM pairs WHERE store_name IS NOT NULL AND business_day IS NOT NULL)
SELECT store_name, d.business_day, CAST(count(DISTINCT e.match_key) AS DOUBLE) AS active_customers
FROM (SELECT DISTINCT store_name, business_day FROM days) d JOIN days e USING (store_name)
WHERE e.business_day BETWEEN d.business_day - 27 AND d.business_day GROUP BY ALL"""
