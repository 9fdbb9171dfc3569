"""Figures and repairs on top of matched sales: totals per store, lost sales, daily reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmatch.functions.text import remove_spaces
from salesmatch.operators.fences import fence
from salesmatch.operators.ingest import SQL_SALES, Parsed
from salesmatch.operators.lookups import SQL_PRICED, discount_rates, store_names
from salesmatch.operators.matching import SQL_ROUTED, orphan_sales


def vendor_sales_report(
    routed: DataFrame, sales: DataFrame, stores: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Customers, sales, units and amounts per region, store name and currency.

    A sale counts once for each routed customer holding its key. Sales are summed
    per key, store and currency in each task before anything is shuffled, so a busy
    key or store costs one row per task. Sales of unknown stores have a null store
    name. A repeated store id or currency raises.
    """
    amount = F.col("quantity") * F.col("price").cast("double")
    sums = [F.sum(c).alias(c) for c in ("sales", "units", "gross_amount", "refund_amount")]
    combos = sales.groupBy("match_key", "store_id", "currency_code").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(F.greatest(amount, F.lit(0.0))).alias("gross_amount"),
        F.sum(F.least(amount, F.lit(0.0))).alias("refund_amount"),
    )
    # One row per key, name and currency, so each joined row is one more customer.
    named = combos.join(store_names(stores), "store_id", "left")
    named = named.groupBy("match_key", "store_name", "currency_code").agg(*sums)
    pairs = routed.select("region", "match_key").join(named, "match_key")
    totals = pairs.groupBy("region", "store_name", "currency_code").agg(
        F.count(F.lit(1)).alias("customers"), *sums
    )
    return totals.join(discount_rates(discounts), "currency_code", "left").select(
        "region", "store_name", "currency_code", "customers", "sales", "units",
        "gross_amount", "refund_amount", "discount_pct",
    )


def _digits(phone: Column) -> Column:
    return F.regexp_replace(phone, "[^0-9]", "")


def orphan_sale_candidates(sales: DataFrame, routed: DataFrame) -> DataFrame:
    """Customers that orphan sales would match but for phone punctuation or the name's case.

    No customer matches an orphan sale exactly, so all customers with its digits and
    lower-case name are candidates and can be counted among the customers alone.
    Phones without a digit match nothing.
    """
    same = ["_digits", "_name"]
    customers = routed.select(
        F.col("line_id").alias("customer_line_id"),
        "region",
        remove_spaces(F.col("phone_no")).alias("_phone"),
        "last_name",
        _digits(F.col("phone_no")).alias("_digits"),
        F.lower("last_name").alias("_name"),
    ).where("_digits <> ''")
    counted = customers.withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy(*same)))
    orphans = orphan_sales(sales, routed).select(
        F.col("line_id").alias("sale_line_id"),
        "normalized_phone",
        "last_customer_name",
        _digits(F.col("normalized_phone")).alias("_digits"),
        F.lower("last_customer_name").alias("_name"),
    ).where("_digits <> ''")
    return orphans.join(fence(counted), same).select(
        "sale_line_id",
        "customer_line_id",
        "region",
        (F.col("normalized_phone") != F.col("_phone")).alias("phone_differs"),
        (F.col("last_customer_name") != F.col("last_name")).alias("name_differs"),
        "candidates",
    )


def business_day(src_file: Column) -> Column:
    """The date in a delivered file's name: its first run of exactly eight digits, or null."""
    name = F.substring_index(src_file, "/", -1)
    digits = F.regexp_extract(name, r"(?<![0-9])([0-9]{8})(?![0-9])", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


def dated_sales(parsed: Parsed) -> DataFrame:
    """Accepted sales with the business day and the load time of the file that brought them."""
    rows = parsed.classify(("line_id", "src_file", "loaded_at")).where("reason IS NULL")
    return rows.select(*parsed.columns, business_day(F.col("src_file")).alias("business_day"), "loaded_at")


def orphan_sales_one_digit_off(sales: DataFrame, routed: DataFrame) -> DataFrame:
    """Customers whose phone differs in one digit from that of an orphan sale, last names as in :func:`orphan_sale_candidates`.

    Orphan sales that have a candidate as they are stay out. Each phone is listed once
    per digit with that digit left out; phones that share such an entry differ at most
    there. Sales are reduced to their distinct phones and names first, so neither a busy
    account nor a common name is compared more than once.
    """
    customers = routed.select(
        F.col("line_id").alias("customer_line_id"),
        "region",
        _digits(F.col("phone_no")).alias("_digits"),
        F.lower("last_name").alias("_name"),
    ).where("_digits <> ''")
    orphans = orphan_sales(sales, routed).select(
        F.col("line_id").alias("sale_line_id"),
        _digits(F.col("normalized_phone")).alias("_digits"),
        F.lower("last_customer_name").alias("_name"),
    ).where("_digits <> ''")
    lost = orphans.select("_digits", "_name").distinct().join(customers, ["_digits", "_name"], "left_anti")

    at = F.explode(F.sequence(F.lit(1), F.length("_digits"))).alias("digit_position")
    rest = F.expr("overlay(_digits placing '_' from digit_position)").alias("_rest")
    listed = lambda rows: rows.select("*", at).select("*", rest)
    other = listed(customers).withColumnRenamed("_digits", "_phone")
    pairs = listed(lost).join(other, ["_name", "digit_position", "_rest"])
    counted = pairs.withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("_digits", "_name")))
    return orphans.join(fence(counted), ["_digits", "_name"]).select(
        "sale_line_id", "customer_line_id", "region", "digit_position", "candidates"
    )


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), for tests.

VENDOR_SALES_REPORT_SQL = f"""WITH {SQL_ROUTED}, {SQL_PRICED},
pairs AS (
  SELECT r.region, r.line_id AS customer, p.*, p.quantity * CAST(p.price AS DOUBLE) AS amount
  FROM routed r JOIN priced p ON r.match_key = p.match_key
)
SELECT region, store_name, currency_code, count(DISTINCT customer) AS customers, count(*) AS sales,
       CAST(sum(quantity) AS BIGINT) AS units,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS gross_amount,
       coalesce(sum(amount) FILTER (amount < 0), 0) AS refund_amount, max(discount_pct) AS discount_pct
FROM pairs GROUP BY region, store_name, currency_code"""

ORPHAN_SALE_CANDIDATES_SQL = f"""WITH {SQL_ROUTED}, {SQL_SALES},
orphans AS (SELECT * FROM sales WHERE match_key NOT IN (SELECT match_key FROM routed)),
pairs AS (
  SELECT o.line_id AS sale_line_id, r.line_id AS customer_line_id, r.region,
         o.normalized_phone <> replace(r.phone_no, ' ', '') AS phone_differs,
         o.last_customer_name <> r.last_name AS name_differs
  FROM orphans o JOIN routed r
    ON regexp_replace(o.normalized_phone, '[^0-9]', '', 'g') = regexp_replace(r.phone_no, '[^0-9]', '', 'g')
   AND lower(o.last_customer_name) = lower(r.last_name)
  WHERE regexp_matches(r.phone_no, '[0-9]')
)
SELECT *, count(*) OVER (PARTITION BY sale_line_id) AS candidates FROM pairs"""


# Every two phones of equal length are compared digit by digit.
ORPHAN_SALES_ONE_DIGIT_OFF_SQL = f"""WITH {SQL_ROUTED}, {SQL_SALES},
customer_phones AS (
  SELECT line_id, region, lower(last_name) AS name, regexp_replace(phone_no, '[^0-9]', '', 'g') AS digits FROM routed
),
lost AS (
  SELECT line_id, lower(last_customer_name) AS name, regexp_replace(normalized_phone, '[^0-9]', '', 'g') AS digits
  FROM sales WHERE match_key NOT IN (SELECT match_key FROM routed)
),
differing AS (
  SELECT o.line_id AS sale_line_id, c.line_id AS customer_line_id, c.region,
         list_filter(range(1, len(o.digits) + 1), lambda i: o.digits[i] <> c.digits[i]) AS places
  FROM lost o JOIN customer_phones c ON o.name = c.name AND len(o.digits) = len(c.digits)
  WHERE NOT EXISTS (SELECT 1 FROM customer_phones k WHERE k.name = o.name AND k.digits = o.digits AND k.digits <> '')
)
SELECT sale_line_id, customer_line_id, region, CAST(places[1] AS INTEGER) AS digit_position,
       count(*) OVER (PARTITION BY sale_line_id) AS candidates
FROM differing WHERE len(places) = 1"""
