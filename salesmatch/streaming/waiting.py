"""Sales matched with customers as both arrive; a sale waits for a customer who is registered later.

Each micro-batch joins its new sales with all customers so far, and its new customers
with the sales that still wait. A pair counts when the customer was loaded at most the
waiting time after the sale, so the result depends on load times alone, not on which
feed was read first. A sale's wait is over once the customer feed has been read beyond
it; if no customer came, the sale is then appended without one.

Kept under the checkpoint, per micro-batch: the customers and sales it brought, and the
sales that wait after it. Every write replaces what a stopped attempt of the same batch left.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.operators.ingest import SQL_EVERY_SALE, parse_customers, parse_sales
from salesmatch.operators.matching import SQL_ROUTED, route_customers
from salesmatch.operators.windows import duration_us
from salesmatch.sources.feeds import LANDING_SCHEMA
from salesmatch.sources.sinks import write_table
from salesmatch.streaming.ticks import read_stream, run_available

MATCH_SCHEMA = "feed string, sale_line_id long, customer_line_id long, region string, match_key string, matched_at timestamp"
CUSTOMER_SCHEMA = "customer_line_id long, region string, match_key string, registered_at timestamp"
SOLD_SCHEMA = "feed string, sale_line_id long, match_key string, sold_at timestamp, matched boolean"
#: Waiting sales, and one row without a sale that holds how far the customer feed has been read.
WAITING_SCHEMA = f"{SOLD_SCHEMA}, clock timestamp"


def run_customer_match_stream(
    spark: SparkSession,
    customer_lines: str,
    sale_lines: dict[str, str],
    target: str,
    checkpoint: str,
    wait: str = "7 days",
    max_files_per_trigger: int | None = None,
) -> None:
    """Append each pair of a sale and a customer with its key, and each sale whose wait ended without one.

    ``sale_lines`` names the landing folders of sale lines by feed. Each feed's files come
    in the order of ``loaded_at``. A run processes what is available and stops; the next
    one goes on from ``checkpoint``. :func:`end_customer_match_stream` ends all waiting,
    :func:`read_matches` reads ``target``.
    """
    base, longest = checkpoint.rstrip("/"), F.make_dt_interval(secs=F.lit(duration_us(wait) / 1e6))
    for folder, schema in ((target, MATCH_SCHEMA), (f"{base}/customers", CUSTOMER_SCHEMA), (f"{base}/waiting", WAITING_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        registrations = batch.where("feed is null")
        new = parse_customers(registrations).classify(("line_id", "loaded_at")).where("reason is null")
        times = new.select(F.col("line_id").alias("customer_line_id"), F.col("loaded_at").alias("registered_at"))
        new = route_customers(new).withColumnRenamed("line_id", "customer_line_id").join(times, "customer_line_id")
        write_table(new.select("customer_line_id", "region", "match_key", "registered_at"), f"{base}/customers/batch_id={batch_id}")
        customers = spark.read.schema(f"{CUSTOMER_SCHEMA}, batch_id long").parquet(f"{base}/customers").where(F.col("batch_id") <= batch_id)

        saved = _waiting(spark, base, batch_id - 1)
        clock = max(filter(None, [saved.agg(F.max("clock")).first()[0], registrations.agg(F.max("loaded_at")).first()[0]]), default=None)
        sold = parse_sales(batch.where("feed is not null")).classify(("line_id", "loaded_at", "feed")).where("reason is null")
        sold = sold.select("feed", F.col("line_id").alias("sale_line_id"), "match_key", F.col("loaded_at").alias("sold_at"), F.lit(False).alias("matched"))
        write_table(sold, f"{base}/sold/batch_id={batch_id}")  # lines are parsed once, the sales are read three times
        sold = spark.read.schema(SOLD_SCHEMA).parquet(f"{base}/sold/batch_id={batch_id}")
        held = saved.where("sale_line_id is not null").drop("clock")
        in_time = F.col("registered_at") <= F.col("sold_at") + longest
        pairs = sold.join(customers, "match_key").where(in_time).unionByName(
            held.join(customers.where(F.col("batch_id") == batch_id), "match_key").where(in_time)
        )
        found = f"{target.rstrip('/')}/batch_id={batch_id}/kind=pairs"
        write_table(pairs.select("feed", "sale_line_id", "customer_line_id", "region", "match_key", F.greatest("sold_at", "registered_at").alias("matched_at")), found)

        matched = spark.read.schema(MATCH_SCHEMA).parquet(found).select("feed", "sale_line_id", F.lit(True).alias("now")).distinct()
        sales = sold.unionByName(held).join(matched, ["feed", "sale_line_id"], "left")
        sales = sales.withColumn("matched", F.col("matched") | F.coalesce("now", F.lit(False))).drop("now")
        over = F.coalesce(F.col("sold_at") + longest < F.lit(clock), F.lit(False))
        _append_unmatched(sales.where(over), f"{target.rstrip('/')}/batch_id={batch_id}/kind=unmatched")
        mark = spark.createDataFrame([(None, None, None, None, None, clock)], WAITING_SCHEMA)
        write_table(sales.where(~over).withColumn("clock", F.lit(clock).cast("timestamp")).unionByName(mark), f"{base}/waiting/batch_id={batch_id}")

    streams = [read_stream(spark, customer_lines, LANDING_SCHEMA, max_files_per_trigger).withColumn("feed", F.lit(None).cast("string"))]
    streams += [read_stream(spark, path, LANDING_SCHEMA, max_files_per_trigger).withColumn("feed", F.lit(name)) for name, path in sale_lines.items()]
    lines = reduce(DataFrame.unionByName, streams)
    run_available(lines.writeStream.foreachBatch(add_batch).option("checkpointLocation", f"{base}/query"))


def _waiting(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    """The sales that waited after a batch; none before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], WAITING_SCHEMA)
    return spark.read.schema(WAITING_SCHEMA).parquet(f"{base}/waiting/batch_id={batch_id}")


def _append_unmatched(sales: DataFrame, folder: str) -> None:
    none = lambda kind: F.lit(None).cast(kind)
    columns = ["feed", "sale_line_id", none("long").alias("customer_line_id"), none("string").alias("region"), "match_key", none("timestamp").alias("matched_at")]
    write_table(sales.where("not matched").select(*columns), folder)


def end_customer_match_stream(spark: SparkSession, target: str, checkpoint: str) -> None:
    """Append the sales that still wait without a customer, because no more input will come. May be repeated."""
    saved = spark.read.schema(f"{WAITING_SCHEMA}, batch_id long").parquet(f"{checkpoint.rstrip('/')}/waiting")
    last = saved.agg(F.max("batch_id")).first()[0]
    left = saved.where((F.col("batch_id") == F.lit(last)) & F.col("sale_line_id").isNotNull())
    _append_unmatched(left, f"{target.rstrip('/')}/batch_id=-1/kind=unmatched")


def read_matches(spark: SparkSession, target: str) -> DataFrame:
    """All rows appended to ``target`` so far."""
    columns: Sequence[str] = [c.split()[0] for c in MATCH_SCHEMA.split(", ")]
    return spark.read.schema(MATCH_SCHEMA).parquet(target).select(*columns)


# The same result in SQL (DuckDB dialect), for tests.
CUSTOMER_MATCHES_SQL = f"""WITH {SQL_ROUTED}, {SQL_EVERY_SALE},
pairs AS (
  SELECT s.feed, s.line_id, r.line_id AS customer_line_id, r.region, greatest(s.loaded_at, c.loaded_at) AS matched_at
  FROM sales s JOIN routed r ON s.match_key = r.match_key JOIN customer_feed c ON c.line_id = r.line_id
  WHERE c.loaded_at <= s.loaded_at + INTERVAL 7 day
)
SELECT s.feed, s.line_id AS sale_line_id, p.customer_line_id, p.region, s.match_key, p.matched_at
FROM sales s LEFT JOIN pairs p ON s.feed = p.feed AND s.line_id = p.line_id"""
