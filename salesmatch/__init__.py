"""Customer sales matching and event-time counting on Spark.

The package turns raw retail feed lines (countries, customers, sales, stores,
currency discounts) into typed tables, matches sales to customers by phone and
last name, and reports each customer's sales and highest discount per store
name by region. It also counts and sums timed events per tumbling event-time
window, in batch or as a Structured Streaming job.

Layout:

* ``functions`` - column expressions (field splitting, number checks, keys).
* ``sources`` - readers for landing tables and tick sources, and table sinks.
* ``operators`` - DataFrame-to-DataFrame steps (ingestion, matching, lookups,
  discounts, reports, data-quality checks, windows).
* ``plans`` - end-to-end batch jobs and the named queries over a folder of
  landing tables.
* ``streaming`` - Structured Streaming jobs for ticks and sale lines.
"""

__version__ = "0.1.0"
