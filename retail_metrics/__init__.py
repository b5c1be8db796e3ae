"""Spark-native analytics for an online store's delivery feeds.

The library turns raw, re-delivered feed files (customers, orders, order
lines, products, stock counts, refunds and an order status log) into
deduplicated current tables, a star schema with price history, and the
store's metrics: revenue, order value, refunds, retention, cohort lifetime
value and stock alerts.

Layout:

* ``functions`` - column expressions (text cleaning, dates, money).
* ``sources`` - declared feed schemas, feed readers, CSV ingest and sinks.
* ``operators`` - pure ``DataFrame -> DataFrame`` building blocks.
* ``plans`` - one job per published query, taking ``(spark, root)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
