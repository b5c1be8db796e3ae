"""Approximate dashboards and the reproducible audit sample.

These jobs trade exactness for bounded memory where the exact answer needs
per-group distinct sets or sorts: HyperLogLog++ for distinct customers and
Greenwald-Khanna quantile summaries for order values. Both are mergeable
partial aggregates, so map tasks ship fixed-size sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.functions import month_of
from retail_metrics.operators import revenue
from retail_metrics.plans.feeds import StoreFeeds

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ordering customers per order date (HyperLogLog++)."""
    orders = StoreFeeds(spark, root).orders_latest.where(F.col("order_date").isNotNull())
    return orders.groupBy(F.col("order_date").alias("date")).agg(
        F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).cast("double").alias("customers_approx")
    )


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of order value per month."""
    feeds = StoreFeeds(spark, root)
    per_order = revenue.dated_orders(feeds.orders_latest, feeds.lines_latest).where(F.col("lines") > 0)
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return per_order.groupBy(month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    ).select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_products(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` products on most current order lines, with their line counts.

    Products come from one catalog, so a hash aggregation per product is
    bounded by the catalog and combines map-side even for the product on a
    tenth of all lines; its counts are exact, which satisfies any error bound,
    and the top ``n`` is taken per task before the final merge.
    """
    lines = StoreFeeds(spark, root).lines_latest
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("lines_approx"))
    return counts.orderBy(F.col("lines_approx").desc(), F.col("product_id").asc()).limit(n)


def stratified_order_sample(spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of dated orders, about ``fraction`` of each month.

    Each order is kept when a seeded hash of its id falls below ``fraction``:
    the decision depends only on the order id and the seed, never on how the
    rows are split or ordered, and is independent across orders, so every
    month is sampled at the same rate.
    """
    orders = StoreFeeds(spark, root).fct_orders.where(F.col("order_date").isNotNull())
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(buckets)).cast("double") / F.lit(float(buckets))
    return orders.where(u < F.lit(fraction)).withColumn("month", month_of("order_date"))
