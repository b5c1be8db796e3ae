"""Star schema jobs: dimensions, facts, price history and the nightly build."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.functions import discount_amount, gross_amount, month_of, sum0
from retail_metrics.functions.money import AMOUNT, AMOUNT6
from retail_metrics.operators import history, model, quality, revenue
from retail_metrics.plans import customers
from retail_metrics.plans.feeds import StagedFeeds, StoreFeeds
from retail_metrics.plans.sqlparts import (
    CURRENT_CTES,
    CUSTOMERS_LATEST_SQL,
    DIM_CUSTOMER_SQL,
    DIM_PRODUCT_SQL,
    FCT_ORDERS_SQL,
    ORDERS_LATEST_SQL,
    REFUND_ELIGIBILITY_SQL,
    STOCK_LATEST_SQL,
    clean_sql,
)
from retail_metrics.session import checkpoint_root, run_folder
from retail_metrics.sources.schemas import FACT_DATES, MONTH
from retail_metrics.sources.sinks import write_table, write_table_counted

DIM_DATE_SQL = f"""
SELECT DISTINCT strftime(order_date, '%Y%m%d') AS date_id, order_date AS date,
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day
FROM ({ORDERS_LATEST_SQL}) WHERE order_date IS NOT NULL"""

FCT_ORDER_ITEMS_SQL = f"""
WITH {CURRENT_CTES}
SELECT order_id, product_id, quantity, unit_price, discount,
       quantity * unit_price AS gross_amount,
       quantity * unit_price * (1 - discount) AS net_amount
FROM l"""

FCT_RETURNS_SQL = f"""
WITH {CURRENT_CTES}
SELECT r.order_id, r.product_id, r.refund_date, {clean_sql('r.reason')} AS reason,
       l.quantity, l.unit_price, l.discount,
       l.quantity * l.unit_price * (1 - l.discount) AS refund_amount
FROM r LEFT JOIN l ON l.order_id = r.order_id AND l.product_id = r.product_id"""

FCT_INVENTORY_DAILY_SQL = f"""
SELECT product_id, on_hand, reorder_point, received_date AS date FROM ({STOCK_LATEST_SQL})"""

FCT_REVENUE_DAILY_SQL = f"""
WITH {CURRENT_CTES},
re AS ({REFUND_ELIGIBILITY_SQL}),
rf AS (SELECT order_id, coalesce(sum(refund_price), 0) AS refunds FROM re GROUP BY order_id)
SELECT o.order_date AS date,
       coalesce(sum(t.revenue), 0) AS gross_revenue,
       coalesce(sum(t.discounts), 0) AS discounts,
       coalesce(sum(rf.refunds), 0) AS refunds,
       coalesce(sum(t.revenue), 0) - coalesce(sum(t.discounts), 0) - coalesce(sum(rf.refunds), 0)
         AS net_revenue
FROM o LEFT JOIN t ON t.order_id = o.order_id LEFT JOIN rf ON rf.order_id = o.order_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_date"""

CUSTOMER_QUARANTINE_SQL = f"""
WITH c AS ({CUSTOMERS_LATEST_SQL})
SELECT *, 'Invalid Age' AS error_type FROM c WHERE age IS NULL OR NOT (age BETWEEN 18 AND 100)
UNION ALL
SELECT *, 'Invalid Gender' AS error_type FROM c
WHERE gender IS NULL OR gender NOT IN ('Male', 'Female', 'Other')"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT product_id, price, ingested_at, ingest_seq FROM product_feed),
w AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY ingested_at, ingest_seq) AS prev,
         row_number() OVER (PARTITION BY product_id ORDER BY ingested_at, ingest_seq) AS n
  FROM d
),
v AS (SELECT * FROM w WHERE n = 1 OR prev IS DISTINCT FROM price)
SELECT product_id, price, ingested_at AS start_date,
       lead(ingested_at) OVER (PARTITION BY product_id ORDER BY ingested_at, ingest_seq) AS end_date
FROM v"""

__all__ = ["DIM_CUSTOMER_SQL", "DIM_PRODUCT_SQL", "FCT_ORDERS_SQL", "REFUND_ELIGIBILITY_SQL"]


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned current customers with missing ages filled by the mean age."""
    return StoreFeeds(spark, root).dim_customer


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned current product attributes, price and cost."""
    return StoreFeeds(spark, root).dim_product


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of all order dates."""
    return model.dim_date(StoreFeeds(spark, root).orders_latest)


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned row per order."""
    return StoreFeeds(spark, root).fct_orders


def fct_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with gross and net amounts."""
    return model.fct_order_items(StoreFeeds(spark, root).lines_latest)


def fct_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each refund priced from its order line."""
    feeds = StoreFeeds(spark, root)
    return model.fct_returns(feeds.refunds_latest, feeds.lines_latest)


def fct_inventory_daily(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated stock count of each product per received date."""
    return model.fct_inventory_daily(StoreFeeds(spark, root).stock_latest)


def refund_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Each refund priced and checked against the 30-day window."""
    return StoreFeeds(spark, root).refund_eligibility


def revenue_daily(feeds: StoreFeeds) -> DataFrame:
    """Gross, discounts, eligible refunds and net revenue per order date.

    Dated orders meet their lines on ``order_id`` and each line its own
    refunds (:func:`model.refunds_by_line`), with the lines on the preserved
    side, so the order lines are deduplicated once for sales and refunds.
    Each line prices its refunds (:func:`model.eligible_refund_amount`), then
    the lines are summed per day with map-side partial aggregation.
    """
    orders = feeds.orders_latest.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    lines = feeds.lines_latest.select("order_id", "product_id", "quantity", "unit_price", "discount")
    per_line = orders.join(lines, "order_id", "left").join(
        model.refunds_by_line(feeds.refunds_latest), ["order_id", "product_id"], "left"
    )
    per_day = per_line.groupBy(F.col("order_date").alias("date")).agg(
        sum0(gross_amount(), AMOUNT).alias("gross_revenue"),
        sum0(discount_amount(), AMOUNT6).alias("discounts"),
        sum0(model.eligible_refund_amount(), AMOUNT6).alias("refunds"),
    )
    return per_day.withColumn(
        "net_revenue", (F.col("gross_revenue") - F.col("discounts") - F.col("refunds")).cast(AMOUNT6)
    )


def fct_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue fact: refunds booked on the order date."""
    return revenue_daily(StoreFeeds(spark, root))


def quarantined_customers(feeds: StoreFeeds) -> DataFrame:
    return quality.quarantine(feeds.customers_latest, quality.customer_rules())


def customer_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantine of customers failing the age or gender rule; return it.

    One row per customer and failed rule with the raw columns and
    ``error_type``. Quarantined customers stay in the customer dimension.
    """
    out = out or f"{run_folder(spark, 'customer_quarantine')}/customer_quarantine"
    write_table(quarantined_customers(StoreFeeds(spark, root)), out)
    return spark.read.parquet(out)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 price history over all catalog deliveries."""
    return history.scd2_history(StoreFeeds(spark, root).raw("product_feed"))


def warehouse_tables(feeds: StoreFeeds) -> dict[str, DataFrame]:
    """The eleven tables of the warehouse, lazily defined over the feeds."""
    return {
        "dim_customer": feeds.dim_customer,
        "dim_product": feeds.dim_product,
        "product_price_history": history.scd2_history(feeds.raw("product_feed")),
        "dim_date": model.dim_date(feeds.orders_latest),
        "fct_orders": feeds.fct_orders,
        "fct_order_items": model.fct_order_items(feeds.lines_latest),
        "fct_returns": model.fct_returns(feeds.refunds_latest, feeds.lines_latest),
        "fct_inventory_daily": model.fct_inventory_daily(feeds.stock_latest),
        "fct_cohort_ltv": customers.cohort_ltv_from(feeds),
        "fct_revenue_daily": revenue_daily(feeds),
        "customer_quarantine": quarantined_customers(feeds),
    }


def write_warehouse_table(df: DataFrame, out: str, name: str) -> int:
    """Write one table, dated facts by month; returns the number of rows."""
    if name not in FACT_DATES:
        return write_table_counted(df, f"{out}/{name}")
    # Rebalancing gives few files per month and splits months with many rows.
    monthly = df.withColumn(MONTH, month_of(FACT_DATES[name])).hint("rebalance", MONTH)
    return write_table_counted(monthly, f"{out}/{name}", [MONTH])


def default_warehouse_folder(spark: SparkSession, root: str) -> str:
    """A stable folder per feed location, so a rerun replaces the same tables."""
    slug = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/warehouse/{slug}"


def warehouse_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nightly load: build and write the star schema and the quarantine.

    Each feed is deduplicated once into ``<out>/_staged`` and every table is
    derived from those current tables. Every table is written with overwrite
    semantics to ``<out>/<table>``, dated facts in one folder per month, so a
    filter on ``month`` reads only those; rerunning over the same feeds leaves the same rows and never appends
    duplicates. Returns one row per written table with its row count,
    observed while writing.
    """
    out = (out or default_warehouse_folder(spark, root)).rstrip("/")
    tables = warehouse_tables(StagedFeeds.stage(spark, root, f"{out}/_staged"))
    counts = [(name, write_warehouse_table(df, out, name)) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
