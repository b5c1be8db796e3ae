"""Jobs returning the deduplicated current version of each feed.

Each job takes a session and the folder holding the feeds and returns the
latest delivery of every business key with all raw columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_metrics.plans.feeds import StoreFeeds
from retail_metrics.plans.sqlparts import (
    CUSTOMERS_LATEST_SQL,
    ORDER_LINES_LATEST_PER_ORDER_SQL,
    ORDER_LINES_LATEST_SQL,
    ORDERS_LATEST_SQL,
    PRODUCTS_LATEST_SQL,
    REFUNDS_LATEST_SQL,
    STOCK_LATEST_SQL,
)

__all__ = [
    "CUSTOMERS_LATEST_SQL",
    "ORDERS_LATEST_SQL",
    "ORDER_LINES_LATEST_PER_ORDER_SQL",
    "ORDER_LINES_LATEST_SQL",
    "PRODUCTS_LATEST_SQL",
    "REFUNDS_LATEST_SQL",
    "STOCK_LATEST_SQL",
    "customers_latest",
    "order_lines_latest",
    "order_lines_latest_per_order",
    "orders_latest",
    "products_latest",
    "refunds_latest",
    "stock_latest",
]


def customers_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery of each customer."""
    return StoreFeeds(spark, root).customers_latest


def orders_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery of each order; the status is left raw."""
    return StoreFeeds(spark, root).orders_latest


def order_lines_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery of each (order, product) line."""
    return StoreFeeds(spark, root).lines_latest


def order_lines_latest_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Legacy order-grain dedup: one latest line per order, whatever its product."""
    return StoreFeeds(spark, root).lines_latest_per_order


def products_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current product catalog."""
    return StoreFeeds(spark, root).products_latest


def stock_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest stock count of each product on each received date."""
    return StoreFeeds(spark, root).stock_latest


def refunds_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery per (order, product, refund date)."""
    return StoreFeeds(spark, root).refunds_latest
