"""Stock alert and supply jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_metrics.operators import inventory as ops
from retail_metrics.operators.catalog import daily_units
from retail_metrics.plans.feeds import StoreFeeds
from retail_metrics.plans.sqlparts import (
    CURRENT_CTES,
    DIM_PRODUCT_SQL,
    STOCK_LATEST_SQL,
)

INVENTORY_ALERTS_REPORT_SQL = f"""
WITH s AS ({STOCK_LATEST_SQL}),
g AS (
  SELECT product_id, coalesce(sum(on_hand), 0) AS on_hand,
         coalesce(sum(reorder_point), 0) AS reorder_point
  FROM s GROUP BY product_id
)
SELECT product_id, on_hand, reorder_point,
       CASE WHEN on_hand <= reorder_point THEN 'At_risk' ELSE 'Available' END AS alert_status
FROM g ORDER BY product_id"""

ALLOCATED_STOCK_ALERTS_SQL = f"""
WITH s AS ({STOCK_LATEST_SQL}),
g AS (
  SELECT product_id, coalesce(sum(on_hand), 0) AS on_hand, coalesce(sum(allocated), 0) AS allocated,
         coalesce(sum(reorder_point), 0) AS reorder_point
  FROM s GROUP BY product_id
)
SELECT product_id, on_hand, allocated, reorder_point,
       CASE WHEN on_hand - allocated < reorder_point THEN 'At_risk' ELSE 'Available' END AS alert_status
FROM g"""

ALERT_COUNTS_SQL = f"""
SELECT alert_status, count(*) AS products FROM ({INVENTORY_ALERTS_REPORT_SQL})
GROUP BY alert_status ORDER BY products DESC, alert_status"""

ALERTS_BY_CATEGORY_SQL = f"""
WITH a AS ({INVENTORY_ALERTS_REPORT_SQL}), dp AS ({DIM_PRODUCT_SQL})
SELECT dp.category, count(*) AS products,
       count(*) FILTER (WHERE a.alert_status = 'At_risk') AS at_risk,
       count(*) FILTER (WHERE a.alert_status = 'At_risk') / count(*) AS at_risk_share
FROM a LEFT JOIN dp ON dp.product_id = a.product_id GROUP BY dp.category"""

STOCK_DAYS_OF_SUPPLY_SQL = f"""
WITH {CURRENT_CTES}, s AS ({STOCK_LATEST_SQL}),
e AS (SELECT max(order_date) AS hi FROM o),
u AS (
  SELECT l.product_id, sum(l.quantity) AS units
  FROM l JOIN o ON o.order_id = l.order_id, e
  WHERE o.order_date BETWEEN e.hi - INTERVAL 27 DAY AND e.hi
  GROUP BY l.product_id
),
p AS (SELECT DISTINCT product_id FROM s),
lt AS (
  SELECT product_id, arg_max(received_date, received_date) AS latest_date,
         arg_max(on_hand, received_date) AS on_hand
  FROM s WHERE on_hand IS NOT NULL GROUP BY product_id
)
SELECT p.product_id, lt.latest_date, lt.on_hand, coalesce(u.units, 0) AS units_28d,
       coalesce(u.units, 0) / 28.0 AS avg_daily_units,
       CASE WHEN coalesce(u.units, 0) > 0 THEN lt.on_hand / (coalesce(u.units, 0) / 28.0) END
         AS days_of_supply
FROM p LEFT JOIN lt ON lt.product_id = p.product_id LEFT JOIN u ON u.product_id = p.product_id"""


STOCKOUT_PERIODS_SQL = f"""
WITH {CURRENT_CTES},
s AS ({STOCK_LATEST_SQL}),
c AS (SELECT product_id, received_date, on_hand FROM s WHERE on_hand IS NOT NULL),
u AS (SELECT l.product_id, o.order_date, sum(l.quantity) AS units FROM l JOIN o ON o.order_id = l.order_id
      WHERE o.order_date IS NOT NULL GROUP BY 1, 2),
z AS (SELECT greatest((SELECT max(order_date) FROM o), (SELECT max(received_date) FROM s)) AS last),
d AS (
  SELECT f.product_id, CAST(unnest(generate_series(f.first, z.last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT product_id, min(received_date) AS first FROM c GROUP BY 1) f, z
),
k AS (
  SELECT d.*, (SELECT max(received_date) FROM c WHERE c.product_id = d.product_id AND received_date <= day) AS counted FROM d
),
b AS (
  SELECT k.product_id, k.day, coalesce(u.units, 0) AS units,
         c.on_hand - coalesce(sum(CASE WHEN k.day > k.counted THEN u.units END)
                              OVER (PARTITION BY k.product_id, k.counted ORDER BY k.day), 0) AS stock
  FROM k JOIN c ON c.product_id = k.product_id AND c.received_date = k.counted
  LEFT JOIN u ON u.product_id = k.product_id AND u.order_date = k.day
),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY product_id ORDER BY day) AS INTEGER) AS run FROM b WHERE stock <= 0)
SELECT product_id, min(day) AS start_date, max(day) AS end_date, count(*) AS days, sum(units) AS units_ordered
FROM g GROUP BY product_id, run"""


def inventory_alerts_report(spark: SparkSession, root: str) -> DataFrame:
    """Per product summed stock and reorder points, At_risk or Available, by product id."""
    return ops.inventory_alerts(StoreFeeds(spark, root).stock_latest).orderBy("product_id")


def allocated_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts by the written rule: on hand minus allocated below the reorder point."""
    return ops.allocated_alerts(StoreFeeds(spark, root).stock_latest)


def alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products per alert status, the alert chart's data."""
    return ops.alert_counts(ops.inventory_alerts(StoreFeeds(spark, root).stock_latest))


def alerts_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Products at risk and available per cleaned product category."""
    feeds = StoreFeeds(spark, root)
    return ops.alerts_by_category(ops.inventory_alerts(feeds.stock_latest), feeds.dim_product)


def stock_days_of_supply(spark: SparkSession, root: str) -> DataFrame:
    """Days of supply per product over the last 28 days of orders."""
    feeds = StoreFeeds(spark, root)
    return ops.days_of_supply(feeds.stock_latest, feeds.orders_latest, feeds.lines_latest)


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    """When and how long each product was out of stock, and how much was ordered meanwhile."""
    feeds = StoreFeeds(spark, root)
    units = daily_units(feeds.orders_latest, feeds.lines_latest)
    return ops.stockout_periods(feeds.stock_latest, feeds.orders_latest, units)
