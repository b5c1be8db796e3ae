"""Jobs for assortment and selling: bundles, recommendations, product classes and price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.operators import baskets, catalog, history, recommend
from retail_metrics.plans.feeds import StoreFeeds
from retail_metrics.plans.sqlparts import CURRENT_CTES, PRODUCTS_LATEST_SQL
from retail_metrics.plans.warehouse import PRODUCT_PRICE_HISTORY_SQL
from retail_metrics.session import stored

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_item_feed),
s AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
p AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT p.a AS product_a, p.b AS product_b, p.orders, sa.orders AS orders_a, sb.orders AS orders_b,
       p.orders / sa.orders AS confidence_a_to_b, p.orders / sb.orders AS confidence_b_to_a,
       p.orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (sa.orders::DOUBLE * sb.orders) AS lift
FROM p JOIN s sa ON sa.product_id = p.a JOIN s sb ON sb.product_id = p.b"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH {CURRENT_CTES},
s AS (SELECT product_id, sum(quantity * unit_price) AS revenue FROM l GROUP BY product_id),
p AS (SELECT c.product_id, coalesce(s.revenue, 0) AS revenue
      FROM ({PRODUCTS_LATEST_SQL}) c LEFT JOIN s ON s.product_id = c.product_id),
w AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS position,
         coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS revenue_before,
         sum(revenue) OVER () AS total
  FROM p
)
SELECT product_id, revenue, position, revenue_before,
       CASE WHEN revenue <= 0 THEN 'C' WHEN revenue_before < 0.80 * total THEN 'A'
            WHEN revenue_before < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM w"""

PRICE_CHANGE_EFFECT_SQL = f"""
WITH {CURRENT_CTES},
h AS ({PRODUCT_PRICE_HISTORY_SQL}),
v AS (
  SELECT *, row_number() OVER w AS n, lag(price) OVER w AS old_price,
         CAST(lag(start_date) OVER w AS DATE) AS p, CAST(start_date AS DATE) AS d, CAST(end_date AS DATE) AS x
  FROM h WINDOW w AS (PARTITION BY product_id ORDER BY start_date, end_date NULLS LAST)
),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
u AS (SELECT l.product_id, o.order_date, sum(l.quantity) AS units FROM l JOIN o ON o.order_id = l.order_id
      WHERE o.order_date IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT v.product_id, v.start_date, v.old_price, v.price AS new_price, v.n,
         count(*) FILTER (WHERE day < d) AS days_before,
         coalesce(sum(units) FILTER (WHERE day < d), 0) AS units_before,
         count(*) FILTER (WHERE day >= d) AS days_after,
         coalesce(sum(units) FILTER (WHERE day >= d), 0) AS units_after
  FROM v LEFT JOIN days ON (day >= d - 28 AND day < d AND day >= p) OR (day >= d AND day < d + 28 AND (x IS NULL OR day < x))
  LEFT JOIN u ON u.product_id = v.product_id AND u.order_date = day
  WHERE v.n > 1 GROUP BY ALL
)
SELECT product_id, start_date, old_price, new_price, days_before, units_before, days_after, units_after,
       CASE WHEN days_before > 0 AND days_after > 0 AND units_before > 0
            THEN 100 * (units_after / days_after) / (units_before / days_before) - 100 END AS change_pct
FROM m"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders, with confidence and lift."""
    # A re-delivered line has the same order and product, so the raw deliveries give the same baskets.
    return baskets.bought_together(StoreFeeds(spark, root).raw("order_item_feed"))


def customer_purchases(feeds: StoreFeeds) -> tuple[DataFrame, DataFrame]:
    """Orders with a customer, and (customer_id, order_id, product_id) of everything in them."""
    orders = feeds.orders_latest.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    items = feeds.raw("order_item_feed").select("order_id", "product_id").distinct()
    return orders, items.join(orders.select("order_id", "customer_id"), "order_id").select("customer_id", "order_id", "product_id")


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The ten products each customer is likeliest to buy next, of those they haven't bought."""
    feeds = StoreFeeds(spark, root)
    purchases = stored(customer_purchases(feeds)[1], "purchases")
    return recommend.recommendations(purchases, recommend.product_ties(purchases), feeds.raw("product_feed"))


def recommendation_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often recommendations name a new product of customers' hidden last orders, next to plain best sellers."""
    feeds = StoreFeeds(spark, root)
    orders, purchases = customer_purchases(feeds)
    known, hidden = (stored(part, "purchases") for part in recommend.hidden_last_orders(orders, stored(purchases, "purchases")))
    ties = recommend.product_ties(known)
    lists = {"recommendations": ties, "best_sellers": ties.limit(0)}
    rates = [
        recommend.hit_rate(recommend.recommendations(known, of, feeds.raw("product_feed")), known, hidden).select(F.lit(name).alias("list"), "*")
        for name, of in lists.items()
    ]
    return rates[0].unionByName(rates[1])


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Products classed A, B or C by their share of revenue."""
    feeds = StoreFeeds(spark, root)
    return catalog.abc_classes(feeds.products_latest, feeds.lines_latest)


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per day before and after each catalog price change."""
    feeds = StoreFeeds(spark, root)
    return catalog.price_change_effect(history.price_versions(feeds.raw("product_feed")), feeds.orders_latest, feeds.lines_latest)
