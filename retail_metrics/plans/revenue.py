"""Revenue, order value, coupon, category, channel, country and refund jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_metrics.functions import (
    capitalize_strip,
    gross_amount,
    month_of,
    ratio,
    sum0,
    upper_strip,
)
from retail_metrics.functions.money import AMOUNT, AMOUNT6
from retail_metrics.operators import asof, history, model, restatements
from retail_metrics.operators import revenue as ops
from retail_metrics.plans.feeds import StoreFeeds
from retail_metrics.plans.sqlparts import (
    CURRENT_CTES,
    DIM_CUSTOMER_SQL,
    DIM_PRODUCT_SQL,
    FCT_ORDERS_SQL,
    REFUND_ELIGIBILITY_SQL,
    clean_sql,
    upper_strip_sql,
)

# Lines of orders with a date, with the order month.
_DATED_LINES = f"""
{CURRENT_CTES},
dl AS (
  SELECT l.*, o.order_date, CAST(date_trunc('month', o.order_date) AS DATE) AS month
  FROM l JOIN o ON o.order_id = l.order_id WHERE o.order_date IS NOT NULL
)"""

MONTHLY_REVENUE_SQL = f"""
WITH {_DATED_LINES}
SELECT month, coalesce(sum(quantity * unit_price), 0) AS revenue FROM dl GROUP BY month"""

MONTHLY_AOV_SQL = f"""
WITH {_DATED_LINES}
SELECT month, coalesce(sum(quantity * unit_price), 0) AS revenue,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity * unit_price), 0) / count(DISTINCT order_id) AS aov
FROM dl GROUP BY month"""

CUMULATIVE_MONTHLY_REVENUE_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL})
SELECT month, revenue, sum(revenue) OVER (ORDER BY month) AS cumulative_revenue FROM m"""

DAILY_REVENUE_MOVING_AVERAGE_SQL = f"""
WITH {CURRENT_CTES},
d AS (
  SELECT o.order_date AS date, coalesce(sum(t.revenue), 0) AS revenue
  FROM o LEFT JOIN t ON t.order_id = o.order_id WHERE o.order_date IS NOT NULL GROUP BY 1
),
c AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d
),
f AS (SELECT c.date, coalesce(d.revenue, 0) AS revenue FROM c LEFT JOIN d ON d.date = c.date)
SELECT date, revenue,
       avg(revenue) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d_avg
FROM f"""

COUPON_REVENUE_SQL = f"""
WITH {CURRENT_CTES}, fo AS ({FCT_ORDERS_SQL}),
k AS (SELECT * FROM (VALUES ('No discount', 1.0), ('Discount20', 0.8), ('Save10', 0.9),
                            ('Welcome', 1.0), ('Summer', 0.7)) v(coupon_code, factor)),
g AS (
  SELECT fo.coupon_code, sum(l.quantity * l.unit_price) AS gross
  FROM l JOIN fo ON fo.order_id = l.order_id GROUP BY fo.coupon_code
)
SELECT k.coupon_code, coalesce(g.gross * k.factor, 0) AS revenue
FROM k LEFT JOIN g ON g.coupon_code = k.coupon_code"""

COUPON_USAGE_MONTHLY_SQL = f"""
WITH {CURRENT_CTES}, fo AS ({FCT_ORDERS_SQL})
SELECT CAST(date_trunc('month', fo.order_date) AS DATE) AS month, fo.coupon_code,
       count(*) AS orders, coalesce(sum(t.revenue), 0) AS revenue,
       coalesce(sum(t.discounts), 0) AS line_discount
FROM fo LEFT JOIN t ON t.order_id = fo.order_id
WHERE fo.order_date IS NOT NULL GROUP BY 1, 2"""

CURRENCY_MIX_SQL = f"""
WITH {CURRENT_CTES}
SELECT {upper_strip_sql('o.currency')} AS currency, count(*) AS orders,
       coalesce(sum(t.revenue), 0) AS revenue
FROM o LEFT JOIN t ON t.order_id = o.order_id GROUP BY 1"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""
WITH {_DATED_LINES}, dp AS ({DIM_PRODUCT_SQL})
SELECT dl.month, dp.category, coalesce(sum(dl.quantity * dl.unit_price), 0) AS revenue,
       sum(dl.quantity) AS units, count(DISTINCT dl.order_id) AS orders
FROM dl LEFT JOIN dp ON dp.product_id = dl.product_id GROUP BY 1, 2"""

REVENUE_BY_CHANNEL_MONTH_SQL = f"""
WITH {CURRENT_CTES}
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, {clean_sql('o.channel')} AS channel,
       count(*) AS orders, coalesce(sum(t.revenue), 0) AS revenue,
       coalesce(sum(t.revenue), 0) / nullif(count(t.order_id), 0) AS aov
FROM o LEFT JOIN t ON t.order_id = o.order_id
WHERE o.order_date IS NOT NULL GROUP BY 1, 2"""

REVENUE_BY_COUNTRY_MONTH_SQL = f"""
WITH {CURRENT_CTES}, dc AS ({DIM_CUSTOMER_SQL})
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, dc.country,
       count(DISTINCT o.customer_id) AS customers, count(*) AS orders,
       coalesce(sum(t.revenue), 0) AS revenue
FROM o LEFT JOIN t ON t.order_id = o.order_id LEFT JOIN dc ON dc.customer_id = o.customer_id
WHERE o.order_date IS NOT NULL GROUP BY 1, 2"""

GROSS_MARGIN_BY_CATEGORY_SQL = f"""
WITH {CURRENT_CTES}, dp AS ({DIM_PRODUCT_SQL}),
x AS (
  SELECT dp.category, l.quantity * l.unit_price AS revenue, l.quantity * dp.cost AS cost
  FROM l JOIN dp ON dp.product_id = l.product_id
  WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND dp.cost IS NOT NULL
)
SELECT category, count(*) AS lines, sum(revenue) AS revenue, sum(cost) AS cost,
       sum(revenue) - sum(cost) AS margin,
       (sum(revenue) - sum(cost)) / nullif(sum(revenue), 0) AS margin_rate
FROM x GROUP BY category"""

RETURN_RATE_MONTHLY_SQL = f"""
WITH {CURRENT_CTES}
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE o.order_id IN (SELECT order_id FROM r)) AS refunded_orders,
       count(*) FILTER (WHERE o.order_id IN (SELECT order_id FROM r)) / count(*) AS return_rate
FROM o JOIN t ON t.order_id = o.order_id
WHERE o.order_date IS NOT NULL GROUP BY 1"""

TOP_PRODUCTS_MONTHLY_SQL = f"""
WITH {_DATED_LINES},
p AS (
  SELECT month, product_id, coalesce(sum(quantity * unit_price), 0) AS revenue, sum(quantity) AS units
  FROM dl GROUP BY 1, 2
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id) AS rank FROM p
)
SELECT month, CAST(rank AS INTEGER) AS rank, product_id, revenue, units FROM k WHERE rank <= 10"""

REFUND_REASON_SUMMARY_SQL = f"""
WITH {CURRENT_CTES}, dp AS ({DIM_PRODUCT_SQL}),
fr AS (
  SELECT r.product_id, {clean_sql('r.reason')} AS reason,
         l.quantity * l.unit_price * (1 - l.discount) AS refund_amount
  FROM r LEFT JOIN l ON l.order_id = r.order_id AND l.product_id = r.product_id
)
SELECT fr.reason, dp.category, count(*) AS refunds, coalesce(sum(fr.refund_amount), 0) AS amount,
       count(*) FILTER (WHERE fr.refund_amount IS NULL) AS unpriced
FROM fr LEFT JOIN dp ON dp.product_id = fr.product_id GROUP BY 1, 2"""

REFUND_LAG_HISTOGRAM_SQL = f"""
WITH re AS ({REFUND_ELIGIBILITY_SQL})
SELECT days_diff, count(*) AS refunds, coalesce(sum(net_line_amount), 0) AS amount,
       days_diff <= 30 AS eligible
FROM re WHERE days_diff IS NOT NULL GROUP BY days_diff"""

LINE_PRICE_AT_ORDER_DATE_SQL = f"""
WITH {_DATED_LINES},
d AS (SELECT DISTINCT product_id, price, ingested_at, ingest_seq FROM product_feed),
w AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY ingested_at, ingest_seq) AS prev,
         row_number() OVER (PARTITION BY product_id ORDER BY ingested_at, ingest_seq) AS n
  FROM d
),
v AS (SELECT product_id, price, ingested_at AS start_date, ingest_seq FROM w WHERE n = 1 OR prev IS DISTINCT FROM price),
m AS (
  SELECT dl.order_id, dl.product_id, dl.order_date, dl.unit_price,
         (SELECT v.price FROM v
           WHERE v.product_id = dl.product_id
             AND v.start_date < CAST(dl.order_date AS TIMESTAMP) + INTERVAL 1 DAY
           ORDER BY v.start_date DESC, v.ingest_seq DESC LIMIT 1) AS list_price
  FROM dl
)
SELECT order_id, product_id, order_date, unit_price, list_price, unit_price - list_price AS price_gap
FROM m"""


REVENUE_RESTATEMENTS_SQL = """
WITH t AS (SELECT ingested_at FROM order_feed UNION ALL SELECT ingested_at FROM order_item_feed),
c AS (
  SELECT last_day(CAST(m AS DATE)) AS close_date FROM (
    SELECT unnest(generate_series(date_trunc('month', min(ingested_at)), max(ingested_at), INTERVAL 1 MONTH)) AS m FROM t)
),
o AS (
  SELECT close_date, order_id, order_date FROM c JOIN order_feed ON ingested_at < close_date + 1
  QUALIFY row_number() OVER (PARTITION BY close_date, order_id ORDER BY ingested_at DESC, ingest_seq DESC) = 1
),
l AS (
  SELECT close_date, order_id, quantity * unit_price AS amount FROM c JOIN order_item_feed ON ingested_at < close_date + 1
  QUALIFY row_number() OVER (PARTITION BY close_date, order_id, product_id ORDER BY ingested_at DESC, ingest_seq DESC) = 1
),
r AS (
  SELECT close_date, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(amount) AS revenue
  FROM o JOIN l USING (close_date, order_id) GROUP BY ALL
),
m AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM o
      WHERE close_date = (SELECT max(close_date) FROM c) AND order_date IS NOT NULL),
g AS (
  SELECT m.month, c.close_date, coalesce(r.revenue, 0) AS revenue FROM m JOIN c ON c.close_date >= last_day(m.month)
  LEFT JOIN r ON r.month = m.month AND r.close_date = c.close_date
)
SELECT *, revenue - lag(revenue) OVER (PARTITION BY month ORDER BY close_date) AS change FROM g"""


def _dated_lines(feeds: StoreFeeds) -> DataFrame:
    return ops.dated_lines(feeds.orders_latest, feeds.lines_latest)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Gross revenue per calendar month."""
    feeds = StoreFeeds(spark, root)
    return ops.monthly_revenue(feeds.orders_latest, feeds.lines_latest)


def monthly_aov(spark: SparkSession, root: str) -> DataFrame:
    """Average order value per month."""
    feeds = StoreFeeds(spark, root)
    return ops.monthly_aov(feeds.orders_latest, feeds.lines_latest)


def cumulative_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running total of gross revenue month by month."""
    return ops.cumulative_monthly_revenue(monthly_revenue(spark, root))


def daily_revenue_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily revenue with its trailing seven-day mean."""
    feeds = StoreFeeds(spark, root)
    daily = ops.daily_report(feeds.orders_latest, feeds.lines_latest)
    return ops.daily_revenue_moving_average(daily)


def coupon_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue after coupon reduction for the five known coupon codes."""
    feeds = StoreFeeds(spark, root)
    return ops.coupon_revenue(feeds.fct_orders, feeds.lines_latest)


def coupon_usage_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Orders, gross revenue and line discounts per cleaned coupon and month."""
    feeds = StoreFeeds(spark, root)
    orders = feeds.fct_orders.where(F.col("order_date").isNotNull())
    totals = ops.order_totals(feeds.lines_latest).select("order_id", "revenue", "discounts")
    return (
        orders.join(totals, "order_id", "left")
        .groupBy(month_of("order_date").alias("month"), "coupon_code")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            sum0("revenue", AMOUNT).alias("revenue"),
            sum0("discounts", AMOUNT6).alias("line_discount"),
        )
    )


def currency_mix(spark: SparkSession, root: str) -> DataFrame:
    """Orders and gross revenue per cleaned currency code, no conversion."""
    feeds = StoreFeeds(spark, root)
    totals = ops.order_totals(feeds.lines_latest).select("order_id", "revenue")
    return (
        feeds.orders_latest.select("order_id", upper_strip("currency").alias("currency"))
        .join(totals, "order_id", "left")
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("orders"), sum0("revenue", AMOUNT).alias("revenue"))
    )


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Gross revenue, units and orders per product category and month."""
    feeds = StoreFeeds(spark, root)
    lines = _dated_lines(feeds).join(
        feeds.dim_product.select("product_id", "category"), "product_id", "left"
    )
    return lines.groupBy("month", "category").agg(
        sum0(gross_amount(), AMOUNT).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )


def revenue_by_channel_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, gross revenue and order value per cleaned channel and month."""
    feeds = StoreFeeds(spark, root)
    per_order = ops.dated_orders(feeds.orders_latest, feeds.lines_latest)
    return (
        per_order.groupBy(month_of("order_date").alias("month"), capitalize_strip("channel").alias("channel"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            sum0("revenue", AMOUNT).alias("revenue"),
            F.count_if(F.col("lines") > 0).alias("_with_lines"),
        )
        .select("month", "channel", "orders", "revenue", ratio(F.col("revenue"), F.col("_with_lines")).alias("aov"))
    )


def revenue_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders and gross revenue per customer country and month."""
    feeds = StoreFeeds(spark, root)
    per_order = ops.dated_orders(feeds.orders_latest, feeds.lines_latest).select(
        "order_id", "customer_id", "order_date", "revenue"
    )
    countries = feeds.dim_customer.select("customer_id", "country")
    return (
        per_order.join(countries, "customer_id", "left")
        .groupBy(month_of("order_date").alias("month"), "country")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("orders"),
            sum0("revenue", AMOUNT).alias("revenue"),
        )
    )


def gross_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue against current product cost, per cleaned category."""
    feeds = StoreFeeds(spark, root)
    products = feeds.dim_product.where(F.col("cost").isNotNull()).select("product_id", "category", "cost")
    lines = feeds.lines_latest.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    joined = lines.join(products, "product_id", "inner")
    return (
        joined.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(gross_amount()).cast(AMOUNT).alias("revenue"),
            F.sum(F.col("quantity") * F.col("cost")).cast(AMOUNT).alias("cost"),
        )
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(AMOUNT))
        .withColumn("margin_rate", ratio(F.col("margin"), F.col("revenue")))
    )


def return_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders with lines that got at least one refund, per order month."""
    feeds = StoreFeeds(spark, root)
    with_lines = ops.dated_orders(feeds.orders_latest, feeds.lines_latest).where(F.col("lines") > 0)
    refunded = feeds.refunds_latest.select("order_id").distinct().withColumn("_refunded", F.lit(True))
    flagged = with_lines.select("order_id", "order_date").join(refunded, "order_id", "left")
    return (
        flagged.groupBy(month_of("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_refunded")).alias("refunded_orders"))
        .withColumn("return_rate", ratio(F.col("refunded_orders"), F.col("orders")))
    )


def top_products_monthly(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest gross revenue in each month.

    Lines are aggregated per (month, product) first; the ranking window then
    sees at most one row per product per month, and Spark applies the rank
    limit on both sides of its shuffle.
    """
    feeds = StoreFeeds(spark, root)
    per_product = _dated_lines(feeds).groupBy("month", "product_id").agg(
        sum0(gross_amount(), AMOUNT).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    ranking = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(ranking).cast("int"))
        .where(F.col("rank") <= n)
        .select("month", "rank", "product_id", "revenue", "units")
    )


def refund_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Refund counts and amounts per cleaned reason and product category."""
    feeds = StoreFeeds(spark, root)
    returns = model.fct_returns(feeds.refunds_latest, feeds.lines_latest)
    return (
        returns.join(feeds.dim_product.select("product_id", "category"), "product_id", "left")
        .groupBy("reason", "category")
        .agg(
            F.count(F.lit(1)).alias("refunds"),
            sum0("refund_amount", AMOUNT6).alias("amount"),
            F.count_if(F.col("refund_amount").isNull()).alias("unpriced"),
        )
    )


def refund_lag_histogram(spark: SparkSession, root: str, max_days: int = 30) -> DataFrame:
    """Refunds and amounts per day lag between order and refund."""
    eligibility = StoreFeeds(spark, root).refund_eligibility.where(F.col("days_diff").isNotNull())
    return eligibility.groupBy("days_diff").agg(
        F.count(F.lit(1)).alias("refunds"),
        sum0("net_line_amount", AMOUNT6).alias("amount"),
    ).withColumn("eligible", F.col("days_diff") <= max_days)


def line_price_at_order_date(spark: SparkSession, root: str) -> DataFrame:
    """Each dated line's charged price against the catalog price in force that day."""
    feeds = StoreFeeds(spark, root)
    lines = _dated_lines(feeds).select("order_id", "product_id", "order_date", "unit_price")
    # A price replaced within its own load was never in force.
    versions = history.scd2_history(feeds.raw("product_feed")).where("end_date IS NULL OR end_date > start_date")
    prices = asof.value_at_day_end(lines, versions, "product_id", "order_date", "price").withColumnRenamed(
        "price", "list_price"
    )
    return lines.join(prices, ["product_id", "order_date"], "left").select(
        "order_id",
        "product_id",
        "order_date",
        "unit_price",
        "list_price",
        (F.col("unit_price") - F.col("list_price")).cast("decimal(13,2)").alias("price_gap"),
    )


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue as known at every monthly close since its own, with the changes."""
    feeds = StoreFeeds(spark, root)
    return restatements.revenue_restatements(feeds.raw("order_feed"), feeds.raw("order_item_feed"))
