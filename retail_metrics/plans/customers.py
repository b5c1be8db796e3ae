"""Customer, cohort and retention jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_metrics.functions import gross_amount, month_of, sum0
from retail_metrics.functions.money import AMOUNT, AMOUNT6
from retail_metrics.operators import customers as ops
from retail_metrics.operators import model, revenue, segments
from retail_metrics.plans.feeds import StoreFeeds
from retail_metrics.plans.sqlparts import (
    CURRENT_CTES,
    CUSTOMER_ORDERS_CTES,
    DIM_CUSTOMER_SQL,
    FIRST_PURCHASE_SQL,
    MONTHLY_CUSTOMERS_SQL,
    ORDER_CUSTOMER_TYPE_SQL,
    ORDERS_LATEST_SQL,
    REFUND_ELIGIBILITY_SQL,
    clean_sql,
)

CURVE_HORIZONS = (0, 7, 14, 30, 60, 90, 180, 365)

SEGMENT_MIGRATION_SQL = f"""
WITH {CUSTOMER_ORDERS_CTES},
m AS (
  SELECT CAST(last_day(CAST(month AS DATE)) AS DATE) AS month_end FROM (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)) AS month FROM co)
),
k AS (
  SELECT month_end, customer_id, max(order_date) AS r, count(*) AS f, sum(revenue) AS v
  FROM m JOIN co ON co.order_date <= month_end GROUP BY ALL
),
s AS (
  SELECT month_end, customer_id,
         (1 + 3 * (rank() OVER (PARTITION BY month_end ORDER BY r) - 1) // count(*) OVER (PARTITION BY month_end))::VARCHAR
      || (1 + 3 * (rank() OVER (PARTITION BY month_end ORDER BY f) - 1) // count(*) OVER (PARTITION BY month_end))::VARCHAR
      || (1 + 3 * (rank() OVER (PARTITION BY month_end ORDER BY v) - 1) // count(*) OVER (PARTITION BY month_end))::VARCHAR AS seg
  FROM k
),
b AS (SELECT *, coalesce(lag(seg) OVER (PARTITION BY customer_id ORDER BY month_end), 'New') AS before FROM s)
SELECT month_end, before AS from_segment, seg AS to_segment, count(*) AS customers FROM b GROUP BY ALL"""

CUSTOMER_FIRST_PURCHASE_SQL = FIRST_PURCHASE_SQL

COHORT_SIZES_SQL = f"""
WITH f AS ({FIRST_PURCHASE_SQL})
SELECT first_purchase_date AS cohort_date, count(*) AS customers
FROM f GROUP BY first_purchase_date"""

FCT_COHORT_LTV_SQL = f"""
WITH {CUSTOMER_ORDERS_CTES}
SELECT fp AS cohort_date,
       coalesce(sum(revenue) FILTER (WHERE d <= 7), 0) / count(DISTINCT customer_id) AS "LTV_7_days",
       coalesce(sum(revenue) FILTER (WHERE d <= 30), 0) / count(DISTINCT customer_id) AS "LTV_30_days",
       coalesce(sum(revenue) FILTER (WHERE d <= 90), 0) / count(DISTINCT customer_id) AS "LTV_90_days"
FROM j GROUP BY fp"""

LTV_BY_DAYS_REPORT_SQL = f"""
SELECT strftime(cohort_date, '%Y-%m-%d') AS cohort_date, "LTV_7_days", "LTV_30_days", "LTV_90_days"
FROM ({FCT_COHORT_LTV_SQL}) ORDER BY cohort_date"""

COHORT_LTV_BY_HORIZON_SQL = f"""
WITH {CUSTOMER_ORDERS_CTES},
h AS (SELECT * FROM (VALUES (0), (7), (14), (30), (60), (90), (180), (365)) v(horizon_days)),
sz AS (SELECT fp, count(*) AS n FROM f GROUP BY fp)
SELECT sz.fp AS cohort_date, CAST(h.horizon_days AS INTEGER) AS horizon_days, sz.n AS customers,
       coalesce((SELECT sum(revenue) FROM j WHERE j.fp = sz.fp AND j.d <= h.horizon_days), 0) / sz.n
         AS ltv
FROM sz, h"""

COHORT_RETENTION_SQL = f"""
WITH {CUSTOMER_ORDERS_CTES},
g AS (
  SELECT customer_id, fp, min(d) FILTER (WHERE d >= 1) AS nxt
  FROM j GROUP BY customer_id, fp
)
SELECT fp AS cohort_date, count(*) AS customers,
       count(*) FILTER (WHERE nxt <= 7) / count(*) AS retention_7_days,
       count(*) FILTER (WHERE nxt <= 30) / count(*) AS retention_30_days,
       count(*) FILTER (WHERE nxt <= 90) / count(*) AS retention_90_days
FROM g GROUP BY fp"""

ORDER_REVENUE_SQL = f"""
WITH {CURRENT_CTES},
f AS (
  SELECT customer_id, min(order_date) AS fp FROM o
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
SELECT o.order_id, o.customer_id, o.order_date, t.revenue,
       f.fp AS first_purchase_date,
       CAST(o.order_date - f.fp AS INTEGER) AS days_since_first_purchase
FROM o LEFT JOIN t ON t.order_id = o.order_id
LEFT JOIN f ON f.customer_id = o.customer_id"""

CUSTOMER_LIFESPAN_SQL = f"""
WITH o AS ({ORDERS_LATEST_SQL})
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (max(order_date) - min(order_date)) / 30.0 AS months_active
FROM o WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id"""

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH o AS ({ORDERS_LATEST_SQL}),
g AS (
  SELECT customer_id, order_date,
         order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
  FROM o WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, count(*) AS orders,
       (max(order_date) - min(order_date)) / (count(*) - 1) AS mean_gap_days,
       CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2"""

MONTHLY_COHORT_RETENTION_MATRIX_SQL = f"""
WITH {CUSTOMER_ORDERS_CTES},
a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', fp) AS DATE) AS cohort_month,
         (year(order_date) - year(fp)) * 12 + month(order_date) - month(fp) AS months_since
  FROM j
),
sz AS (SELECT CAST(date_trunc('month', fp) AS DATE) AS cohort_month, count(*) AS n FROM f GROUP BY 1)
SELECT a.cohort_month, CAST(a.months_since AS INTEGER) AS months_since, sz.n AS cohort_customers,
       count(*) AS active_customers, count(*) / sz.n AS active_share
FROM a JOIN sz ON sz.cohort_month = a.cohort_month
GROUP BY a.cohort_month, a.months_since, sz.n"""

RETENTION_RATE_SQL = f"""
WITH mc AS ({MONTHLY_CUSTOMERS_SQL})
SELECT month, "New" AS new, "Repeat" AS repeat, "New" + "Repeat" AS total,
       lag("New" + "Repeat") OVER (ORDER BY month) AS previous_total,
       ("New" + "Repeat" - "New") / nullif(lag("New" + "Repeat") OVER (ORDER BY month), 0) * 100
         AS retention_rate
FROM mc"""

RETENTION_CURVE_SQL = f"""
WITH ct AS ({ORDER_CUSTOMER_TYPE_SQL})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, customer_type,
       count(DISTINCT customer_id) AS customers
FROM ct WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""

NEW_VS_REPEAT_REVENUE_MONTHLY_SQL = f"""
WITH {CURRENT_CTES}, ct AS ({ORDER_CUSTOMER_TYPE_SQL})
SELECT CAST(date_trunc('month', ct.order_date) AS DATE) AS month, ct.customer_type,
       count(*) AS orders, coalesce(sum(t.revenue), 0) AS revenue
FROM ct LEFT JOIN t ON t.order_id = ct.order_id
WHERE ct.order_date IS NOT NULL
GROUP BY 1, 2"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {CURRENT_CTES},
dc AS ({DIM_CUSTOMER_SQL}),
re AS ({REFUND_ELIGIBILITY_SQL}),
rf AS (SELECT order_id, sum(net_line_amount) AS refunded FROM re GROUP BY order_id)
SELECT dc.customer_id, dc.country, dc.gender,
       count(o.order_id) AS orders,
       count(o.order_id) FILTER (WHERE {clean_sql('o.order_status')} = 'Shipped') AS shipped_orders,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
       coalesce(sum(t.revenue), 0) AS gross_revenue,
       coalesce(sum(rf.refunded), 0) AS refunded
FROM dc
LEFT JOIN o ON o.customer_id = dc.customer_id
LEFT JOIN t ON t.order_id = o.order_id
LEFT JOIN rf ON rf.order_id = o.order_id
GROUP BY dc.customer_id, dc.country, dc.gender"""

TOP_CUSTOMERS_SQL = f"""
WITH {CURRENT_CTES},
c AS (
  SELECT o.customer_id, coalesce(sum(t.revenue), 0) AS revenue, count(t.order_id) AS orders
  FROM o LEFT JOIN t ON t.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, revenue, orders
FROM c ORDER BY rank LIMIT 100"""

SIGNUP_CONVERSION_SQL = f"""
WITH dc AS ({DIM_CUSTOMER_SQL}), f AS ({FIRST_PURCHASE_SQL})
SELECT CAST(date_trunc('month', dc.signup_date) AS DATE) AS signup_month,
       count(*) AS customers,
       count(*) FILTER (WHERE f.first_purchase_date >= dc.signup_date) AS converted,
       count(*) FILTER (WHERE f.first_purchase_date < dc.signup_date) AS ordered_before_signup,
       avg(f.first_purchase_date - dc.signup_date) FILTER (WHERE f.first_purchase_date >= dc.signup_date)
         AS avg_days_to_first_order
FROM dc LEFT JOIN f ON f.customer_id = dc.customer_id
WHERE dc.signup_date IS NOT NULL
GROUP BY 1"""

__all__ = ["MONTHLY_CUSTOMERS_SQL", "ORDER_CUSTOMER_TYPE_SQL"]


def _customer_days(feeds: StoreFeeds, with_revenue: bool) -> DataFrame:
    orders = ops.customer_orders(feeds.orders_latest)
    if with_revenue:
        totals = revenue.order_totals(feeds.lines_latest).select("order_id", "revenue")
        orders = orders.join(totals, "order_id", "left")
        return ops.customer_days(orders, "revenue")
    return ops.customer_days(orders)


def customer_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Earliest order date of every ordering customer, any status."""
    return ops.first_purchase(StoreFeeds(spark, root).orders_latest)


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Customers per first-purchase date."""
    return ops.cohort_sizes(ops.first_purchase(StoreFeeds(spark, root).orders_latest))


def cohort_ltv_from(feeds: StoreFeeds) -> DataFrame:
    return ops.cohort_ltv_wide(_customer_days(feeds, True), (7, 30, 90))


def fct_cohort_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Gross revenue per cohort customer within 7, 30 and 90 days of first purchase."""
    return cohort_ltv_from(StoreFeeds(spark, root))


def ltv_by_days_report(spark: SparkSession, root: str) -> DataFrame:
    """The cohort LTV report: cohort date as text, ascending."""
    ltv = fct_cohort_ltv(spark, root)
    return ltv.orderBy("cohort_date").select(
        F.date_format("cohort_date", "yyyy-MM-dd").alias("cohort_date"),
        "LTV_7_days",
        "LTV_30_days",
        "LTV_90_days",
    )


def cohort_ltv_by_horizon(
    spark: SparkSession, root: str, horizons: Sequence[int] = CURVE_HORIZONS
) -> DataFrame:
    """Cohort LTV for any list of day horizons, in long form."""
    return ops.cohort_ltv_long(_customer_days(StoreFeeds(spark, root), True), horizons)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each cohort ordering again within 7, 30 and 90 days."""
    return ops.cohort_retention(_customer_days(StoreFeeds(spark, root), False))


def order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its gross revenue, first purchase date and days since it."""
    feeds = StoreFeeds(spark, root)
    orders = feeds.orders_latest.select("order_id", "customer_id", "order_date")
    totals = revenue.order_totals(feeds.lines_latest).select("order_id", "revenue")
    first = ops.first_purchase(feeds.orders_latest)
    return (
        orders.join(totals, "order_id", "left")
        .join(first, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "revenue",
            "first_purchase_date",
            F.datediff("order_date", "first_purchase_date").alias("days_since_first_purchase"),
        )
    )


def customer_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """First and last order dates and months active per customer."""
    return ops.customer_lifespan(StoreFeeds(spark, root).orders_latest)


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Mean, shortest and longest days between consecutive orders per repeat customer."""
    return ops.repeat_purchase_gaps(_customer_days(StoreFeeds(spark, root), False))


def monthly_cohort_retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Active customers of each first-purchase-month cohort in later months."""
    return ops.monthly_cohort_matrix(_customer_days(StoreFeeds(spark, root), False))


def order_customer_type(spark: SparkSession, root: str) -> DataFrame:
    """Every order labelled New, Repeat or Unclassified."""
    return ops.classify_orders(StoreFeeds(spark, root).fct_orders)


def monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per month, one column per customer type."""
    return ops.monthly_customers(order_customer_type(spark, root))


def retention_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention rate over the previous month present."""
    return ops.retention_rate(monthly_customers(spark, root))


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per month and customer type, long form."""
    return ops.retention_curve(order_customer_type(spark, root))


def new_vs_repeat_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Orders and gross revenue per month and customer type."""
    feeds = StoreFeeds(spark, root)
    typed = ops.classify_orders(feeds.fct_orders).where(F.col("order_date").isNotNull())
    totals = revenue.order_totals(feeds.lines_latest).select("order_id", "revenue")
    return (
        typed.join(totals, "order_id", "left")
        .groupBy(month_of("order_date").alias("month"), "customer_type")
        .agg(F.count(F.lit(1)).alias("orders"), sum0("revenue", AMOUNT).alias("revenue"))
    )


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per customer: attributes, orders, dates, revenue, refunds.

    Orders meet their lines, and lines their own refunds
    (:func:`model.refunds_by_line`), with the lines on the preserved side, so
    the lines are deduplicated once for revenue and refunds; orders are
    reduced to one row per customer (partially aggregated, so the guest
    customer costs one row per task) before the join to the customer
    dimension.
    """
    feeds = StoreFeeds(spark, root)
    fo = feeds.fct_orders.where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_status", "order_date"
    )
    lines = feeds.lines_latest.select("order_id", "product_id", "quantity", "unit_price", "discount")
    per_line = fo.join(lines, "order_id", "left").join(
        model.refunds_by_line(feeds.refunds_latest), ["order_id", "product_id"], "left"
    )
    per_order = per_line.groupBy("order_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.first("order_status").alias("order_status"),
        F.first("order_date").alias("order_date"),
        sum0(gross_amount(), AMOUNT).alias("revenue"),
        sum0(model.refunded_amount(), AMOUNT6).alias("refunded"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "Shipped").alias("shipped_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("revenue").alias("gross_revenue"),
        F.sum("refunded").alias("refunded"),
    )
    return feeds.dim_customer.select("customer_id", "country", "gender").join(
        per_customer, "customer_id", "left"
    ).select(
        "customer_id",
        "country",
        "gender",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("shipped_orders", F.lit(0)).cast("bigint").alias("shipped_orders"),
        "first_order_date",
        "last_order_date",
        F.coalesce("gross_revenue", F.lit(0)).cast(AMOUNT).alias("gross_revenue"),
        F.coalesce("refunded", F.lit(0)).cast(AMOUNT6).alias("refunded"),
    )


def top_customers(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest gross revenue (ties: smaller id first).

    Per-customer revenue is partially aggregated; the top ``n`` is a
    ``TakeOrderedAndProject`` that keeps ``n`` rows per task, so no task ever
    holds more than ``n`` rows of the ranking.
    """
    feeds = StoreFeeds(spark, root)
    totals = revenue.order_totals(feeds.lines_latest).select("order_id", "revenue", "lines")
    per_customer = (
        feeds.orders_latest.where(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id")
        .join(totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            sum0("revenue", AMOUNT).alias("revenue"),
            F.count_if(F.col("lines") > 0).alias("orders"),
        )
    )
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(n)
    ranking = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(ranking).cast("int").alias("rank"), "customer_id", "revenue", "orders"
    )


def signup_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per signup month: customers, converted, ordered before signup, days to first order."""
    feeds = StoreFeeds(spark, root)
    first = ops.first_purchase(feeds.orders_latest)
    customers = feeds.dim_customer.where(F.col("signup_date").isNotNull()).select(
        "customer_id", "signup_date"
    )
    joined = customers.join(first, "customer_id", "left").withColumn(
        "lag_days", F.datediff("first_purchase_date", "signup_date")
    )
    return joined.groupBy(month_of("signup_date").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("lag_days") >= 0).alias("converted"),
        F.count_if(F.col("lag_days") < 0).alias("ordered_before_signup"),
        F.avg(F.when(F.col("lag_days") >= 0, F.col("lag_days"))).alias("avg_days_to_first_order"),
    )



def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between segments of recency, frequency and monetary value per month end."""
    feeds = StoreFeeds(spark, root)
    orders = revenue.dated_orders(ops.customer_orders(feeds.orders_latest), feeds.lines_latest)
    return segments.segment_migration(orders.select("customer_id", "order_date", F.coalesce("revenue", F.lit(0)).alias("revenue")))
