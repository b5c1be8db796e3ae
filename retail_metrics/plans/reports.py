"""The three served reports: daily business report, cohort LTV, stock alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.functions import discount_amount, gross_amount, ratio, sum0
from retail_metrics.functions.money import AMOUNT, AMOUNT6
from retail_metrics.operators import model, revenue
from retail_metrics.operators.dedup import latest_per_key
from retail_metrics.plans.feeds import StoreFeeds
from retail_metrics.plans.sqlparts import (
    CURRENT_CTES,
    ORDER_LINES_LATEST_PER_ORDER_SQL,
    REFUND_ELIGIBILITY_SQL,
    latest_sql,
)

DAILY_REPORT_SQL = f"""
WITH {CURRENT_CTES}
SELECT o.order_date AS date,
       coalesce(sum(t.revenue), 0) AS revenue,
       count(DISTINCT o.customer_id) AS customers,
       count(t.order_id) AS orders
FROM o LEFT JOIN t ON t.order_id = o.order_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_date
ORDER BY date"""


def daily_report(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Revenue, customers and orders per order date, optionally between two dates."""
    feeds = StoreFeeds(spark, root)
    return revenue.daily_report(feeds.orders_latest, feeds.lines_latest, start, end)


def _kpi_sql(lines: str, refunds: str, refunded_orders: str) -> str:
    return f"""
WITH {CURRENT_CTES},
lk AS ({lines}),
re AS ({refunds}),
lg AS (
  SELECT coalesce(sum(quantity * unit_price), 0) AS gross, count(DISTINCT order_id) AS n_orders,
         coalesce(sum(quantity * unit_price * discount), 0) AS disc,
         count(DISTINCT order_id) FILTER (WHERE order_id IN (SELECT order_id FROM {refunded_orders})) AS refunded
  FROM lk
),
rg AS (SELECT coalesce(sum(net_line_amount), 0) AS refunds, coalesce(sum(refund_price), 0) AS refunds30 FROM re),
cg AS (SELECT count(DISTINCT customer_id) AS customers FROM o WHERE customer_id IS NOT NULL),
ls AS (
  SELECT avg((max_d - min_d) / 30.0) AS months FROM (
    SELECT customer_id, min(order_date) AS min_d, max(order_date) AS max_d FROM o
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)
)
SELECT gross AS gross_revenue, n_orders AS total_orders,
       gross / nullif(n_orders, 0) AS average_order_value,
       disc AS total_discount, refunds AS total_refunds,
       gross - disc - refunds AS net_revenue, gross - disc - refunds30 AS net_revenue_30day,
       n_orders / nullif(customers, 0) AS purchase_frequency,
       months AS avg_months_active,
       gross / nullif(n_orders, 0) * (n_orders / nullif(customers, 0)) * months AS lifetime_value,
       refunded / nullif(n_orders, 0) AS return_rate
FROM lg, rg, cg, ls"""


KPI_SUMMARY_SQL = _kpi_sql("SELECT * FROM l", REFUND_ELIGIBILITY_SQL, "r")

KPI_SUMMARY_ORDER_GRAIN_SQL = _kpi_sql(
    ORDER_LINES_LATEST_PER_ORDER_SQL,
    f"""
    WITH {CURRENT_CTES},
    lo AS ({ORDER_LINES_LATEST_PER_ORDER_SQL}),
    rd AS ({latest_sql('refund_feed', 'order_id, refund_date')})
    SELECT rd.order_id, lo.quantity * lo.unit_price * (1 - lo.discount) AS net_line_amount,
           CASE WHEN rd.refund_date - o.order_date <= 30
                THEN lo.quantity * lo.unit_price * (1 - lo.discount) ELSE 0 END AS refund_price
    FROM rd LEFT JOIN lo ON lo.order_id = rd.order_id LEFT JOIN o ON o.order_id = rd.order_id""",
    "refund_feed",
)


def kpis(
    lines: DataFrame,
    orders_latest: DataFrame,
    eligibility: DataFrame,
    refunded_order_ids: DataFrame,
) -> DataFrame:
    """Store-wide KPIs as one row, refunds priced from an eligibility table.

    Lines are summed per order first (partially aggregated), then once more
    globally; every other input is reduced the same way, so the final join
    combines one-row frames.
    """
    refund_agg = eligibility.agg(
        sum0("net_line_amount", AMOUNT6).alias("total_refunds"),
        sum0("refund_price", AMOUNT6).alias("_refunds_30"),
    )
    return _kpi_row(revenue.order_totals(lines), refund_agg, orders_latest, refunded_order_ids)


def line_kpis(lines_latest: DataFrame, orders_latest: DataFrame, refunds_latest: DataFrame) -> DataFrame:
    """Store-wide KPIs as one row, each line pricing its own refunds.

    Lines meet their order date (on ``order_id``) and their own refunds (on
    ``order_id, product_id``, see :func:`model.refunds_by_line`) with the
    lines on the preserved side, so the lines are deduplicated once for sales
    and refunds alike, then summed per order and globally.
    """
    dates = orders_latest.select("order_id", "order_date")
    per_line = lines_latest.join(dates, "order_id", "left").join(
        model.refunds_by_line(refunds_latest), ["order_id", "product_id"], "left"
    )
    per_order = per_line.groupBy("order_id").agg(
        sum0(gross_amount(), AMOUNT).alias("revenue"),
        sum0(discount_amount(), AMOUNT6).alias("discounts"),
        sum0(model.refunded_amount(), AMOUNT6).alias("_refunds_all"),
        sum0(model.eligible_refund_amount(), AMOUNT6).alias("_refunds_30"),
    )
    return _kpi_row(per_order, None, orders_latest, refunds_latest)


def _kpi_row(
    per_order: DataFrame, refund_agg: DataFrame | None, orders_latest: DataFrame, refunded_order_ids: DataFrame
) -> DataFrame:
    flagged = per_order.join(
        refunded_order_ids.select("order_id").distinct().withColumn("_refunded", F.lit(True)),
        "order_id",
        "left",
    )
    measures = [
        sum0("revenue", AMOUNT).alias("gross_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        sum0("discounts", AMOUNT6).alias("total_discount"),
        F.count_if(F.col("_refunded").isNotNull()).alias("_refunded_orders"),
    ]
    if refund_agg is None:
        measures += [sum0("_refunds_all", AMOUNT6).alias("total_refunds"), sum0("_refunds_30", AMOUNT6).alias("_refunds_30")]
    row = flagged.agg(*measures)
    if refund_agg is not None:
        row = row.crossJoin(F.broadcast(refund_agg))
    per_customer = (
        orders_latest.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    )
    customer_agg = per_customer.agg(
        F.count(F.lit(1)).alias("_customers"),
        F.avg(F.datediff("_last", "_first").cast("double") / F.lit(30.0)).alias("avg_months_active"),
    )
    row = row.crossJoin(F.broadcast(customer_agg))
    aov = ratio(F.col("gross_revenue"), F.col("total_orders"))
    frequency = ratio(F.col("total_orders"), F.col("_customers"))
    return row.select(
        "gross_revenue",
        "total_orders",
        aov.alias("average_order_value"),
        "total_discount",
        "total_refunds",
        (F.col("gross_revenue") - F.col("total_discount") - F.col("total_refunds")).cast(AMOUNT6).alias("net_revenue"),
        (F.col("gross_revenue") - F.col("total_discount") - F.col("_refunds_30")).cast(AMOUNT6).alias("net_revenue_30day"),
        frequency.alias("purchase_frequency"),
        "avg_months_active",
        (aov * frequency * F.col("avg_months_active")).alias("lifetime_value"),
        ratio(F.col("_refunded_orders"), F.col("total_orders")).alias("return_rate"),
    )


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of store-wide KPIs at line grain."""
    feeds = StoreFeeds(spark, root)
    return line_kpis(feeds.lines_latest, feeds.orders_latest, feeds.refunds_latest)


def kpi_summary_order_grain(spark: SparkSession, root: str) -> DataFrame:
    """The KPIs as the legacy script computed them: one line per order, refunds matched by order."""
    feeds = StoreFeeds(spark, root)
    refunds_by_date = latest_per_key(feeds.raw("refund_feed"), ["order_id", "refund_date"])
    eligibility = model.refund_eligibility_by_order(
        refunds_by_date, feeds.lines_latest_per_order, feeds.orders_latest
    )
    return kpis(feeds.lines_latest_per_order, feeds.orders_latest, eligibility, feeds.raw("refund_feed"))
