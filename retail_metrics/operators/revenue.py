"""Revenue measures over current orders and order lines.

Order lines are first reduced to one row per order (``order_totals``) and only
then joined to orders. Joining raw lines to orders and aggregating afterwards
would count an n-line order n times in per-order measures; aggregating first
also shrinks the larger side before the join. When lines were deduplicated
with ``cluster_by=["order_id"]``, the per-order sum and the join to orders
reuse one hash partitioning and need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_metrics.functions import discount_amount, gross_amount, month_of, ratio, sum0
from retail_metrics.functions.money import AMOUNT, AMOUNT4, AMOUNT6


def order_totals(lines_latest: DataFrame) -> DataFrame:
    """Per order: gross revenue, line discounts, units and number of lines.

    ``revenue`` is 0 when every line amount is null; orders without lines are
    absent (callers left-join and decide).
    """
    return lines_latest.groupBy("order_id").agg(
        sum0(gross_amount(), AMOUNT).alias("revenue"),
        sum0(discount_amount(), AMOUNT6).alias("discounts"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def dated_orders(orders_latest: DataFrame, lines_latest: DataFrame) -> DataFrame:
    """Orders with a non-null date, with their per-order line totals (left join)."""
    orders = orders_latest.where(F.col("order_date").isNotNull())
    return orders.join(order_totals(lines_latest), "order_id", "left")


def dated_lines(orders_latest: DataFrame, lines_latest: DataFrame) -> DataFrame:
    """Order lines with the date and month of their order; undated lines dropped."""
    dates = orders_latest.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    return lines_latest.join(dates, "order_id", "inner").withColumn(
        "month", month_of("order_date")
    )


def daily_report(
    orders_latest: DataFrame,
    lines_latest: DataFrame,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Revenue, customers and orders per order date, ascending by date.

    The date range applies only when both bounds are given. ``orders`` counts
    orders of the day that have at least one line; ``customers`` counts
    distinct non-null customers over all the day's orders.
    """
    orders = orders_latest.where(F.col("order_date").isNotNull())
    if start is not None and end is not None:
        orders = orders.where(F.col("order_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    joined = orders.select("order_id", "customer_id", "order_date").join(
        order_totals(lines_latest).select("order_id", "revenue", "lines"), "order_id", "left"
    )
    return (
        joined.groupBy(F.col("order_date").alias("date"))
        .agg(
            sum0("revenue", AMOUNT).alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_if(F.col("lines") > 0).alias("orders"),
        )
        .orderBy("date")
    )


def monthly_revenue(orders_latest: DataFrame, lines_latest: DataFrame) -> DataFrame:
    """Gross revenue per calendar month of the order date."""
    lines = dated_lines(orders_latest, lines_latest)
    return lines.groupBy("month").agg(sum0(gross_amount(), AMOUNT).alias("revenue"))


def monthly_aov(orders_latest: DataFrame, lines_latest: DataFrame) -> DataFrame:
    """Gross revenue / distinct orders having lines, per month."""
    per_order = dated_orders(orders_latest, lines_latest).where(F.col("lines") > 0)
    return (
        per_order.groupBy(month_of("order_date").alias("month"))
        .agg(sum0("revenue", AMOUNT).alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .withColumn("aov", ratio(F.col("revenue"), F.col("orders")))
    )


def cumulative_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Running total of monthly revenue.

    The window has no partition key, but its input holds one row per month
    (a few hundred rows at most), so a single task is enough.
    """
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_revenue", F.sum("revenue").over(running).cast(AMOUNT))


def daily_revenue_moving_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """Gap-free daily calendar of revenue with a trailing ``days``-day mean.

    ``daily`` has one row per date (the daily report); the calendar spans its
    first to last date. Both the calendar and the window are bounded by the
    number of days, not by the data volume.
    """
    bounds = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    filled = calendar.join(daily.select("date", "revenue"), "date", "left").select(
        "date", F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue")
    )
    trailing = Window.orderBy("date").rowsBetween(-(days - 1), Window.currentRow)
    return filled.withColumn("revenue_7d_avg", F.avg(F.col("revenue").cast("double")).over(trailing))


# Revenue factor of each known coupon; other codes are left out.
COUPON_FACTORS: dict[str, float] = {
    "No discount": 1.0,
    "Discount20": 0.8,
    "Save10": 0.9,
    "Welcome": 1.0,
    "Summer": 0.7,
}


def coupon_revenue(
    fct_orders: DataFrame,
    lines_latest: DataFrame,
    factors: Mapping[str, float] = COUPON_FACTORS,
) -> DataFrame:
    """Gross line revenue times a factor per coupon code, one row per known code.

    Lines are summed per coupon in one aggregation (no pass per coupon); the
    factor table is a literal of a handful of rows.
    """
    spark = fct_orders.sparkSession
    table = spark.createDataFrame(
        [(code, str(f)) for code, f in factors.items()], "coupon_code string, factor string"
    ).select("coupon_code", F.col("factor").cast("decimal(10,4)").alias("factor"))
    per_coupon = (
        lines_latest.join(fct_orders.select("order_id", "coupon_code"), "order_id", "inner")
        .groupBy("coupon_code")
        .agg(F.sum(gross_amount()).alias("gross"))
    )
    return F.broadcast(table).join(per_coupon, "coupon_code", "left").select(
        "coupon_code",
        F.coalesce(F.col("gross") * F.col("factor"), F.lit(0)).cast(AMOUNT4).alias("revenue"),
    )
