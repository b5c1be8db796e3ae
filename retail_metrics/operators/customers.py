"""Customer and cohort measures.

Skew: one guest customer id stands for all guest checkouts and a few
customers place thousands of orders, so no operator here windows over raw
orders per customer. Orders are first reduced to one row per
``(customer_id, order_date)`` (``customer_days``); map-side partial
aggregation collapses a hot customer before the shuffle, and afterwards a
customer holds at most one row per calendar day. Windows per customer then
see a bounded number of rows (days in the data), whatever the order volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_metrics.functions import month_of, months_between_dates, ratio, sum0
from retail_metrics.functions.money import AMOUNT

NEW, REPEAT, UNCLASSIFIED = "New", "Repeat", "Unclassified"
CUSTOMER_TYPES = (NEW, REPEAT, UNCLASSIFIED)


def customer_orders(orders_latest: DataFrame) -> DataFrame:
    """Orders that have both a customer and a date."""
    return orders_latest.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def first_purchase(orders_latest: DataFrame) -> DataFrame:
    """Earliest order date per customer, any status."""
    return (
        customer_orders(orders_latest)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_purchase_date"))
    )


def customer_days(orders: DataFrame, revenue_col: str | None = None) -> DataFrame:
    """One row per (customer, order date) with orders, revenue and first purchase.

    ``orders`` must have customer_id and order_date non-null. Adds
    ``first_purchase_date`` and ``days`` (days since it) through a window per
    customer that sees at most one row per day.
    """
    aggs = [F.count(F.lit(1)).alias("orders")]
    if revenue_col:
        aggs.append(sum0(revenue_col, AMOUNT).alias("revenue"))
    per_day = orders.groupBy("customer_id", "order_date").agg(*aggs)
    by_customer = Window.partitionBy("customer_id")
    return per_day.withColumn(
        "first_purchase_date", F.min("order_date").over(by_customer)
    ).withColumn("days", F.datediff("order_date", "first_purchase_date"))


def cohort_sizes(first: DataFrame) -> DataFrame:
    """Customers per first-purchase date."""
    return first.groupBy(F.col("first_purchase_date").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def cohort_ltv_long(days: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Cohort LTV per (cohort_date, horizon): revenue within the horizon / cohort size.

    ``days`` is ``customer_days`` with revenue. Revenue is first summed per
    (cohort, elapsed days), at most one row per cohort and day, and only then
    expanded by the handful of horizons.
    """
    horizons = sorted({int(h) for h in horizons})
    if any(h < 0 for h in horizons):
        raise ValueError("horizons must be non-negative whole days")
    per_offset = days.groupBy(F.col("first_purchase_date").alias("cohort_date"), "days").agg(
        F.sum("revenue").alias("revenue"),
        F.count_if(F.col("days") == 0).alias("customers"),
    )
    expanded = per_offset.withColumn(
        "horizon_days", F.explode(F.array(*[F.lit(h) for h in horizons]))
    )
    return expanded.groupBy("cohort_date", "horizon_days").agg(
        F.sum("customers").alias("customers"),
        sum0(F.when(F.col("days") <= F.col("horizon_days"), F.col("revenue")), AMOUNT).alias("_rev"),
    ).select(
        "cohort_date",
        F.col("horizon_days").cast("int").alias("horizon_days"),
        F.col("customers").cast("bigint").alias("customers"),
        ratio(F.col("_rev"), F.col("customers")).alias("ltv"),
    )


def cohort_ltv_wide(days: DataFrame, horizons: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """One row per cohort with an ``LTV_<n>_days`` column per horizon."""
    customers = F.count_if(F.col("days") == 0)
    cols = [
        ratio(sum0(F.when(F.col("days") <= h, F.col("revenue")), AMOUNT), customers).alias(f"LTV_{h}_days")
        for h in horizons
    ]
    return days.groupBy(F.col("first_purchase_date").alias("cohort_date")).agg(*cols)


def cohort_retention(days: DataFrame, horizons: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Share of each cohort ordering again 1..n days after the first purchase."""
    per_customer = days.groupBy("customer_id", "first_purchase_date").agg(
        F.min(F.when(F.col("days") >= 1, F.col("days"))).alias("next_gap")
    )
    cols = [
        ratio(F.count_if(F.col("next_gap") <= h), F.count(F.lit(1))).alias(f"retention_{h}_days")
        for h in horizons
    ]
    return per_customer.groupBy(F.col("first_purchase_date").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("customers"), *cols
    )


def customer_lifespan(orders_latest: DataFrame) -> DataFrame:
    """First and last order date and months active (days / 30) per customer."""
    return (
        customer_orders(orders_latest)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
        .withColumn(
            "months_active",
            F.datediff("last_order_date", "first_order_date").cast("double") / F.lit(30.0),
        )
    )


def repeat_purchase_gaps(days: DataFrame) -> DataFrame:
    """Mean, shortest and longest days between consecutive orders, per customer."""
    ordered = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(ordered)))
    per_customer = gaps.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.max("orders").alias("max_same_day"),
        F.min("gap").alias("min_day_gap"),
        F.max("gap").alias("max_day_gap"),
    )
    return per_customer.where(F.col("orders") >= 2).select(
        "customer_id",
        F.col("orders").cast("bigint").alias("orders"),
        (F.datediff("last", "first").cast("double") / (F.col("orders") - 1).cast("double")).alias(
            "mean_gap_days"
        ),
        F.when(F.col("max_same_day") >= 2, F.lit(0))
        .otherwise(F.col("min_day_gap"))
        .cast("int")
        .alias("min_gap_days"),
        F.coalesce(F.col("max_day_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
    )


def monthly_cohort_matrix(days: DataFrame) -> DataFrame:
    """Active customers of each first-purchase-month cohort in each later month."""
    active = (
        days.select(
            "customer_id",
            month_of("first_purchase_date").alias("cohort_month"),
            months_between_dates(month_of("first_purchase_date"), month_of("order_date")).alias(
                "months_since"
            ),
        )
        .distinct()
    )
    sizes = active.where(F.col("months_since") == 0).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_customers")
    )
    cells = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return cells.join(sizes, "cohort_month", "left").select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        ratio(F.col("active_customers"), F.col("cohort_customers")).alias("active_share"),
    )


def classify_orders(fct_orders: DataFrame, status: str = "Shipped") -> DataFrame:
    """Label every order New, Repeat or Unclassified.

    A customer's first order with exactly ``status`` (by order date, nulls
    last, then order id) is New, later ones Repeat, all others Unclassified.
    Null customer ids form one group. The first order per customer comes from
    a grouped ``min`` (partially aggregated, so a hot customer costs one row
    per task), joined back by order id; no window spans a customer's orders.
    """
    shipped = fct_orders.where(F.col("order_status") == status)
    firsts = shipped.groupBy("customer_id").agg(
        F.min(F.struct(F.col("order_date").isNull().alias("undated"), "order_date", "order_id"))
        .getField("order_id")
        .alias("first_order_id")
    )
    labelled = fct_orders.join(
        firsts.select(F.col("first_order_id").alias("order_id"), F.lit(True).alias("_first")),
        "order_id",
        "left",
    )
    return labelled.select(
        "order_id",
        "customer_id",
        "order_date",
        F.when(F.col("order_status").eqNullSafe(status) & F.col("_first").isNotNull(), F.lit(NEW))
        .when(F.col("order_status").eqNullSafe(status), F.lit(REPEAT))
        .otherwise(F.lit(UNCLASSIFIED))
        .alias("customer_type"),
    )


def monthly_customers(typed_orders: DataFrame) -> DataFrame:
    """Distinct customers per month, one column per customer type (null if none)."""
    dated = typed_orders.where(F.col("order_date").isNotNull()).select(
        month_of("order_date").alias("month"), "customer_type", "customer_id"
    )
    per_cell = dated.groupBy("month", "customer_type").agg(F.count_distinct("customer_id").alias("n"))
    return (
        per_cell.groupBy("month")
        .pivot("customer_type", list(CUSTOMER_TYPES))
        .agg(F.first("n"))
        .select("month", *[F.col(t).cast("bigint").alias(t) for t in CUSTOMER_TYPES])
    )


def retention_rate(monthly: DataFrame) -> DataFrame:
    """Monthly retention: (total - new) / previous month's total * 100.

    ``monthly`` is one row per month (``monthly_customers``), so the
    unpartitioned window is over a few hundred rows at most.
    """
    by_month = Window.orderBy("month")
    total = F.col("New") + F.col("Repeat")
    return (
        monthly.select(
            "month",
            F.col("New").alias("new"),
            F.col("Repeat").alias("repeat"),
            total.cast("bigint").alias("total"),
        )
        .withColumn("previous_total", F.lag("total").over(by_month))
        .withColumn(
            "retention_rate",
            F.try_divide((F.col("total") - F.col("new")).cast("double"), F.col("previous_total").cast("double"))
            * F.lit(100.0),
        )
    )


def retention_curve(typed_orders: DataFrame) -> DataFrame:
    """Distinct customers per month and type, in long form."""
    return (
        typed_orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(month_of("order_date").alias("month"), "customer_type")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .orderBy("month", "customer_type")
    )
