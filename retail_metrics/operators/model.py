"""Dimensions and facts of the star schema.

Every function takes deduplicated current tables (see ``dedup``) and returns
one table. Text is cleaned with the library's expressions; amounts are exact
decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_metrics.functions import (
    capitalize_strip,
    date_key,
    discount_amount,
    gross_amount,
    leading_date,
    net_amount,
    upper_strip,
)
from retail_metrics.functions.money import AMOUNT, AMOUNT6

NO_COUPON = "No discount"


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls of ``column`` with the mean of its non-null values.

    The mean is a one-row global aggregate cross-joined back, which Spark
    broadcasts: its size is one row whatever the input size.
    """
    mean = df.agg(F.avg(F.col(column).cast("double")).alias("_mean"))
    return (
        df.crossJoin(F.broadcast(mean))
        .withColumn(column, F.coalesce(F.col(column).cast("double"), F.col("_mean")))
        .drop("_mean")
    )


def dim_customer(customers_latest: DataFrame) -> DataFrame:
    """Cleaned attributes of every current customer; missing ages get the mean age."""
    cleaned = customers_latest.select(
        "customer_id",
        leading_date("signup_date").alias("signup_date"),
        capitalize_strip("country").alias("country"),
        capitalize_strip("region").alias("region"),
        F.col("age").cast("double").alias("age"),
        capitalize_strip("gender").alias("gender"),
    )
    return impute_mean(cleaned, "age").select(
        "customer_id", "signup_date", "country", "region", "age", "gender"
    )


def dim_product(products_latest: DataFrame) -> DataFrame:
    """Cleaned current category, subcategory, brand, price and cost per product."""
    return products_latest.select(
        "product_id",
        capitalize_strip("category").alias("category"),
        capitalize_strip("subcategory").alias("subcategory"),
        upper_strip("brand").alias("brand"),
        "price",
        "cost",
    )


def dim_date(orders_latest: DataFrame) -> DataFrame:
    """One row per distinct order date with its key and calendar parts."""
    dates = orders_latest.where(F.col("order_date").isNotNull()).select(
        F.col("order_date").alias("date")
    ).distinct()
    return dates.select(
        date_key("date").alias("date_id"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def fct_orders(orders_latest: DataFrame) -> DataFrame:
    """One cleaned row per order: status and coupon cleaned, plus the date key."""
    return orders_latest.select(
        "order_id",
        "customer_id",
        "order_date",
        capitalize_strip("order_status").alias("order_status"),
        F.coalesce(capitalize_strip("coupon_code"), F.lit(NO_COUPON)).alias("coupon_code"),
        date_key("order_date").alias("date_id"),
    )


def fct_order_items(lines_latest: DataFrame) -> DataFrame:
    """Order lines with exact gross and net amounts."""
    return lines_latest.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        gross_amount().alias("gross_amount"),
        (F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount")))
        .cast(AMOUNT6)
        .alias("net_amount"),
    )


def fct_returns(refunds_latest: DataFrame, lines_latest: DataFrame) -> DataFrame:
    """Each refund priced from its order line (same order and product)."""
    line = lines_latest.select("order_id", "product_id", "quantity", "unit_price", "discount")
    return refunds_latest.join(line, ["order_id", "product_id"], "left").select(
        "order_id",
        "product_id",
        "refund_date",
        capitalize_strip("reason").alias("reason"),
        "quantity",
        "unit_price",
        "discount",
        net_amount().alias("refund_amount"),
    )


def fct_inventory_daily(stock_latest: DataFrame) -> DataFrame:
    """Deduplicated stock counts per product and received date."""
    return stock_latest.select(
        "product_id", "on_hand", "reorder_point", F.col("received_date").alias("date")
    )


def refund_eligibility(
    refunds_latest: DataFrame,
    lines_latest: DataFrame,
    orders_latest: DataFrame,
    max_days: int = 30,
) -> DataFrame:
    """Price each refund from its line and apply the refund window.

    ``refund_price`` is the net line amount when the refund came at most
    ``max_days`` after the order (earlier refunds included), else 0.
    """
    line = lines_latest.select("order_id", "product_id", "quantity", "unit_price", "discount")
    order_dates = orders_latest.select("order_id", "order_date")
    priced = refunds_latest.select("order_id", "product_id", "refund_date").join(
        line, ["order_id", "product_id"], "left"
    )
    return _eligibility_columns(priced.join(order_dates, "order_id", "left"), max_days)


def refunds_by_line(refunds_latest: DataFrame) -> DataFrame:
    """Per refunded order line: its number of refunds and its refund dates.

    Left-joined to the current lines on ``(order_id, product_id)``, it lets
    each line price its own refunds, so one deduplicated copy of the lines
    serves both sales and refund measures (the lines stay on the preserved
    side, so no join filter is pushed into their dedup). A row holds one
    line's refunds, at most one per refund date; refunds without an order or
    product match no line and are left out. ``refunds`` counts refunds with
    a null date, ``refund_dates`` does not.
    """
    return (
        refunds_latest.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("refunds"), F.collect_list("refund_date").alias("refund_dates"))
    )


def _net_line_amount() -> Column:
    return (gross_amount() - discount_amount()).cast(AMOUNT6)


def eligible_refund_amount(max_days: int = 30) -> Column:
    """A line's refunded amount inside the refund window.

    Needs the line's columns, ``order_date`` and the columns of
    :func:`refunds_by_line`: the net line amount times the number of the
    line's refunds at most ``max_days`` after the order, the same total as
    summing ``refund_price`` of :func:`refund_eligibility` over the line.
    """
    dates = F.col("refund_dates")
    eligible = F.size(F.filter(dates, lambda d: F.datediff(d, F.col("order_date")) <= max_days))
    return F.when(dates.isNull(), F.lit(0)).otherwise(_net_line_amount() * eligible)


def refunded_amount() -> Column:
    """A line's net amount times its number of refunds, whatever their dates."""
    return F.when(F.col("refunds").isNull(), F.lit(0)).otherwise(_net_line_amount() * F.col("refunds"))


def _eligibility_columns(df: DataFrame, max_days: int) -> DataFrame:
    line_amount = gross_amount()
    line_discount = discount_amount()
    days = F.datediff("refund_date", "order_date")
    return (
        df.select(
            "order_id",
            "product_id",
            "refund_date",
            "order_date",
            line_amount.alias("line_amount"),
            line_discount.alias("line_discount"),
            days.alias("days_diff"),
        )
        .withColumn("net_line_amount", (F.col("line_amount") - F.col("line_discount")).cast(AMOUNT6))
        .withColumn(
            "refund_price",
            F.when(F.col("days_diff") <= max_days, F.col("net_line_amount"))
            .otherwise(F.lit(0))
            .cast(AMOUNT6),
        )
        .select(
            "order_id",
            "product_id",
            "refund_date",
            "order_date",
            "line_amount",
            "line_discount",
            "net_line_amount",
            "days_diff",
            "refund_price",
        )
    )


def refund_eligibility_by_order(
    refunds_by_order_date: DataFrame,
    line_per_order: DataFrame,
    orders_latest: DataFrame,
    max_days: int = 30,
) -> DataFrame:
    """Legacy pricing: each refund priced from the one kept line of its order.

    ``refunds_by_order_date`` is the refund feed reduced to the latest row per
    ``(order_id, refund_date)``; ``line_per_order`` holds one line per order.
    """
    line = line_per_order.select("order_id", "quantity", "unit_price", "discount")
    priced = refunds_by_order_date.select("order_id", "product_id", "refund_date").join(
        line, "order_id", "left"
    )
    order_dates = orders_latest.select("order_id", "order_date")
    return _eligibility_columns(priced.join(order_dates, "order_id", "left"), max_days)


def with_gross(df: DataFrame, name: str = "revenue") -> DataFrame:
    return df.withColumn(name, gross_amount())


__all__ = [
    "AMOUNT",
    "NO_COUPON",
    "dim_customer",
    "dim_date",
    "dim_product",
    "fct_inventory_daily",
    "fct_order_items",
    "fct_orders",
    "fct_returns",
    "impute_mean",
    "refund_eligibility",
    "refund_eligibility_by_order",
    "with_gross",
]
