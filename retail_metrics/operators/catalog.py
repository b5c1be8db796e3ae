"""Questions about the catalog: which products carry the revenue, and what price changes did to sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_metrics.functions import gross_amount, sum0
from retail_metrics.functions.money import AMOUNT
from retail_metrics.operators.asof import value_at_day_end
from retail_metrics.operators.running import with_running_totals

A_PERCENT, B_PERCENT = 80, 95


def abc_classes(products: DataFrame, lines_latest: DataFrame) -> DataFrame:
    """Each product's place by revenue, the revenue of better ones, and its class.

    A products are those that start below 80 % of all revenue, B products below 95 %;
    the others, and all without revenue, are C. Equal revenue is ordered by product.
    """
    sold = lines_latest.groupBy("product_id").agg(sum0(gross_amount(), AMOUNT).alias("revenue"))
    revenue = products.select("product_id").join(sold, "product_id", "left").select("product_id", F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue"))
    placed = with_running_totals(revenue, [F.desc("revenue"), "product_id"], {"revenue_before": F.col("revenue"), "better": F.lit(1)})
    total = placed.agg(F.sum("revenue").alias("total"))
    # Whole percents of exact amounts, so no class depends on rounding.
    under = lambda percent: F.col("revenue_before") * 100 < F.col("total") * percent
    earns = F.col("revenue") > 0
    abc = F.when(earns & under(A_PERCENT), "A").when(earns & under(B_PERCENT), "B").otherwise("C")
    return placed.crossJoin(F.broadcast(total)).select(
        "product_id",
        "revenue",
        (F.col("better") + 1).cast("bigint").alias("position"),
        F.col("revenue_before").cast(AMOUNT).alias("revenue_before"),
        abc.alias("abc_class"),
    )


def daily_units(orders_latest: DataFrame, lines_latest: DataFrame) -> DataFrame:
    """(product_id, date, units): units ordered per product and order date, a row for days with orders only."""
    dates = orders_latest.where(F.col("order_date").isNotNull()).select("order_id", F.col("order_date").alias("date"))
    return lines_latest.select("order_id", "product_id", "quantity").join(dates, "order_id").groupBy("product_id", "date").agg(F.sum("quantity").alias("units"))


def price_change_effect(versions: DataFrame, orders_latest: DataFrame, lines_latest: DataFrame, days: int = 28) -> DataFrame:
    """Units sold per day in the ``days`` days before and after each price change.

    ``versions`` are :func:`history.price_versions`. Neither stretch reaches into
    another price's time or beyond the first and last order date. The units of a
    stretch are the difference of two running totals of the product, looked up at its
    ends, so no sale is joined to a price change.
    """
    span = orders_latest.agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
    start, previous, following = (F.to_date(c) for c in ("start_date", "previous_start", "end_date"))
    changes = versions.where(~F.col("is_first")).crossJoin(F.broadcast(span)).select(
        "product_id",
        "start_date",
        F.col("previous_price").alias("old_price"),
        F.col("price").alias("new_price"),
        # Each stretch runs from the day after "from" to "to".
        F.date_sub(F.greatest(F.date_sub(start, days), previous, "first_day"), 1).alias("before_from"),
        F.least(F.date_sub(start, 1), "last_day").alias("before_to"),
        F.date_sub(F.greatest(start, "first_day"), 1).alias("after_from"),
        F.least(F.date_add(start, days - 1), F.date_sub(following, 1), "last_day").alias("after_to"),
    )
    ends = ["before_from", "before_to", "after_from", "after_to"]
    sold = daily_units(orders_latest, lines_latest)
    totals = sold.selectExpr("product_id", "date AS start_date", "sum(units) OVER (PARTITION BY product_id ORDER BY date) AS total")
    probes = changes.select("product_id", F.explode(F.array(*ends)).alias("day")).where("day IS NOT NULL")
    known = value_at_day_end(probes, totals, "product_id", "day", "total")
    for end in ends:
        own = known.select("product_id", F.col("day").alias(end), F.coalesce("total", F.lit(0)).alias(f"{end}_total"))
        changes = changes.join(own, ["product_id", end], "left")

    def stretch(name: str) -> tuple[Column, Column]:
        length = F.greatest(F.coalesce(F.datediff(f"{name}_to", f"{name}_from"), F.lit(0)), F.lit(0))
        units = F.when(length > 0, F.col(f"{name}_to_total") - F.col(f"{name}_from_total")).otherwise(0)
        return length.alias(f"days_{name}"), units.cast("bigint").alias(f"units_{name}")

    rate = lambda name: F.try_divide(F.col(f"units_{name}").cast("double"), F.col(f"days_{name}"))
    measured = changes.select("product_id", "start_date", "old_price", "new_price", *stretch("before"), *stretch("after"))
    return measured.withColumn("change_pct", F.when(F.col("units_before") > 0, 100 * F.try_divide(rate("after"), rate("before")) - 100))
