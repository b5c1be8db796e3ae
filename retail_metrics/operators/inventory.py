"""Stock alerts and days of supply.

Stock counts are summed per product over all counted dates (the alert rule
the reports use) and labelled; a product is a group of its counts, so the
hash aggregation combines map-side and never gathers a product's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_metrics.functions import ratio, sum0

AT_RISK, AVAILABLE = "At_risk", "Available"


def stock_sums(stock_latest: DataFrame, with_allocated: bool = False) -> DataFrame:
    cols = ["on_hand", "allocated", "reorder_point"] if with_allocated else ["on_hand", "reorder_point"]
    return stock_latest.groupBy("product_id").agg(*[sum0(c, "bigint").alias(c) for c in cols])


def inventory_alerts(stock_latest: DataFrame) -> DataFrame:
    """At_risk when summed on_hand <= summed reorder_point, else Available."""
    sums = stock_sums(stock_latest)
    return sums.withColumn(
        "alert_status",
        F.when(F.col("on_hand") <= F.col("reorder_point"), F.lit(AT_RISK)).otherwise(F.lit(AVAILABLE)),
    )


def allocated_alerts(stock_latest: DataFrame) -> DataFrame:
    """At_risk when on_hand - allocated < reorder_point (all summed), else Available."""
    sums = stock_sums(stock_latest, with_allocated=True)
    return sums.withColumn(
        "alert_status",
        F.when(F.col("on_hand") - F.col("allocated") < F.col("reorder_point"), F.lit(AT_RISK)).otherwise(
            F.lit(AVAILABLE)
        ),
    )


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Products per alert status, largest first."""
    return alerts.groupBy("alert_status").agg(F.count(F.lit(1)).alias("products")).orderBy(
        F.col("products").desc(), "alert_status"
    )


def alerts_by_category(alerts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Products and products at risk per cleaned category (unknown products: null)."""
    joined = alerts.join(dim_product.select("product_id", "category"), "product_id", "left")
    return (
        joined.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count_if(F.col("alert_status") == AT_RISK).alias("at_risk"),
        )
        .withColumn("at_risk_share", ratio(F.col("at_risk"), F.col("products")))
    )


def days_of_supply(
    stock_latest: DataFrame,
    orders_latest: DataFrame,
    lines_latest: DataFrame,
    window_days: int = 28,
) -> DataFrame:
    """Latest counted stock against mean daily units sold over the last days of orders.

    The window ends at the greatest order date; that bound is a one-row
    aggregate joined by broadcast (its size is one row whatever the data).
    """
    # One pass over the stock: every stocked product, with its latest count that
    # has an on-hand figure (none for a product without an id or such a count).
    counted = F.col("on_hand").isNotNull() & F.col("product_id").isNotNull()
    latest = (
        stock_latest.groupBy("product_id")
        .agg(F.max(F.when(counted, F.struct("received_date", "on_hand"))).alias("_l"))
        .select("product_id", F.col("_l.received_date").alias("latest_date"), F.col("_l.on_hand").alias("on_hand"))
    )
    end = orders_latest.agg(F.max("order_date").alias("_end"))
    in_window = (
        orders_latest.where(F.col("order_date").isNotNull())
        .select("order_id", "order_date")
        .crossJoin(F.broadcast(end))
        .where(F.col("order_date").between(F.date_sub("_end", window_days - 1), F.col("_end")))
        .select("order_id")
    )
    units = (
        lines_latest.join(in_window, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_28d"))
    )
    return (
        latest.join(units, "product_id", "left")
        .select(
            "product_id",
            "latest_date",
            "on_hand",
            F.coalesce("units_28d", F.lit(0)).cast("bigint").alias("units_28d"),
        )
        .withColumn("avg_daily_units", F.col("units_28d").cast("double") / F.lit(float(window_days)))
        .withColumn(
            "days_of_supply",
            F.when(F.col("avg_daily_units") > 0, F.col("on_hand").cast("double") / F.col("avg_daily_units")),
        )
    )


def stockout_periods(stock_latest: DataFrame, orders_latest: DataFrame, daily_units: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a product's stock was used up, with the units ordered on them.

    Stock starts anew at each count and falls by the units ordered on later days
    (``daily_units``: product_id, date, units). It changes only on days with a count or an
    order, so those days are all that is looked at; each stands for the days up to the
    next one. The last day is the latest order or count of the store.
    """
    counts = stock_latest.where(F.col("on_hand").isNotNull()).select("product_id", F.col("received_date").alias("date"), "on_hand")
    ends = orders_latest.agg(F.max("order_date").alias("_o")).crossJoin(stock_latest.agg(F.max("received_date").alias("_s")))
    end = ends.select(F.greatest("_o", "_s").alias("_end"))
    days = counts.join(daily_units, ["product_id", "date"], "full").withColumn("units", F.coalesce("units", F.lit(0)))
    by_day = Window.partitionBy("product_id").orderBy("date")
    ordered = days.withColumn("_ordered", F.sum("units").over(by_day))
    # The latest count and the units ordered up to it.
    count = F.when(F.col("on_hand").isNotNull(), F.struct("on_hand", "_ordered"))
    known = ordered.withColumn("_count", F.last(count, ignorenulls=True).over(by_day)).where("_count IS NOT NULL")
    stock = known.select(
        "product_id",
        "date",
        "units",
        (F.col("_count.on_hand") - (F.col("_ordered") - F.col("_count._ordered")) <= 0).alias("_out"),
        F.lead("date").over(by_day).alias("_next"),
    )
    starts = F.col("_out") & ~F.coalesce(F.lag("_out").over(by_day), F.lit(False))
    runs = stock.withColumn("_run", F.sum(starts.cast("int")).over(by_day)).where("_out").crossJoin(F.broadcast(end))
    until = F.coalesce(F.date_sub("_next", 1), "_end")
    return runs.groupBy("product_id", "_run").agg(
        F.min("date").alias("start_date"), F.max(until).alias("end_date"), F.sum("units").cast("bigint").alias("units_ordered")
    ).select("product_id", "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("days"), "units_ordered")
