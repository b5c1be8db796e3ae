"""How reported revenue changed after the fact.

Revenue has two dates: the month an order belongs to, and the time at which a
delivery made it known. Deliveries become changes: an order line's amount counts
from the load that brought it to the load that replaced it. Each month's revenue at
each close is then a running sum of a few changes, and nothing is deduplicated anew
per close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_metrics.functions import gross_amount, month_of
from retail_metrics.functions.money import AMOUNT
from retail_metrics.operators.dedup import latest_per_key


def known_from_to(deliveries: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """(keys, value, since, until): the value in force at the monthly closes ``since`` up to, not at, ``until``.

    Only the last delivery before a close matters, so each key is first reduced to one
    row per close; ``until`` is null for the version that still holds.
    """
    closed = deliveries.withColumn("since", F.last_day("ingested_at"))
    per_close = latest_per_key(closed, [*keys, "since"], cluster_by=keys[:1])
    following = Window.partitionBy(*keys).orderBy("since")
    return per_close.select(*keys, value.alias("value"), "since", F.lead("since").over(following).alias("until"))


def revenue_restatements(order_feed: DataFrame, line_feed: DataFrame) -> DataFrame:
    """Revenue of each order month as known at each monthly close from its own on, and the change since the close before."""
    orders = known_from_to(order_feed, ["order_id"], month_of("order_date")).withColumnRenamed("value", "month")
    lines = known_from_to(line_feed, ["order_id", "product_id"], gross_amount()).withColumnsRenamed({"since": "line_since", "until": "line_until"})
    both = (
        lines.where("value IS NOT NULL")
        .join(orders.where("month IS NOT NULL"), "order_id")
        .select("month", "value", F.greatest("since", "line_since").alias("since"), F.least("until", "line_until").alias("until"))
        .where("until IS NULL OR since < until")
    )
    step = lambda close, change: F.struct(F.col(close).alias("close_date"), change.alias("change"))
    steps = F.array(step("since", F.col("value")), step("until", -F.col("value")))
    changes = both.select("month", F.inline(steps)).where("close_date IS NOT NULL").groupBy("month", "close_date").agg(F.sum("change").alias("change"))

    # From here on there is one row per month and close.
    loaded = order_feed.select("ingested_at").unionByName(line_feed.select("ingested_at"))
    bounds = loaded.agg(month_of(F.min("ingested_at")).alias("first"), month_of(F.max("ingested_at")).alias("last"))
    closes = bounds.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("start")).select(F.last_day("start").alias("close_date"))
    months = orders.where("until IS NULL AND month IS NOT NULL").select("month").distinct()
    grid = months.crossJoin(F.broadcast(closes)).join(changes, ["month", "close_date"], "left")
    ordered = Window.partitionBy("month").orderBy("close_date")
    known = grid.withColumn("revenue", F.coalesce(F.sum("change").over(ordered), F.lit(0)).cast(AMOUNT)).where("close_date >= last_day(month)")
    return known.select("month", "close_date", "revenue", (F.col("revenue") - F.lag("revenue").over(ordered)).cast(AMOUNT).alias("change"))
