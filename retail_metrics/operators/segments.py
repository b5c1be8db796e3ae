"""Customers' segments by recency, frequency and monetary value, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_metrics.functions import month_of
from retail_metrics.functions.money import AMOUNT
from retail_metrics.operators.running import with_running_totals

MEASURES = ("recency", "frequency", "monetary")
CLASSES = 3


def standing_at_month_ends(orders: DataFrame) -> DataFrame:
    """(customer_id, month, recency, frequency, monetary) at the end of every month from a customer's first order on.

    ``orders`` has customer_id, order_date and revenue. They are summed per customer
    and month first, so a customer with any number of orders brings one row per month.
    """
    monthly = orders.groupBy("customer_id", month_of("order_date").alias("month")).agg(
        F.max("order_date").alias("recency"), F.count(F.lit(1)).alias("frequency"), F.sum("revenue").alias("monetary")
    )
    so_far = Window.partitionBy("customer_id").orderBy("month")
    last = orders.agg(month_of(F.max("order_date")).alias("last"))
    summed = monthly.select(
        "customer_id",
        "month",
        "recency",
        F.sum("frequency").over(so_far).alias("frequency"),
        F.sum("monetary").over(so_far).cast(AMOUNT).alias("monetary"),
        F.add_months(F.lead("month").over(so_far), -1).alias("until"),
    )
    held = summed.crossJoin(F.broadcast(last)).withColumn("until", F.coalesce("until", "last"))
    return held.select("customer_id", F.explode(F.expr("sequence(month, until, INTERVAL 1 MONTH)")).alias("month"), *MEASURES)


def class_bounds(standing: DataFrame) -> DataFrame:
    """Per month, the exact values above which a customer leaves the lower third and the lower two thirds.

    Equal values are counted together; the running count over the distinct values
    passes a third of the customers at the bound.
    """
    number = {"recency": F.unix_date("recency"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    measures = F.array(*(F.struct(F.lit(name).alias("measure"), number[name].cast(AMOUNT).alias("value")) for name in MEASURES))
    counts = standing.select("month", F.inline(measures)).groupBy("month", "measure", "value").agg(F.count(F.lit(1)).alias("customers"))
    below = with_running_totals(counts, ["value"], {"lower": F.col("customers")}, within=["month", "measure"])
    sizes = standing.groupBy("month").agg(F.count(F.lit(1)).alias("size"))
    reached = below.join(sizes, "month")
    bound = lambda part: F.min(F.when(CLASSES * (F.col("lower") + F.col("customers")) >= part * F.col("size"), F.col("value")))
    per_measure = reached.groupBy("month", "measure").agg(F.array(*(bound(part) for part in range(1, CLASSES))).alias("bounds"))
    return per_measure.groupBy("month").agg(*(F.max(F.when(F.col("measure") == name, F.col("bounds"))).alias(f"{name}_bounds") for name in MEASURES))


def segment_migration(orders: DataFrame) -> DataFrame:
    """Customers per month end, segment at the month end before (``New`` if none), and segment now.

    A segment is the three scores in order; a score is 1 plus the number of thirds of
    all customers that have a strictly lower value.
    """
    standing = standing_at_month_ends(orders)
    score = lambda name, value: F.size(F.filter(f"{name}_bounds", lambda bound: value > bound)) + 1
    scores = [score("recency", F.unix_date("recency")), score("frequency", F.col("frequency")), score("monetary", F.col("monetary"))]
    # One row per month, so the bounds can go to every task.
    segments = standing.join(F.broadcast(class_bounds(standing)), "month").select("customer_id", "month", F.concat(*(s.cast("string") for s in scores)).alias("to_segment"))
    before = F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("month"))
    moved = segments.withColumn("from_segment", F.coalesce(before, F.lit("New")))
    return moved.groupBy(F.last_day("month").alias("month_end"), "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
