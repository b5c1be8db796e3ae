"""Order status log: current status, funnel, durations and flow checks.

An order has a handful of status events, so windows per order are bounded;
identical re-loaded events (equal ``ingest_seq``) are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_metrics.functions import ratio

ORDER_FLOW = ("created", "paid", "fulfilled", "delivered", "returned")
OPEN_STATUSES = ("created", "paid", "fulfilled")
DAY_MICROS = 86_400_000_000


def current_status(log: DataFrame) -> DataFrame:
    """Latest event per order (event_ts, then ingest_seq), first event time, event count."""
    return log.groupBy("order_id").agg(
        F.max(F.struct("event_ts", "ingest_seq", "status")).alias("_last"),
        F.min("event_ts").alias("first_ts"),
        F.count_distinct("ingest_seq").alias("events"),
    ).select(
        "order_id",
        F.col("_last.status").alias("status"),
        F.col("_last.event_ts").alias("status_ts"),
        "first_ts",
        "events",
    )


def status_funnel(log: DataFrame) -> DataFrame:
    """Orders reaching each exact status text, and their share of all logged orders."""
    pairs = log.select("status", "order_id").distinct()
    per_status = pairs.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    total = log.select("order_id").distinct().agg(F.count(F.lit(1)).alias("_all"))
    return per_status.crossJoin(F.broadcast(total)).select(
        "status", "orders", ratio(F.col("orders"), F.col("_all")).alias("share")
    )


def fulfillment_durations(log: DataFrame) -> DataFrame:
    """Hours from the earliest created to the earliest delivered event per order."""
    per_order = log.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "created", F.col("event_ts"))).alias("created_ts"),
        F.min(F.when(F.col("status") == "delivered", F.col("event_ts"))).alias("delivered_ts"),
    )
    return per_order.where(F.col("created_ts").isNotNull() & F.col("delivered_ts").isNotNull()).withColumn(
        "hours",
        F.timestamp_diff("MICROSECOND", F.col("created_ts"), F.col("delivered_ts")).cast("double") / F.lit(3.6e9),
    )


def flow_breaks(events: DataFrame, flow: Sequence[str] = ORDER_FLOW) -> DataFrame:
    """Events that break the flow, with their 1-based position and previous status.

    ``events`` must already hold each event once. A sequence is valid when it
    starts with the first state and each later event is the state right after
    the previous one; stopping early is valid and any other status breaks it.
    """
    states = F.array(*[F.lit(s) for s in flow])
    ordered = Window.partitionBy("order_id").orderBy("event_ts", "ingest_seq")
    positioned = events.select(
        "order_id", "status", "event_ts", "ingest_seq",
        F.row_number().over(ordered).alias("position"),
        F.lag("status").over(ordered).alias("previous_status"),
    )
    step = F.array_position(states, F.col("status"))
    prev_step = F.array_position(states, F.col("previous_status"))
    broken = F.when(F.col("position") == 1, step != 1).otherwise((step == 0) | (step != prev_step + 1))
    return positioned.where(broken)


def first_flow_break(events: DataFrame, flow: Sequence[str] = ORDER_FLOW) -> DataFrame:
    """One row per order with a break, describing its first breaking event."""
    breaks = flow_breaks(events, flow)
    return breaks.groupBy("order_id").agg(
        F.min(F.struct("position", "status", "previous_status", "event_ts")).alias("_b")
    ).select(
        "order_id",
        F.col("_b.position").cast("int").alias("position"),
        F.col("_b.status").alias("status"),
        F.col("_b.previous_status").alias("previous_status"),
        F.col("_b.event_ts").alias("event_ts"),
    )


def daily_backlog(log: DataFrame, statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Orders in each open status at the end of every day, and the mean days since they entered it.

    An order enters a day's count with the latest event of that day and leaves it on the
    day of its next event. Entries and exits are summed per status and day, and a
    running sum over the calendar gives the orders waiting and how long.
    """
    event = F.struct("event_ts", "ingest_seq", "status")
    day_ends = log.groupBy("order_id", F.to_date("event_ts").alias("date")).agg(F.max(event).alias("_e"))
    next_day = F.lead("date").over(Window.partitionBy("order_id").orderBy("date"))
    spells = day_ends.select(
        F.col("_e.status").alias("status"), "date", next_day.alias("until"),
        # Time of entry since 1970, exact.
        (F.unix_date("date") * F.lit(DAY_MICROS) + F.timestamp_diff("MICROSECOND", F.col("date").cast("timestamp_ntz"), F.col("_e.event_ts"))).alias("entered"),
    ).where(F.col("status").isin(list(statuses)))
    step = lambda day, sign: F.struct(F.col(day).alias("date"), F.lit(sign).alias("orders"), (sign * F.col("entered").cast("decimal(38,0)")).alias("entered"))
    steps = spells.select("status", F.inline(F.array(step("date", 1), step("until", -1)))).where("date IS NOT NULL")
    changes = steps.groupBy("status", "date").agg(F.sum("orders").alias("orders"), F.sum("entered").alias("entered"))

    # One row per day and status from here on.
    span = log.agg(F.to_date(F.min("event_ts")).alias("_a"), F.to_date(F.max("event_ts")).alias("_z")).where("_a IS NOT NULL")
    grid = span.select(F.explode(F.sequence("_a", "_z")).alias("date")).withColumn("status", F.explode(F.array(*map(F.lit, statuses))))
    so_far = Window.partitionBy("status").orderBy("date")
    waiting = grid.join(changes, ["date", "status"], "left").select(
        "date", "status",
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("orders"),
        F.sum("entered").over(so_far).alias("_entered"),
    )
    waited = F.col("orders") * (F.unix_date("date") + 1).cast("decimal(20,0)") * F.lit(DAY_MICROS) - F.col("_entered")
    mean = F.when(F.col("orders") > 0, waited.cast("double") / F.lit(float(DAY_MICROS)) / F.col("orders"))
    return waiting.select("date", "status", "orders", mean.alias("mean_wait_days"))
