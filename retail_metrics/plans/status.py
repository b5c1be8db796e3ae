"""Order status log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_metrics.operators import status as ops
from retail_metrics.operators.dedup import distinct_deliveries
from retail_metrics.plans.feeds import StoreFeeds

ORDER_CURRENT_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_status_log),
k AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, ingest_seq DESC) AS n FROM e
)
SELECT k.order_id, k.status, k.event_ts AS status_ts,
       (SELECT min(event_ts) FROM e WHERE e.order_id = k.order_id) AS first_ts,
       (SELECT count(DISTINCT ingest_seq) FROM e WHERE e.order_id = k.order_id) AS events
FROM k WHERE n = 1"""

ORDER_STATUS_FUNNEL_SQL = """
SELECT status, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM order_status_log) AS share
FROM order_status_log GROUP BY status"""

FULFILLMENT_DURATIONS_SQL = """
WITH g AS (
  SELECT order_id, min(event_ts) FILTER (WHERE status = 'created') AS created_ts,
         min(event_ts) FILTER (WHERE status = 'delivered') AS delivered_ts
  FROM order_status_log GROUP BY order_id
)
SELECT order_id, created_ts, delivered_ts,
       (epoch_us(delivered_ts) - epoch_us(created_ts)) / 3600000000.0 AS hours
FROM g WHERE created_ts IS NOT NULL AND delivered_ts IS NOT NULL"""

ORDER_FLOW_VIOLATIONS_SQL = """
WITH e AS (SELECT DISTINCT order_id, status, event_ts, ingest_seq FROM order_status_log),
p AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_ts, ingest_seq) AS position,
         lag(status) OVER (PARTITION BY order_id ORDER BY event_ts, ingest_seq) AS previous_status
  FROM e
),
s AS (
  SELECT *, coalesce(list_position(['created', 'paid', 'fulfilled', 'delivered', 'returned'], status), 0) AS st,
         coalesce(list_position(['created', 'paid', 'fulfilled', 'delivered', 'returned'], previous_status), 0)
           AS pst
  FROM p
),
b AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY position) AS k FROM s
  WHERE (position = 1 AND st <> 1) OR (position > 1 AND (st = 0 OR st <> pst + 1))
)
SELECT order_id, CAST(position AS INTEGER) AS position, status, previous_status, event_ts FROM b WHERE k = 1"""


DAILY_ORDER_BACKLOG_SQL = """
WITH e AS (SELECT DISTINCT order_id, status, event_ts, ingest_seq FROM order_status_log),
d AS (SELECT CAST(unnest(generate_series(CAST(min(event_ts) AS DATE), CAST(max(event_ts) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date FROM e),
v AS (SELECT *, lead(event_ts) OVER (PARTITION BY order_id ORDER BY event_ts, ingest_seq) AS left_ts FROM e),
s AS (SELECT unnest(['created', 'paid', 'fulfilled']) AS status)
SELECT d.date, s.status, count(v.order_id) AS orders,
       avg((epoch_us(CAST(d.date + 1 AS TIMESTAMP)) - epoch_us(v.event_ts)) / 86400000000.0) AS mean_wait_days
FROM d CROSS JOIN s
LEFT JOIN v ON v.status = s.status AND v.event_ts < d.date + 1 AND (v.left_ts IS NULL OR v.left_ts >= d.date + 1)
GROUP BY d.date, s.status"""


def _events(spark: SparkSession, root: str) -> DataFrame:
    return distinct_deliveries(StoreFeeds(spark, root).raw("order_status_log"))


def order_current_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every logged order: its latest event."""
    return ops.current_status(StoreFeeds(spark, root).raw("order_status_log"))


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many logged orders reached each status."""
    return ops.status_funnel(StoreFeeds(spark, root).raw("order_status_log"))


def fulfillment_durations(spark: SparkSession, root: str) -> DataFrame:
    """Hours from creation to delivery for every delivered logged order."""
    return ops.fulfillment_durations(StoreFeeds(spark, root).raw("order_status_log"))


def order_flow_violations(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose events break created, paid, fulfilled, delivered, returned."""
    events = _events(spark, root).select("order_id", "status", "event_ts", "ingest_seq")
    return ops.first_flow_break(events)


def daily_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Orders waiting in each open status at the end of every day, and for how long."""
    return ops.daily_backlog(StoreFeeds(spark, root).raw("order_status_log"))
