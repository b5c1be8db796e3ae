"""Data quality and lineage jobs over the raw feeds and current tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.functions import capitalize_strip, month_of, upper_strip
from retail_metrics.operators import history, model, quality
from retail_metrics.operators.dedup import latest_per_key
from retail_metrics.plans.feeds import StoreFeeds
from retail_metrics.plans.sqlparts import clean_sql, latest_sql, upper_strip_sql
from retail_metrics.plans.warehouse import write_warehouse_table
from retail_metrics.session import run_folder
from retail_metrics.sources.schemas import FACT_SCHEMAS, FEED_KEYS, FEEDS, MONTH

FACT_STATUSES = ("Created", "Paid", "Fulfilled", "Shipped", "Delivered", "Returned", "Cancelled")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _null_profile_sql() -> str:
    parts = []
    for feed, schema in FEEDS.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{feed}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
                f"100.0 * count(*) FILTER (WHERE {f.name} IS NULL) / count(*) AS null_pct FROM {feed}"
            )
    return "\nUNION ALL\n".join(parts)


def _duplicate_sql() -> str:
    parts = []
    for feed, keys in FEED_KEYS.items():
        k = ", ".join(keys)
        parts.append(
            f"SELECT '{feed}' AS table_name, count(*) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {k} FROM {feed})) AS distinct_keys, "
            f"(SELECT count(*) FROM (SELECT {k} FROM {feed} GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {feed})) AS extra_rows, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS identical_repeats "
            f"FROM {feed}"
        )
    return "\nUNION ALL\n".join(parts)


FEED_NULL_PROFILE_SQL = _null_profile_sql()
DUPLICATE_KEY_SUMMARY_SQL = _duplicate_sql()

DUPLICATE_ORDER_KEYS_SQL = """
SELECT order_id, count(*) AS deliveries, count(DISTINCT order_status) AS distinct_statuses,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM order_feed GROUP BY order_id HAVING count(*) > 1"""


def feed_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and null percentage per column of every raw feed."""
    feeds = StoreFeeds(spark, root)
    return _union([quality.null_profile(feeds.raw(name), name) for name in FEEDS])


def duplicate_key_summary(spark: SparkSession, root: str) -> DataFrame:
    """How much each feed repeats its business key and whole rows."""
    feeds = StoreFeeds(spark, root)
    return _union([quality.duplicate_summary(feeds.raw(n), n, keys) for n, keys in FEED_KEYS.items()])


def duplicate_order_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order ids delivered more than once, with deliveries and distinct raw statuses."""
    orders = StoreFeeds(spark, root).raw("order_feed")
    per_key = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("order_status").alias("distinct_statuses"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_key.where(F.col("deliveries") > 1)


ORPHAN_REFERENCES_SQL = """
WITH o AS (SELECT * FROM order_feed QUALIFY row_number() OVER
             (PARTITION BY order_id ORDER BY ingested_at DESC, ingest_seq DESC) = 1),
l AS (SELECT * FROM order_item_feed QUALIFY row_number() OVER
             (PARTITION BY order_id, product_id ORDER BY ingested_at DESC, ingest_seq DESC) = 1),
r AS (SELECT * FROM refund_feed QUALIFY row_number() OVER
             (PARTITION BY order_id, product_id, refund_date ORDER BY ingested_at DESC, ingest_seq DESC) = 1),
c AS (SELECT DISTINCT customer_id FROM customer_feed),
p AS (SELECT DISTINCT product_id FROM product_feed)
SELECT 'lines_without_order' AS check_name, count(*) AS rows,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM o)) AS orphans FROM l
UNION ALL
SELECT 'refunds_without_order', count(*),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM o)) FROM r
UNION ALL
SELECT 'refunds_without_line', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.order_id = r.order_id
                                          AND l.product_id = r.product_id)) FROM r
UNION ALL
SELECT 'orders_without_customer', count(*),
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c)) FROM o
UNION ALL
SELECT 'orders_without_lines', count(*),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM l)) FROM o
UNION ALL
SELECT 'lines_without_product', count(*),
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM p)) FROM l"""


def _orphan_check(name: str, rows: DataFrame, keys: list[str], ref: DataFrame, only: F.Column | None = None) -> DataFrame:
    """Rows of ``rows`` whose ``keys`` have no match in ``ref`` (one pass, left join)."""
    present = ref.select(*keys).distinct().withColumn("_present", F.lit(True))
    flagged = rows.select(*keys).join(present, keys, "left")
    failing = F.col("_present").isNull()
    if only is not None:
        failing = failing & only
    return flagged.agg(F.count(F.lit(1)).alias("rows"), F.count_if(failing).alias("orphans")).select(
        F.lit(name).alias("check_name"), "rows", "orphans"
    )


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Counts of rows pointing at missing orders, lines, customers or products."""
    f = StoreFeeds(spark, root)
    orders, lines, refunds = f.orders_latest, f.lines_latest, f.refunds_latest
    return _union(
        [
            _orphan_check("lines_without_order", lines, ["order_id"], orders),
            _orphan_check("refunds_without_order", refunds, ["order_id"], orders),
            _orphan_check("refunds_without_line", refunds, ["order_id", "product_id"], lines),
            _orphan_check(
                "orders_without_customer",
                orders,
                ["customer_id"],
                f.raw("customer_feed"),
                only=F.col("customer_id").isNotNull(),
            ),
            _orphan_check("orders_without_lines", orders, ["order_id"], lines),
            _orphan_check("lines_without_product", lines, ["product_id"], f.raw("product_feed")),
        ]
    )


LATE_ARRIVALS_SQL = """
WITH o AS (SELECT * FROM order_feed QUALIFY row_number() OVER
             (PARTITION BY order_id ORDER BY ingested_at DESC, ingest_seq DESC) = 1),
x AS (
  SELECT 'order_feed' AS table_name, order_date AS d, ingested_at FROM order_feed
  UNION ALL
  SELECT 'order_item_feed', o.order_date, i.ingested_at FROM order_item_feed i JOIN o ON o.order_id = i.order_id
  UNION ALL
  SELECT 'refund_feed', refund_date, ingested_at FROM refund_feed
  UNION ALL
  SELECT 'stock_feed', received_date, ingested_at FROM stock_feed
),
y AS (SELECT table_name, d, CAST(CAST(ingested_at AS DATE) - d AS INTEGER) AS lag FROM x WHERE d IS NOT NULL)
SELECT table_name, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE lag > 1) AS late_1d, count(*) FILTER (WHERE lag > 7) AS late_7d,
       count(*) FILTER (WHERE lag > 30) AS late_30d, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM y GROUP BY 1, 2"""


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and business month, rows arriving over a day, a week and a month late."""
    f = StoreFeeds(spark, root)
    order_dates = f.orders_latest.select("order_id", F.col("order_date").alias("business_date"))
    sources = [
        f.raw("order_feed").select(F.lit("order_feed").alias("table_name"), F.col("order_date").alias("business_date"), "ingested_at"),
        f.raw("order_item_feed").select("order_id", "ingested_at").join(order_dates, "order_id", "inner")
        .select(F.lit("order_item_feed").alias("table_name"), "business_date", "ingested_at"),
        f.raw("refund_feed").select(F.lit("refund_feed").alias("table_name"), F.col("refund_date").alias("business_date"), "ingested_at"),
        f.raw("stock_feed").select(F.lit("stock_feed").alias("table_name"), F.col("received_date").alias("business_date"), "ingested_at"),
    ]
    rows = _union(sources).where(F.col("business_date").isNotNull()).withColumn(
        "lag", F.datediff(F.to_date("ingested_at"), F.col("business_date"))
    )
    return rows.groupBy("table_name", month_of("business_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > 1).alias("late_1d"),
        F.count_if(F.col("lag") > 7).alias("late_7d"),
        F.count_if(F.col("lag") > 30).alias("late_30d"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


# (feed, column, cleaning) of the audited categorical columns.
AUDITED_TEXT = (
    ("customer_feed", "country", "capitalize"),
    ("customer_feed", "region", "capitalize"),
    ("customer_feed", "gender", "capitalize"),
    ("order_feed", "order_status", "capitalize"),
    ("order_feed", "channel", "capitalize"),
    ("order_feed", "coupon_code", "capitalize"),
    ("order_feed", "currency", "upper"),
    ("refund_feed", "reason", "capitalize"),
    ("product_feed", "category", "capitalize"),
)


def _text_audit_sql() -> str:
    parts = []
    for feed, col, how in AUDITED_TEXT:
        cleaned = clean_sql(col) if how == "capitalize" else upper_strip_sql(col)
        latest = latest_sql(feed, ", ".join(FEED_KEYS[feed]))
        parts.append(
            f"SELECT '{feed}' AS table_name, '{col}' AS column_name, {col} AS raw_value, "
            f"{cleaned} AS cleaned_value, count(*) AS rows FROM ({latest}) GROUP BY {col}"
        )
    return "\nUNION ALL\n".join(parts)


TEXT_VALUE_AUDIT_SQL = _text_audit_sql()


def text_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each raw spelling of the categorical text columns with its cleaned value and count."""
    f = StoreFeeds(spark, root)
    frames = []
    for feed in dict.fromkeys(t for t, _, _ in AUDITED_TEXT):
        cols = [(c, how) for t, c, how in AUDITED_TEXT if t == feed]
        current = f.latest(feed)
        pairs = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c, _ in cols])
        )
        counted = current.select(pairs.alias("p")).groupBy(
            F.col("p.column_name").alias("column_name"), F.col("p.raw_value").alias("raw_value")
        ).agg(F.count(F.lit(1)).alias("rows"))
        cleaned = F.lit(None).cast("string")
        for c, how in cols:
            rule = capitalize_strip("raw_value") if how == "capitalize" else upper_strip("raw_value")
            cleaned = F.when(F.col("column_name") == c, rule).otherwise(cleaned)
        frames.append(
            counted.select(F.lit(feed).alias("table_name"), "column_name", "raw_value", cleaned.alias("cleaned_value"), "rows")
        )
    return _union(frames)


def _load_audit_sql() -> str:
    parts = []
    for feed, keys in FEED_KEYS.items():
        latest = latest_sql(feed, ", ".join(keys))
        parts.append(
            f"SELECT '{feed}' AS table_name, source_file, ingested_at, count(*) AS rows, "
            f"count(*) - count(DISTINCT ingest_seq) AS repeated_rows, "
            f"count(DISTINCT ingest_seq) FILTER (WHERE ingest_seq IN (SELECT ingest_seq FROM ({latest}))) "
            f"AS surviving_rows FROM {feed} GROUP BY source_file, ingested_at"
        )
    return "\nUNION ALL\n".join(parts)


LOAD_AUDIT_SQL = _load_audit_sql()


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per delivered file and load time, with repeats and surviving rows.

    Surviving deliveries are flagged by joining on ``ingest_seq`` (spread
    evenly) rather than windowing raw rows per key. Rows are first reduced to
    one per (file, load time, ingest_seq), so the final counts need no
    distinct aggregation.
    """
    f = StoreFeeds(spark, root)
    frames = []
    for feed, keys in FEED_KEYS.items():
        raw = f.raw(feed)
        survivors = latest_per_key(raw, keys).select("ingest_seq").distinct().withColumn("_survives", F.lit(True))
        per_seq = (
            raw.groupBy("source_file", "ingested_at", "ingest_seq")
            .agg(F.count(F.lit(1)).alias("copies"))
            .join(survivors, "ingest_seq", "left")
        )
        frames.append(
            per_seq.groupBy("source_file", "ingested_at").agg(
                F.sum("copies").alias("rows"),
                (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
                F.count_if(F.col("_survives").isNotNull()).alias("surviving_rows"),
            ).select(
                F.lit(feed).alias("table_name"),
                "source_file",
                "ingested_at",
                F.col("rows").cast("bigint").alias("rows"),
                F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
                "surviving_rows",
            )
        )
    return _union(frames)


PRICE_CHANGE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT product_id, price, ingested_at, ingest_seq FROM product_feed),
w AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY ingested_at, ingest_seq) AS prev,
         row_number() OVER (PARTITION BY product_id ORDER BY ingested_at, ingest_seq) AS n
  FROM d
),
v AS (SELECT * FROM w WHERE n = 1 OR prev IS DISTINCT FROM price),
h AS (
  SELECT product_id, price, ingested_at AS start_date,
         lag(price) OVER (PARTITION BY product_id ORDER BY ingested_at, ingest_seq) AS previous_price,
         row_number() OVER (PARTITION BY product_id ORDER BY ingested_at, ingest_seq) AS k
  FROM v
),
p AS (SELECT * FROM product_feed QUALIFY row_number() OVER
        (PARTITION BY product_id ORDER BY ingested_at DESC, ingest_seq DESC) = 1),
dp AS (SELECT product_id, trim(upper(substr(category, 1, 1)) || lower(substr(category, 2))) AS category FROM p)
SELECT CAST(date_trunc('month', h.start_date) AS DATE) AS month, dp.category, count(*) AS changes,
       count(*) FILTER (WHERE h.price > h.previous_price) AS increases,
       count(*) FILTER (WHERE h.price < h.previous_price) AS decreases,
       avg(100.0 * (h.price - h.previous_price) / h.previous_price)
         FILTER (WHERE h.price IS NOT NULL AND h.previous_price IS NOT NULL AND h.previous_price <> 0)
         AS mean_change_pct
FROM h LEFT JOIN dp ON dp.product_id = h.product_id
WHERE h.k > 1 GROUP BY 1, 2"""


def price_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Catalog price changes per month and category: count, ups, downs, mean change."""
    f = StoreFeeds(spark, root)
    versions = history.price_versions(f.raw("product_feed"))
    changes = versions.where(~F.col("is_first")).join(
        f.dim_product.select("product_id", "category"), "product_id", "left"
    )
    both = F.col("price").isNotNull() & F.col("previous_price").isNotNull()
    pct = F.when(both & (F.col("previous_price") != 0),
                 F.lit(100.0) * (F.col("price") - F.col("previous_price")).cast("double") / F.col("previous_price").cast("double"))
    return changes.groupBy(month_of("start_date").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(both & (F.col("price") > F.col("previous_price"))).alias("increases"),
        F.count_if(both & (F.col("price") < F.col("previous_price"))).alias("decreases"),
        F.avg(pct).alias("mean_change_pct"),
    )


TABLE_RULE_CHECK_SQL = """
WITH o AS (SELECT * FROM order_feed QUALIFY row_number() OVER
             (PARTITION BY order_id ORDER BY ingested_at DESC, ingest_seq DESC) = 1),
l AS (SELECT * FROM order_item_feed QUALIFY row_number() OVER
             (PARTITION BY order_id, product_id ORDER BY ingested_at DESC, ingest_seq DESC) = 1),
r AS (SELECT * FROM refund_feed QUALIFY row_number() OVER
             (PARTITION BY order_id, product_id, refund_date ORDER BY ingested_at DESC, ingest_seq DESC) = 1),
s AS (SELECT * FROM stock_feed QUALIFY row_number() OVER
             (PARTITION BY product_id, received_date ORDER BY ingested_at DESC, ingest_seq DESC) = 1),
fo AS (SELECT customer_id, order_date,
              trim(upper(substr(order_status, 1, 1)) || lower(substr(order_status, 2))) AS order_status FROM o),
fr AS (SELECT l.quantity * l.unit_price * (1 - l.discount) AS refund_amount
       FROM r LEFT JOIN l ON l.order_id = r.order_id AND l.product_id = r.product_id)
SELECT 'fct_orders' AS table_name, 'order_date_not_null' AS rule, count(*) AS rows,
       count(*) FILTER (WHERE order_date IS NULL) AS violations, true AS schema_ok FROM fo
UNION ALL SELECT 'fct_orders', 'customer_id_not_null', count(*), count(*) FILTER (WHERE customer_id IS NULL), true FROM fo
UNION ALL SELECT 'fct_orders', 'status_known', count(*),
       count(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN
         ('Created', 'Paid', 'Fulfilled', 'Shipped', 'Delivered', 'Returned', 'Cancelled')), true FROM fo
UNION ALL SELECT 'fct_order_items', 'quantity_positive', count(*),
       count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0), true FROM l
UNION ALL SELECT 'fct_order_items', 'price_not_null', count(*), count(*) FILTER (WHERE unit_price IS NULL), true FROM l
UNION ALL SELECT 'fct_order_items', 'discount_in_range', count(*),
       count(*) FILTER (WHERE discount IS NULL OR discount < 0 OR discount > 1), true FROM l
UNION ALL SELECT 'fct_order_items', 'order_known', count(*),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM o)), true FROM l
UNION ALL SELECT 'fct_returns', 'line_found', count(*), count(*) FILTER (WHERE refund_amount IS NULL), true FROM fr
UNION ALL SELECT 'fct_inventory_daily', 'on_hand_not_null', count(*), count(*) FILTER (WHERE on_hand IS NULL), true FROM s"""


def table_rule_check(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Check written fact tables against their declared types and value rules.

    The tables are read from ``warehouse``, a folder written by the warehouse
    build. Without one they are first written to a folder of this run.
    """
    f = StoreFeeds(spark, root)
    if not warehouse:
        warehouse = run_folder(spark, "table_rule_check")
        built = {
            "fct_orders": f.fct_orders,
            "fct_order_items": model.fct_order_items(f.lines_latest),
            "fct_returns": model.fct_returns(f.refunds_latest, f.lines_latest),
            "fct_inventory_daily": model.fct_inventory_daily(f.stock_latest),
        }
        for name, table in built.items():
            write_warehouse_table(table, warehouse, name)
    tables = {name: spark.read.parquet(f"{warehouse.rstrip('/')}/{name}").drop(MONTH) for name in FACT_SCHEMAS}
    known_orders = f.orders_latest.select("order_id").distinct().withColumn("_known", F.lit(True))
    items = tables["fct_order_items"].join(known_orders, "order_id", "left")
    rules = {
        "fct_orders": {
            "order_date_not_null": F.col("order_date").isNotNull(),
            "customer_id_not_null": F.col("customer_id").isNotNull(),
            "status_known": F.col("order_status").isin(list(FACT_STATUSES)),
        },
        "fct_order_items": {
            "quantity_positive": F.col("quantity") > 0,
            "price_not_null": F.col("unit_price").isNotNull(),
            "discount_in_range": F.col("discount").isNotNull() & F.col("discount").between(0, 1),
            "order_known": F.col("_known").isNotNull(),
        },
        "fct_returns": {"line_found": F.col("refund_amount").isNotNull()},
        "fct_inventory_daily": {"on_hand_not_null": F.col("on_hand").isNotNull()},
    }
    frames = []
    for name, table_rules in rules.items():
        checked = items if name == "fct_order_items" else tables[name]
        ok = quality.schema_matches(tables[name], FACT_SCHEMAS[name])
        frames.append(quality.rule_counts(checked, name, table_rules, ok))
    return _union(frames)

