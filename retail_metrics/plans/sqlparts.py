"""Reference SQL pieces shared by the queries' own SQL statements.

Each query module states, as a top-level constant next to its job, a SQL
statement of what the job computes over the raw feeds registered as views
under their names. Tests run those statements in an independent engine and
compare results with the Spark jobs. The pieces below are the common
sub-queries (current tables and cleaning rules) spelled out once.
"""

from __future__ import annotations

from retail_metrics.functions.text import WHITESPACE


def latest_sql(feed: str, keys: str) -> str:
    """Latest delivery per key of a feed."""
    return (
        f"SELECT * FROM {feed} QUALIFY row_number() OVER "
        f"(PARTITION BY {keys} ORDER BY ingested_at DESC, ingest_seq DESC) = 1"
    )


CUSTOMERS_LATEST_SQL = latest_sql("customer_feed", "customer_id")
ORDERS_LATEST_SQL = latest_sql("order_feed", "order_id")
ORDER_LINES_LATEST_SQL = latest_sql("order_item_feed", "order_id, product_id")
ORDER_LINES_LATEST_PER_ORDER_SQL = latest_sql("order_item_feed", "order_id")
PRODUCTS_LATEST_SQL = latest_sql("product_feed", "product_id")
STOCK_LATEST_SQL = latest_sql("stock_feed", "product_id, received_date")
REFUNDS_LATEST_SQL = latest_sql("refund_feed", "order_id, product_id, refund_date")

_WS = WHITESPACE.replace("'", "''")


def clean_sql(col: str) -> str:
    """First character upper, rest lower, then strip white space."""
    return f"trim(upper(substr({col}, 1, 1)) || lower(substr({col}, 2)), '{_WS}')"


def upper_strip_sql(col: str) -> str:
    return f"trim(upper({col}), '{_WS}')"


# Common CTEs: current tables (o, l, r) and per-order line totals (t).
CURRENT_CTES = f"""
o AS ({ORDERS_LATEST_SQL}),
l AS ({ORDER_LINES_LATEST_SQL}),
r AS ({REFUNDS_LATEST_SQL}),
t AS (
  SELECT order_id,
         coalesce(sum(quantity * unit_price), 0) AS revenue,
         coalesce(sum(quantity * unit_price * discount), 0) AS discounts,
         sum(quantity) AS units,
         count(*) AS lines
  FROM l GROUP BY order_id
)"""

FCT_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_date,
       {clean_sql('order_status')} AS order_status,
       coalesce({clean_sql('coupon_code')}, 'No discount') AS coupon_code,
       strftime(order_date, '%Y%m%d') AS date_id
FROM ({ORDERS_LATEST_SQL})"""

REFUND_ELIGIBILITY_SQL = f"""
WITH {CURRENT_CTES}
SELECT r.order_id, r.product_id, r.refund_date, o.order_date,
       l.quantity * l.unit_price AS line_amount,
       l.quantity * l.unit_price * l.discount AS line_discount,
       l.quantity * l.unit_price - l.quantity * l.unit_price * l.discount AS net_line_amount,
       CAST(r.refund_date - o.order_date AS INTEGER) AS days_diff,
       CASE WHEN r.refund_date - o.order_date <= 30
            THEN l.quantity * l.unit_price - l.quantity * l.unit_price * l.discount
            ELSE 0 END AS refund_price
FROM r
LEFT JOIN l ON l.order_id = r.order_id AND l.product_id = r.product_id
LEFT JOIN o ON o.order_id = r.order_id"""

DIM_CUSTOMER_SQL = f"""
WITH c AS ({CUSTOMERS_LATEST_SQL}), m AS (SELECT avg(age) AS mean_age FROM c)
SELECT customer_id,
       CASE WHEN length(trim(signup_date)) > 0
            THEN CAST(substr(trim(signup_date), 1, 10) AS DATE) END AS signup_date,
       {clean_sql('country')} AS country,
       {clean_sql('region')} AS region,
       coalesce(CAST(age AS DOUBLE), m.mean_age) AS age,
       {clean_sql('gender')} AS gender
FROM c, m"""

DIM_PRODUCT_SQL = f"""
SELECT product_id,
       {clean_sql('category')} AS category,
       {clean_sql('subcategory')} AS subcategory,
       {upper_strip_sql('brand')} AS brand,
       price, cost
FROM ({PRODUCTS_LATEST_SQL})"""

# Orders with a customer and a date, with their gross revenue (0 without lines),
# and each customer's first purchase date and days since it.
CUSTOMER_ORDERS_CTES = f"""
{CURRENT_CTES},
co AS (
  SELECT o.order_id, o.customer_id, o.order_date, coalesce(t.revenue, 0) AS revenue
  FROM o LEFT JOIN t ON t.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
),
f AS (SELECT customer_id, min(order_date) AS fp FROM co GROUP BY customer_id),
j AS (
  SELECT co.*, f.fp, CAST(co.order_date - f.fp AS INTEGER) AS d
  FROM co JOIN f ON f.customer_id = co.customer_id
)"""

ORDER_CUSTOMER_TYPE_SQL = f"""
WITH fo AS ({FCT_ORDERS_SQL}),
s AS (
  SELECT order_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id) AS rn
  FROM fo WHERE order_status = 'Shipped'
)
SELECT fo.order_id, fo.customer_id, fo.order_date,
       CASE WHEN s.rn = 1 THEN 'New' WHEN s.rn > 1 THEN 'Repeat' ELSE 'Unclassified' END
         AS customer_type
FROM fo LEFT JOIN s ON s.order_id = fo.order_id"""

MONTHLY_CUSTOMERS_SQL = f"""
WITH ct AS ({ORDER_CUSTOMER_TYPE_SQL})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CASE WHEN count(*) FILTER (WHERE customer_type = 'New') > 0
            THEN count(DISTINCT customer_id) FILTER (WHERE customer_type = 'New') END AS "New",
       CASE WHEN count(*) FILTER (WHERE customer_type = 'Repeat') > 0
            THEN count(DISTINCT customer_id) FILTER (WHERE customer_type = 'Repeat') END AS "Repeat",
       CASE WHEN count(*) FILTER (WHERE customer_type = 'Unclassified') > 0
            THEN count(DISTINCT customer_id) FILTER (WHERE customer_type = 'Unclassified') END
         AS "Unclassified"
FROM ct WHERE order_date IS NOT NULL
GROUP BY 1"""

FIRST_PURCHASE_SQL = f"""
WITH o AS ({ORDERS_LATEST_SQL})
SELECT customer_id, min(order_date) AS first_purchase_date
FROM o WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id"""
