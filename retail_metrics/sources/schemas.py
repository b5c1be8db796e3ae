"""Declared schemas of the store feeds and of the written fact tables.

Feeds are always read with these schemas, never inferred, so that a file with
a missing or extra column fails loudly instead of shifting types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
FRACTION = T.DecimalType(5, 4)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


_LINEAGE = (
    ("ingested_at", T.TimestampNTZType()),
    ("source_file", T.StringType()),
    ("ingest_seq", T.LongType()),
)

CUSTOMER_FEED = _fields(
    ("customer_id", T.LongType()),
    ("signup_date", T.StringType()),
    ("country", T.StringType()),
    ("region", T.StringType()),
    ("age", T.DoubleType()),
    ("gender", T.StringType()),
    *_LINEAGE,
)

ORDER_FEED = _fields(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date", T.DateType()),
    ("order_status", T.StringType()),
    ("channel", T.StringType()),
    ("currency", T.StringType()),
    ("coupon_code", T.StringType()),
    *_LINEAGE,
)

ORDER_ITEM_FEED = _fields(
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("discount", FRACTION),
    *_LINEAGE,
)

PRODUCT_FEED = _fields(
    ("product_id", T.LongType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("brand", T.StringType()),
    ("price", MONEY),
    ("cost", MONEY),
    *_LINEAGE,
)

STOCK_FEED = _fields(
    ("product_id", T.LongType()),
    ("received_date", T.DateType()),
    ("on_hand", T.IntegerType()),
    ("reorder_point", T.IntegerType()),
    ("allocated", T.IntegerType()),
    *_LINEAGE,
)

REFUND_FEED = _fields(
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("refund_date", T.DateType()),
    ("reason", T.StringType()),
    *_LINEAGE,
)

ORDER_STATUS_LOG = _fields(
    ("order_id", T.LongType()),
    ("status", T.StringType()),
    ("event_ts", T.TimestampNTZType()),
    ("ingested_at", T.TimestampNTZType()),
    ("ingest_seq", T.LongType()),
)

FEEDS: dict[str, T.StructType] = {
    "customer_feed": CUSTOMER_FEED,
    "order_feed": ORDER_FEED,
    "order_item_feed": ORDER_ITEM_FEED,
    "product_feed": PRODUCT_FEED,
    "stock_feed": STOCK_FEED,
    "refund_feed": REFUND_FEED,
    "order_status_log": ORDER_STATUS_LOG,
}

# Business key of each feed: the latest delivery of a key is the truth.
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "customer_feed": ("customer_id",),
    "order_feed": ("order_id",),
    "order_item_feed": ("order_id", "product_id"),
    "product_feed": ("product_id",),
    "stock_feed": ("product_id", "received_date"),
    "refund_feed": ("order_id", "product_id", "refund_date"),
}

# Delivery order: a later (ingested_at, ingest_seq) replaces an earlier one.
DELIVERY_ORDER: tuple[str, ...] = ("ingested_at", "ingest_seq")

# Written fact tables lie in one folder per month of this date; rows without one have their own.
MONTH = "month"
FACT_DATES: dict[str, str] = {
    "fct_orders": "order_date",
    "fct_returns": "refund_date",
    "fct_inventory_daily": "date",
    "fct_revenue_daily": "date",
}

# Declared schemas of the written warehouse tables, used by contract checks.
FACT_SCHEMAS: dict[str, T.StructType] = {
    "fct_orders": _fields(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_date", T.DateType()),
        ("order_status", T.StringType()),
        ("coupon_code", T.StringType()),
        ("date_id", T.StringType()),
    ),
    "fct_order_items": _fields(
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("discount", FRACTION),
        ("gross_amount", T.DecimalType(38, 2)),
        ("net_amount", T.DecimalType(38, 6)),
    ),
    "fct_returns": _fields(
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("refund_date", T.DateType()),
        ("reason", T.StringType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("discount", FRACTION),
        ("refund_amount", T.DecimalType(38, 6)),
    ),
    "fct_inventory_daily": _fields(
        ("product_id", T.LongType()),
        ("on_hand", T.IntegerType()),
        ("reorder_point", T.IntegerType()),
        ("date", T.DateType()),
    ),
}
