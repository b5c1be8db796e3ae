"""Report figures of a store small enough to work out by hand.

The other report tests compare each job with SQL, and a rule misread once would
be misread in both. The rows here are made up, and the expected figures come from
applying the business rules on paper.
"""

import datetime as dt
from decimal import Decimal

import pytest

from retail_metrics.plans import customers, inventory, reports, revenue, warehouse
from retail_metrics.sources.schemas import FEEDS


def day(text):
    return dt.date.fromisoformat(text)


def money(text):
    return Decimal(text)


COLUMNS = {
    "order_feed": "order_id customer_id order_date order_status coupon_code",
    "order_item_feed": "order_id product_id quantity unit_price discount",
    "refund_feed": "order_id product_id refund_date reason",
    "customer_feed": "customer_id age gender",
    "product_feed": "product_id price ingested_at",
    "stock_feed": "product_id received_date on_hand reorder_point allocated",
    "order_status_log": "order_id status",
}
ROWS = {
    "order_feed": [
        (1, 1, day("2024-01-05"), "shipped", None),
        (2, 1, day("2024-01-12"), "SHIPPED", "save10"),
        (3, 2, day("2024-01-05"), "cancelled", "DISCOUNT20"),
        (4, 2, day("2024-02-04"), "shipped", "Summer"),
        (5, 1, day("2024-02-05"), "shipped", "WELCOME"),
        (6, 3, day("2024-04-10"), "shipped", "FLASH5"),
        (7, 2, day("2024-04-04"), "shipped", None),
        (8, 1, day("2024-05-01"), "shipped", None),
    ],
    "order_item_feed": [
        (1, 10, 2, money("10.00"), money("0")),
        (1, 11, 1, money("30.00"), money("0.10")),
        (2, 10, 4, money("10.00"), money("0")),
        (3, 11, 2, money("30.00"), money("0.50")),
        (4, 12, 1, money("100.00"), money("0.20")),
        (5, 10, 1, money("10.00"), money("0")),
        (6, 12, 2, money("100.00"), money("0")),
        (7, 11, 1, money("30.00"), money("0")),
    ],
    "refund_feed": [(1, 10, day("2024-02-04"), "damaged"), (4, 12, day("2024-03-06"), "WRONG SIZE")],
    "customer_feed": [(1, 18.0, "Male"), (2, 100.0, "male"), (3, None, "Other"), (4, 17.0, None), (5, 101.0, "Female"), (6, 30.0, "Female")],
    "product_feed": [
        (10, money("10.00"), dt.datetime(2024, 1, 1)),
        (10, money("10.00"), dt.datetime(2024, 1, 2)),
        (10, money("12.00"), dt.datetime(2024, 1, 3)),
        (10, money("10.00"), dt.datetime(2024, 1, 4)),
        (11, money("33.00"), dt.datetime(2024, 1, 1)),
        (11, money("30.00"), dt.datetime(2024, 1, 1)),
        (12, money("100.00"), dt.datetime(2024, 1, 1)),
    ],
    "stock_feed": [
        (10, day("2024-01-01"), 5, 10, 0),
        (11, day("2024-01-01"), 10, 10, 0),
        (12, day("2024-01-01"), 11, 10, 5),
        (13, day("2024-01-01"), 50, 10, 0),
        (13, day("2024-01-02"), 2, 10, 0),
        (14, day("2024-01-01"), None, 10, 0),
    ],
    "order_status_log": [],
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """The rows above as feeds, each delivered in the order written."""
    root = str(tmp_path_factory.mktemp("store"))
    for name, schema in FEEDS.items():
        columns = COLUMNS[name].split()
        delivered = {"ingested_at": dt.datetime(2024, 6, 1)}
        rows = [delivered | dict(zip(columns, row, strict=True)) | {"ingest_seq": i} for i, row in enumerate(ROWS[name])]
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_headline_figures(spark, store):
    line, order = (job(spark, store).first() for job in (reports.kpi_summary, reports.kpi_summary_order_grain))
    for name, by_line, by_order in [
        ("gross_revenue", 490, 470),
        ("total_orders", 7, 7),
        ("average_order_value", 70, 67.142857),
        ("total_discount", 53, 53),
        ("total_refunds", 100, 107),
        ("net_revenue", 337, 310),
        ("net_revenue_30day", 417, 390),
        ("purchase_frequency", 7 / 3, 7 / 3),
        ("avg_months_active", 2.3, 2.3),
        ("lifetime_value", 375.666667, 360.333333),
        ("return_rate", 2 / 7, 2 / 7),
    ]:
        assert (float(line[name]), float(order[name])) == pytest.approx((by_line, by_order)), name


def test_coupons(spark, store):
    found = {r.coupon_code: r.revenue for r in revenue.coupon_revenue(spark, store).collect()}
    listed = ("No discount", "Discount20", "Save10", "Welcome", "Summer")
    assert [found[code] for code in listed] == [80, 48, 36, 10, 70]


def test_cohorts(spark, store):
    value = {r[0]: tuple(r)[1:] for r in customers.fct_cohort_ltv(spark, store).collect()}
    assert value == {day("2024-01-05"): (75, 125, 145), day("2024-04-10"): (200, 200, 200)}
    back = {r[0]: tuple(r)[2:] for r in customers.cohort_retention(spark, store).collect()}
    assert back == {day("2024-01-05"): (0.5, 1, 1), day("2024-04-10"): (0, 0, 0)}


def test_new_and_returning_customers(spark, store):
    types = {r.order_id: r.customer_type for r in customers.order_customer_type(spark, store).collect()}
    assert [types[i] for i in range(1, 9)] == ["New", "Repeat", "Unclassified", "New", "Repeat", "New", "Repeat", "Repeat"]
    rates = {r.month.month: r.retention_rate for r in customers.retention_rate(spark, store).collect()}
    assert rates == {1: None, 2: 50, 4: 50, 5: None}


def test_customers_out_of_range(spark, store):
    found = [(r.error_type, r.customer_id) for r in warehouse.customer_quarantine(spark, store).collect()]
    assert sorted(found) == [("Invalid Age", 3), ("Invalid Age", 4), ("Invalid Age", 5), ("Invalid Gender", 2), ("Invalid Gender", 4)]
    ages = {r.customer_id: r.age for r in warehouse.dim_customer(spark, store).collect()}
    assert ages[3] == pytest.approx(53.2)


def test_price_history(spark, store):
    rows = warehouse.product_price_history(spark, store).where("product_id = 10").orderBy("start_date").collect()
    at = lambda d: dt.datetime(2024, 1, d)
    assert [tuple(r)[1:] for r in rows] == [(10, at(1), at(3)), (12, at(3), at(4)), (10, at(4), None)]


def test_list_price_is_the_last_of_a_load(spark, store):
    found = {(r.order_id, r.product_id): r.list_price for r in revenue.line_price_at_order_date(spark, store).collect()}
    assert [found[line] for line in [(1, 10), (1, 11), (7, 11), (6, 12)]] == [10, 30, 30, 100]


def test_stock_alerts(spark, store):
    at_risk = lambda job: sorted(r.product_id for r in job(spark, store).where("alert_status = 'At_risk'").collect())
    assert at_risk(inventory.inventory_alerts_report) == [10, 11, 14]
    assert at_risk(inventory.allocated_stock_alerts) == [10, 12, 14]


def test_daily_report(spark, store):
    rows = {r.date: tuple(r)[1:] for r in reports.daily_report(spark, store).collect()}
    assert len(rows) == 7
    assert rows[day("2024-05-01")] == (0, 1, 0)
