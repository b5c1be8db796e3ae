"""Pricing refunds on the line side gives the same totals as pricing each refund row.

The revenue fact, the KPIs and the customer summary join each line to a row of
its own refund count and dates and price refunds there; the refund-row table of
:func:`model.refund_eligibility` is the plain statement of the same rule.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retail_metrics.functions.money import AMOUNT6
from retail_metrics.operators import model

D = dt.date


def _frames(spark):
    orders = spark.createDataFrame(
        [(1, D(2024, 1, 1)), (2, D(2024, 1, 5)), (3, None), (4, D(2024, 2, 1))],
        "order_id long, order_date date",
    )
    lines = spark.createDataFrame(
        [
            (1, 10, 2, Decimal("5.00"), Decimal("0.10")),
            (1, 11, 1, Decimal("3.50"), Decimal("0.00")),
            (2, 10, 1, Decimal("5.00"), None),  # no discount: net amount unknown
            (2, None, 4, Decimal("1.00"), Decimal("0.00")),  # line without a product
            (3, 12, 1, Decimal("9.99"), Decimal("0.50")),  # order without a date
            (4, 13, None, Decimal("2.00"), Decimal("0.00")),  # quantity unknown
            (None, 10, 1, Decimal("1.00"), Decimal("0.00")),  # line without an order
        ],
        "order_id long, product_id long, quantity int, unit_price decimal(10,2), discount decimal(4,2)",
    )
    refunds = spark.createDataFrame(
        [
            (1, 10, D(2024, 1, 10)),  # inside the window
            (1, 10, D(2024, 3, 1)),  # same line refunded again, outside the window
            (1, 11, D(2023, 12, 30)),  # before the order date still counts
            (1, 11, None),  # no refund date: counted, never inside the window
            (2, 10, D(2024, 2, 4)),  # exactly 30 days after the order
            (2, None, D(2024, 1, 6)),  # no product: matches no line
            (3, 12, D(2024, 1, 1)),  # order has no date
            (4, 13, D(2024, 2, 2)),
            (4, 99, D(2024, 2, 2)),  # no such line
            (5, 10, D(2024, 2, 2)),  # no such order
        ],
        "order_id long, product_id long, refund_date date",
    )
    return orders, lines, refunds


def test_line_side_pricing_matches_refund_rows(spark):
    orders, lines, refunds = _frames(spark)
    rows = model.refund_eligibility(refunds, lines, orders)
    want = {
        r.order_id: (r.total, r.eligible)
        for r in rows.groupBy("order_id")
        .agg(F.sum("net_line_amount").alias("total"), F.sum("refund_price").alias("eligible"))
        .collect()
    }
    per_line = lines.join(orders, "order_id", "left").join(
        model.refunds_by_line(refunds), ["order_id", "product_id"], "left"
    )
    got = {
        r.order_id: (r.total, r.eligible)
        for r in per_line.groupBy("order_id")
        .agg(
            F.sum(model.refunded_amount()).cast(AMOUNT6).alias("total"),
            F.sum(model.eligible_refund_amount()).cast(AMOUNT6).alias("eligible"),
        )
        .collect()
    }
    for order_id, (total, eligible) in want.items():
        line_total, line_eligible = got.get(order_id, (None, None))
        assert (line_total or 0) == (total or 0), order_id
        assert (line_eligible or 0) == (eligible or 0), order_id
    # Order 1: line 10 nets 9.00 and is refunded twice (once in the window);
    # line 11 nets 3.50 and is refunded twice (once in the window, once undated).
    assert got[1] == (Decimal("25.000000"), Decimal("12.500000"))
    assert got[2][1] in (None, Decimal("0E-6"))


def test_refund_rows_hold_one_row_per_refunded_line(spark):
    _, _, refunds = _frames(spark)
    got = {(r.order_id, r.product_id): r for r in model.refunds_by_line(refunds).collect()}
    assert sorted(got) == [(1, 10), (1, 11), (2, 10), (3, 12), (4, 13), (4, 99), (5, 10)]
    assert got[(1, 10)].refunds == 2 and sorted(got[(1, 10)].refund_dates) == [D(2024, 1, 10), D(2024, 3, 1)]
    assert got[(1, 11)].refunds == 2 and got[(1, 11)].refund_dates == [D(2023, 12, 30)]
