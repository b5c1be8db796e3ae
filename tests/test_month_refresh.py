"""Monthly refresh: late, moved and replayed deliveries, and a batch that fails its checks. All deliveries are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from retail_metrics.plans import month_refresh, warehouse
from retail_metrics.sources.schemas import FEED_KEYS, FEEDS

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))
load = lambda day: dt.datetime(2024, 1, 1) + dt.timedelta(day)
order = lambda key, date, day, seq: (key, 1, date, "paid", None, None, None, load(day), "o.csv", seq)
line = lambda key, product, price, day, seq: (key, product, 1, Decimal(price), Decimal(0), load(day), "l.csv", seq)
refund = lambda key, product, date, day, seq: (key, product, date, "late", load(day), "r.csv", seq)
count = lambda product, date, day, seq: (product, date, 5, 1, 0, load(day), "s.csv", seq)

FIRST = {
    "order_feed": [order(1, dt.date(2024, 1, 5), 6, 1), order(2, dt.date(2024, 2, 5), 6, 2), order(3, None, 6, 3), order(4, dt.date(2024, 3, 9), 6, 4)],
    "order_item_feed": [line(1, 1, 10, 6, 5), line(2, 1, 20, 6, 6), line(4, 1, 40, 6, 7)],
    "refund_feed": [refund(1, 1, dt.date(2024, 3, 2), 6, 8)],
    "stock_feed": [count(1, dt.date(2024, 1, 1), 6, 9), count(1, dt.date(2024, 2, 1), 6, 10)],
}
SECOND = {
    "order_feed": [order(2, dt.date(2024, 3, 1), 20, 11)],  # moves from February to March
    "order_item_feed": [line(1, 1, 11, 20, 12)],  # another price, so also another refund in March
    "stock_feed": [count(1, dt.date(2024, 2, 1), 20, 13)],  # a recount with the same result
}


@pytest.fixture()
def root(spark, scratch_dir):
    for feed in FEED_KEYS:
        rows = FIRST.get(feed, []) + SECOND.get(feed, [])
        spark.createDataFrame(rows, FEEDS[feed]).write.parquet(f"{scratch_dir}/{feed}.parquet")
    return scratch_dir


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_only_months_whose_rows_change_are_replaced(spark, root):
    facts = month_refresh.MonthlyFacts(spark, f"{root}/store")
    facts.refresh(root, load(0), load(10))
    before = {(r.table_name, r.month): r.path for r in facts.published()}
    assert {m for t, m in before if t == "fct_orders"} == {JAN, FEB, MAR, None}
    changed = facts.refresh(root, load(10), load(30))
    assert set(changed) == {
        ("fct_orders", FEB), ("fct_orders", MAR),
        ("fct_returns", MAR),
        ("fct_revenue_daily", JAN), ("fct_revenue_daily", FEB), ("fct_revenue_daily", MAR),
    }
    after = {(r.table_name, r.month): r.path for r in facts.published()}
    assert ("fct_orders", FEB) not in after and all(after[k] == before[k] for k in after.keys() - set(changed))
    for name in month_refresh.KEYS:
        assert rows_of(facts.table(name)) == rows_of(getattr(warehouse, name)(spark, root)), name
    assert facts.refresh(root, load(10), load(30)) == facts.refresh(root, load(0), load(10)) == []


def test_a_batch_that_fails_its_checks_is_not_published(spark, root, monkeypatch):
    facts = month_refresh.MonthlyFacts(spark, f"{root}/store")
    facts.refresh(root, load(0), load(10))
    before = facts.published()
    returns, revenue = warehouse.fct_returns(spark, root), warehouse.fct_revenue_daily(spark, root)
    monkeypatch.setattr(month_refresh.model, "fct_returns", lambda refunds, lines: returns.union(returns))
    with pytest.raises(month_refresh.FailedCheck, match="fct_returns: order_id, product_id, refund_date repeats"):
        facts.refresh(root, load(10), load(30))
    monkeypatch.setattr(month_refresh, "revenue_daily", lambda part: revenue.selectExpr("date", "'1' AS gross_revenue"))
    with pytest.raises(month_refresh.FailedCheck, match="fct_revenue_daily: columns are"):
        facts.refresh(root, load(10), load(30))
    assert facts.published() == before
