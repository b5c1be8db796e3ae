"""Approximate and sampling jobs against exact answers computed by Spark."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from retail_metrics.plans import approx, reports, revenue
from retail_metrics.plans.feeds import StoreFeeds


def test_distinct_customers_within_error(spark, odd_root):
    got = {r["date"]: r["customers_approx"] for r in approx.approx_daily_distinct_customers(spark, odd_root).collect()}
    exact = {r["date"]: r["customers"] for r in reports.daily_report(spark, odd_root).collect()}
    assert set(got) == set(exact)
    within5 = 0
    for day, n in exact.items():
        if n == 0:
            assert got[day] == 0
            within5 += 1
            continue
        err = abs(got[day] - n) / n
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_order_value_quantiles_rank_error(spark, odd_root):
    feeds = StoreFeeds(spark, odd_root)
    from retail_metrics.operators import revenue as rev

    values = (
        rev.dated_orders(feeds.orders_latest, feeds.lines_latest)
        .where(F.col("lines") > 0)
        .select(F.trunc("order_date", "month").alias("month"), F.col("revenue").cast("double").alias("v"))
        .toPandas()
    )
    got = approx.approx_order_value_quantiles(spark, odd_root).toPandas()
    assert len(got) == values["month"].nunique()
    for row in got.itertuples():
        vs = values.loc[values["month"] == row.month, "v"].sort_values().to_numpy()
        assert row.orders == len(vs)
        for target, q in ((0.5, row.p50), (0.9, row.p90)):
            frac = (vs <= q).mean()
            assert abs(frac - target) <= 0.01 + 1.0 / len(vs)
            assert vs.min() <= q <= vs.max()


def test_top_products_bounds(spark, odd_root):
    lines = StoreFeeds(spark, odd_root).lines_latest
    exact = lines.groupBy("product_id").count().toPandas().sort_values(["count", "product_id"], ascending=[False, True])
    total = exact["count"].sum()
    got = approx.approx_top_products(spark, odd_root).toPandas()
    assert len(got) == min(20, len(exact))
    true = dict(zip(exact["product_id"], exact["count"]))
    twentieth = exact["count"].iloc[min(19, len(exact) - 1)]
    for row in got.itertuples():
        assert abs(row.lines_approx - true[row.product_id]) <= 0.01 * total
        assert true[row.product_id] >= twentieth - 0.02 * total
    listed = set(got["product_id"])
    for pid, n in true.items():
        if n > twentieth + 0.02 * total:
            assert pid in listed
    assert got["product_id"].iloc[0] == exact["product_id"].iloc[0]


def test_sample_is_reproducible_and_stratified(spark, odd_root):
    a = approx.stratified_order_sample(spark, odd_root, seed=7)
    b = approx.stratified_order_sample(spark, odd_root, seed=7)
    ids_a = sorted(r["order_id"] for r in a.select("order_id").collect())
    ids_b = sorted(r["order_id"] for r in b.repartition(5).select("order_id").collect())
    assert ids_a == ids_b
    assert len(ids_a) == len(set(ids_a))
    months = (
        StoreFeeds(spark, odd_root)
        .fct_orders.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .count()
        .toPandas()
    )
    sampled = a.groupBy("month").count().toPandas().set_index("month")["count"].to_dict()
    for row in months.itertuples():
        expected = 0.01 * row.count
        k = sampled.get(row.month, 0)
        assert expected - 3 * math.sqrt(expected) - 1 <= k <= expected + 3 * math.sqrt(expected) + 1


def test_monthly_revenue_sums_to_daily_report(spark, small_root):
    monthly = revenue.monthly_revenue(spark, small_root).agg(F.sum("revenue")).first()[0]
    daily = reports.daily_report(spark, small_root).agg(F.sum("revenue")).first()[0]
    assert monthly == daily
