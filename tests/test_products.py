"""Baskets, recommendations, running totals, price changes and segments on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from retail_metrics.operators import baskets, catalog, history, recommend, restatements, running, segments


def as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("block", [2, 128])
def test_pairs_of_large_and_small_baskets(spark, block):
    rng = random.Random(1)
    lines = [(o, rng.randrange(9)) for o in range(60) for _ in range(rng.randint(1, 3))]
    lines += [(99, p) for p in range(25)] + [(98, 1)] * 5
    held = defaultdict(set)
    for order, product in lines:
        held[order].add(product)
    singles = Counter(p for b in held.values() for p in b)
    pairs = Counter(pair for b in held.values() for pair in combinations(sorted(b), 2))
    got = baskets.bought_together(spark.createDataFrame(lines, "order_id long, product_id long"), block).collect()
    assert {(r.product_a, r.product_b): r.orders for r in got} == pairs
    for r in got:
        a, b = singles[r.product_a], singles[r.product_b]
        assert (r.orders_a, r.orders_b) == (a, b)
        assert r.confidence_a_to_b == r.orders / a and r.confidence_b_to_a == r.orders / b
        assert r.lift == pytest.approx(r.orders * len(held) / (a * b))


@pytest.mark.parametrize("head", [3, 100])
def test_recommendations_are_the_best_of_all_products(spark, head):
    """Only a few products per customer are scored, yet the list equals the one from scoring every product."""
    rng = random.Random(2)
    bought = [(c, c * 100 + i, min(int(rng.expovariate(0.15)), 39)) for c in range(40) for i in range(rng.randint(1, 12))]
    bought += [(77, 7700, p) for p in range(40)]  # has everything
    ties = {(a, b): rng.uniform(1, 40) for a in range(40) for b in rng.sample(range(40), 3) if a != b}
    offered = [p for p in range(45) if p % 7]
    purchases = spark.createDataFrame(bought, "customer_id long, order_id long, product_id long")
    tied = spark.createDataFrame([(*k, v) for k, v in ties.items()], "product_id long, other_id long, tie double")
    got = recommend.recommendations(purchases, tied, spark.createDataFrame([(p,) for p in offered * 2], "product_id long"), k=5, head=head)
    sold, has = Counter(p for _, _, p in bought), defaultdict(set)
    for c, _, p in bought:
        has[c].add(p)
    want = {}
    for c, own in has.items():
        score = {p: sold[p] / len(bought) * max([1.0, *(ties.get((o, p), 1.0) for o in own)]) for p in offered if sold[p] and p not in own}
        for rank, p in enumerate(sorted(score, key=lambda p: (-score[p], p))[:5]):
            want[c, rank + 1] = (p, pytest.approx(score[p]))
    assert {(r.customer_id, r["rank"]): (r.product_id, r.score) for r in got.collect()} == want


def test_large_customers_stay_small_rows(spark):
    """Which best sellers a customer has fits in two numbers, and lists stay right for those who have nearly all of them."""
    rng = random.Random(5)
    has = {c: set(rng.sample(range(150), (1, 20, 97, 145)[c % 4])) for c in range(24)}
    purchases = spark.createDataFrame([(c, c * 10 + o, p) for c, own in has.items() for o in range(2) for p in own], "customer_id long, order_id long, product_id long")
    places = spark.createDataFrame([(p, p // recommend.WORD, p % recommend.WORD) for p in range(100)], "product_id long, word int, bit int")
    held = {r.customer_id: r.held for r in recommend.held_of_first(purchases, places, 100).collect()}
    assert held == {c: [sum(1 << p % recommend.WORD for p in own if p < 100 and p // recommend.WORD == w) for w in range(2)] for c, own in has.items()}
    sold = Counter(p for own in has.values() for p in own)
    want = {(c, i + 1, p) for c, own in has.items() for i, p in enumerate(sorted(sold.keys() - own, key=lambda p: (-sold[p], p))[:10])}
    none = spark.createDataFrame([], "product_id long, other_id long, tie double")
    assert as_set(recommend.recommendations(purchases, none, purchases).drop("score")) == want


def test_planted_companions_are_recommended(spark):
    """Products bought in pairs: a customer with one half should be offered the other, which best sellers don't do."""
    rng = random.Random(3)
    bought = []
    for c in range(600):
        for o in range(3):
            pair = rng.randrange(60) * 2
            items = {pair, pair + 1} if c % 2 or o < 2 else {pair}
            bought += [(c, c * 10 + o, p) for p in items | {rng.randrange(120)}]
        first = rng.randrange(60) * 2
        bought += [(c, c * 10 + 4, first), (c, c * 10 + 5, first + 1)]
    day = dt.date(2024, 1, 1)
    orders = spark.createDataFrame(sorted({(c, o, day + dt.timedelta(o % 10)) for c, o, _ in bought}), "customer_id long, order_id long, order_date date")
    purchases = spark.createDataFrame(bought, "customer_id long, order_id long, product_id long")
    known, hidden = recommend.hidden_last_orders(orders, purchases)
    assert {r.order_id % 10 for r in hidden.collect()} == {5}
    ties, offer = recommend.product_ties(known), purchases.select("product_id")
    rate = lambda t: recommend.hit_rate(recommend.recommendations(known, t, offer), known, hidden).first().hit_rate
    assert rate(ties) > 0.9 > 0.3 > rate(ties.limit(0))


def test_running_totals_across_tasks(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, "a", "b"]), i, rng.choice([None, 1, 5])) for i in range(500)]
    got = running.with_running_totals(spark.createDataFrame(rows, "g string, i int, n int").repartition(6), ["i"], {"before": F.col("n")}, within=["g"])
    sums, want = Counter(), set()
    for g, i, n in rows:
        want.add((g, i, n, sums[g]))
        sums[g] += n or 0
    assert as_set(got) == want


def test_two_price_changes_in_one_load(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [(1, p and Decimal(p), ts + dt.timedelta(d), seq) for p, d, seq in ((5, 0, 1), (7, 3, 2), (6, 3, 3), (6, 4, 4), (None, 5, 5))]
    got = history.price_versions(spark.createDataFrame(rows, "product_id long, price decimal(12,2), ingested_at timestamp_ntz, ingest_seq long"))
    changes = [(r.previous_price, r.price) for r in got.orderBy("start_date", F.col("end_date").asc_nulls_last()).collect()]
    assert changes == [(None, 5), (5, 7), (7, 6), (6, None)]


def test_price_change_windows_stop_at_other_changes_and_the_data(spark):
    day = lambda d: dt.date(2024, 1, 1) + dt.timedelta(d)
    orders = spark.createDataFrame([(i, day(i)) for i in range(40)], "order_id long, order_date date")
    lines = spark.createDataFrame([(i, 1, 2 if i < 20 else 1) for i in range(40)], "order_id long, product_id long, quantity int")
    prices = [(1, Decimal(9), day(-5), 1), (1, Decimal(8), day(15), 2), (1, Decimal(7), day(20), 3), (1, Decimal(6), day(20), 4), (1, Decimal(5), day(60), 5)]
    stamped = [(p, v, dt.datetime.combine(d, dt.time(6)), s) for p, v, d, s in prices]
    versions = history.price_versions(spark.createDataFrame(stamped, "product_id long, price decimal(12,2), ingested_at timestamp_ntz, ingest_seq long"))
    got = {r.new_price: tuple(r)[4:] for r in catalog.price_change_effect(versions, orders, lines).collect()}
    assert got[8] == (15, 30, 5, 10, 0.0)  # from the first order to the change, then until the next one
    assert got[7] == (5, 10, 0, 0, None)  # replaced on its own day
    assert got[6] == (0, 0, 20, 20, None)
    assert got[5] == (8, 8, 0, 0, None)  # day 32 to day 39, then no orders any more


def test_restatement_of_moved_and_corrected_orders(spark):
    t = lambda month, day: dt.datetime(2024, month, day, 23, 59)
    orders = [(1, dt.date(2024, 1, 5), t(1, 6), 1), (1, dt.date(2024, 2, 1), t(3, 1), 9), (2, None, t(1, 7), 2), (3, dt.date(2024, 1, 9), t(2, 10), 3)]
    lines = [(1, 1, 2, Decimal(5), t(1, 31), 4), (1, 1, 3, Decimal(5), t(2, 1), 5), (3, 1, 1, None, t(2, 2), 6), (3, 2, 1, Decimal(4), t(1, 2), 7), (2, 1, 1, Decimal(50), t(1, 2), 8)]
    got = restatements.revenue_restatements(
        spark.createDataFrame(orders, "order_id long, order_date date, ingested_at timestamp_ntz, ingest_seq long"),
        spark.createDataFrame(lines, "order_id long, product_id long, quantity int, unit_price decimal(12,2), ingested_at timestamp_ntz, ingest_seq long"),
    )
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    ends = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    assert as_set(got) == {(jan, ends[0], 10, None), (jan, ends[1], 19, 9), (jan, ends[2], 4, -15), (feb, ends[1], 0, None), (feb, ends[2], 15, 15)}


def test_equal_customers_score_alike(spark):
    orders = [(c, dt.date(2024, 1, 1), Decimal(1)) for c in range(4)] + [(9, dt.date(2024, 3, 2), Decimal(5))]
    got = segments.segment_migration(spark.createDataFrame(orders, "customer_id long, order_date date, revenue decimal(12,2)"))
    months = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    assert as_set(got) == {(months[0], "New", "111", 4), (months[1], "111", "111", 4), (months[2], "111", "111", 4), (months[2], "New", "313", 1)}
