"""Exact shard sizes, whole rows and an even spread of the random shuffle."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from retail_metrics.llm import sharding


@pytest.fixture()
def rows(spark, scratch_dir):
    """Rows in several files, with nulls, repeats and columns named like the operator's own."""
    path = f"{scratch_dir}/rows"
    made = [(i, None if i % 9 == 0 else "same" if i % 2 else "é" * i, "x", i) for i in range(1003)]
    spark.createDataFrame(made, "doc_id long, text string, Shard string, start long").repartition(5).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("piece_rows", [10_000, 7])
def test_sizes_are_exact_and_rows_are_whole(rows, piece_rows):
    got = sharding.shard_rows(rows, 16, piece_rows=piece_rows).collect()
    assert sorted((r.doc_id, r.text or "", r.start) for r in got) == sorted((r.doc_id, r.text or "", r.start) for r in rows.collect())
    held = Counter(r.shard for r in got)
    assert sorted(held.values()) == [62] * 5 + [63] * 11
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in held.items())


def test_few_and_no_rows(spark, rows, scratch_dir):
    assert sorted(r.shard for r in sharding.shard_rows(rows.where("doc_id < 3"), 16).collect()) == [0, 1, 2]
    assert sharding.shard_rows(rows.where("doc_id < 0"), 16).collect() == []


def test_a_seed_repeats_its_shuffle(rows):
    order = lambda seed: sorted((r.shard, r.slot, r.doc_id) for r in sharding.shard_rows(rows, 3, seed).collect())
    assert order(5) == order(5) != order(6)


def test_partitions_fill_all_room_exactly():
    ends, room = np.cumsum([5, 0, 17, 900, 3, 3, 72]), np.array([100, 0, 333, 333, 234])
    sent = [sharding.sent_by(p, ends, room, seed=1) for p in range(len(ends))]
    assert [s.sum() for s in sent] == [5, 0, 17, 900, 3, 3, 72]
    assert (sum(sent) == room).all()


def test_every_assignment_is_equally_likely():
    """Three rows in two partitions, two shards: the lone row goes to the larger shard in two of three draws."""
    seeds = 6000
    drawn = sum(sharding.sent_by(0, np.array([1, 3]), np.array([2, 1]), seed)[0] for seed in range(seeds))
    assert abs(drawn / seeds - 2 / 3) < 0.03


@pytest.mark.parametrize("good, bad, draws", [(9, 6, 7), (3, 40, 20), (5, 5, 10), (0, 4, 2), (4, 0, 3), (6, 6, 0)])
def test_draws_from_any_population_follow_the_exact_probabilities(good, bad, draws):
    rng, times = np.random.default_rng(2), 20_000
    seen = Counter(sharding.wide_draw(rng, good, bad, draws) for _ in range(times))
    for k in range(good + bad + 1):
        exact = comb(good, k) * comb(bad, draws - k) / comb(good + bad, draws) if k <= draws else 0
        assert abs(seen[k] / times - exact) < 0.02 and (exact or not seen[k])


def test_populations_beyond_a_billion():
    rng = np.random.default_rng(2)
    many = 3 * 10**10
    drawn = sharding.good_drawn(rng, np.array([many, 5]), np.array([many, 5]), np.array([many, 10]))
    assert drawn[1] == 5 and abs(drawn[0] - many / 2) < 6 * (many / 8) ** 0.5
