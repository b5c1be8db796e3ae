"""The keyed store: latest rows win in any order of batches, and work follows the batch."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from retail_metrics.plans import current
from retail_metrics.plans.exports import warehouse_incremental_upsert
from retail_metrics.sources.table_store import KeyedStore

SCHEMA = T.StructType().add("id", "long").add("value", "string").add("ingested_at", T.TimestampNTZType()).add("ingest_seq", "long")
DAY = dt.datetime(2024, 1, 1)


def batch(spark, *rows):
    return spark.createDataFrame([(i, v, DAY, seq) for i, v, seq in rows], SCHEMA)


def contents(store):
    return {r.id: r.value for r in store.current().collect()}


def test_any_order_of_batches_gives_the_same_table(spark, scratch_dir):
    batches = {"a": [(1, "old", 1), (2, "two", 2)], "b": [(1, "new", 5), (None, "no key", 3)], "c": [(1, "mid", 4), (3, None, 6)]}
    for n, order in enumerate(itertools.permutations(batches)):
        store = KeyedStore(spark, f"{scratch_dir}/order{n}", SCHEMA, ["id"])
        for name in order:
            assert store.merge(batch(spark, *batches[name]), [name])
        assert not store.merge(batch(spark, (1, "replayed", 9)), [order[0]])
        assert contents(store) == {1: "new", 2: "two", 3: None, None: "no key"}
        assert store.applied() == set(batches)


def test_small_batch_leaves_a_large_table_in_place(spark, scratch_dir):
    path = f"{scratch_dir}/large"
    store = KeyedStore(spark, path, SCHEMA, ["id"])
    store.merge(spark.range(5000).selectExpr("id", "'first' AS value", "TIMESTAMP_NTZ '2024-01-01' AS ingested_at", "id AS ingest_seq"), ["all"])
    (large,) = os.listdir(f"{path}/data")
    for n in range(6):
        store.merge(batch(spark, (n, "changed", 9000 + n)), [f"small{n}"])
    _, parts = store._head(store._log())
    assert parts[0] == (large, 5000)
    assert sum(rows for _, rows in parts[1:]) == 6 and len(parts) <= 4
    written = [spark.read.parquet(f"{path}/data/{p}").count() for p in os.listdir(f"{path}/data") if p != large]
    assert max(written) <= 6
    found = contents(store)
    assert len(found) == 5000 and [i for i, v in found.items() if v == "changed"] == list(range(6))


def test_second_writer_of_a_version_fails(spark, scratch_dir, monkeypatch):
    store = KeyedStore(spark, f"{scratch_dir}/race", SCHEMA, ["id"])
    late = KeyedStore(spark, f"{scratch_dir}/race", SCHEMA, ["id"])
    store.merge(batch(spark, (1, "winner", 1)), ["a"])
    monkeypatch.setattr(late, "_head", lambda log: (0, []))  # it looked before the first one committed
    with pytest.raises(AnalysisException):
        late.merge(batch(spark, (1, "loser", 2)), ["b"])
    assert contents(store) == {1: "winner"}


def test_upsert_resumes_after_a_stop(spark, small_root, scratch_dir):
    expected = current.orders_latest(spark, small_root)
    store = f"{scratch_dir}/orders"
    stopped = warehouse_incremental_upsert(spark, small_root, store=store, batches_per_commit=40, stop_after=1)
    assert 0 < stopped.count() <= expected.count()
    for _ in range(2):  # the second run finds nothing left to apply
        got = warehouse_incremental_upsert(spark, small_root, store=store)
        assert got.exceptAll(expected).count() == 0 and got.count() == expected.count()
