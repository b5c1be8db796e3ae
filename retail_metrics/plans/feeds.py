"""Current tables derived from the raw feeds of one store folder.

``StoreFeeds`` reads the feeds under a root folder with their declared schemas
and exposes the deduplicated current tables that every job builds on. Each
property returns a lazy DataFrame; nothing is read until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from retail_metrics.operators import model
from retail_metrics.operators.dedup import latest_per_key
from retail_metrics.sources.feeds import read_feed
from retail_metrics.sources.schemas import FEED_KEYS


class StoreFeeds:
    """The seven raw feeds of a store folder and their current versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name)

    def latest(self, name: str, cluster_by: list[str] | None = None) -> DataFrame:
        return latest_per_key(self.raw(name), FEED_KEYS[name], cluster_by=cluster_by)

    @cached_property
    def customers_latest(self) -> DataFrame:
        return self.latest("customer_feed")

    @cached_property
    def orders_latest(self) -> DataFrame:
        return self.latest("order_feed")

    @cached_property
    def lines_latest(self) -> DataFrame:
        # Clustered by order so per-order sums and the join to orders reuse it.
        return self.latest("order_item_feed", cluster_by=["order_id"])

    @cached_property
    def lines_latest_per_order(self) -> DataFrame:
        return latest_per_key(self.raw("order_item_feed"), ["order_id"])

    @cached_property
    def products_latest(self) -> DataFrame:
        return self.latest("product_feed")

    @cached_property
    def stock_latest(self) -> DataFrame:
        return self.latest("stock_feed")

    @cached_property
    def refunds_latest(self) -> DataFrame:
        return self.latest("refund_feed")

    @cached_property
    def fct_orders(self) -> DataFrame:
        return model.fct_orders(self.orders_latest)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return model.dim_customer(self.customers_latest)

    @cached_property
    def dim_product(self) -> DataFrame:
        return model.dim_product(self.products_latest)

    @cached_property
    def refund_eligibility(self) -> DataFrame:
        return model.refund_eligibility(self.refunds_latest, self.lines_latest, self.orders_latest)


CURRENT_TABLES = {
    "customers_latest": "customer_feed",
    "orders_latest": "order_feed",
    "lines_latest": "order_item_feed",
    "lines_latest_per_order": "order_item_feed",
    "products_latest": "product_feed",
    "stock_latest": "stock_feed",
    "refunds_latest": "refund_feed",
}


class StagedFeeds(StoreFeeds):
    """Feeds whose current tables were deduplicated once and written to ``staged``.

    A job that builds many tables (the nightly warehouse load) deduplicates
    each feed a single time, writes the current tables, and derives every
    dimension and fact from the written copies. That cuts the lineage, so a
    lost executor recomputes from the staged files rather than from the raw
    feeds, and no dedup shuffle runs twice.
    """

    def __init__(self, spark: SparkSession, root: str, staged: str, staged_names: tuple[str, ...] = tuple(CURRENT_TABLES)):
        super().__init__(spark, root)
        self.staged = staged.rstrip("/")
        self.staged_names = set(staged_names)

    def _staged(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.staged}/{name}")

    @classmethod
    def stage(
        cls,
        spark: SparkSession,
        root: str,
        staged: str,
        names: tuple[str, ...] = ("orders_latest", "lines_latest", "refunds_latest"),
    ) -> StagedFeeds:
        """Deduplicate the named current tables once into ``staged``; read them from there.

        Tables not staged are derived from the raw feeds as usual, which suits
        those used by a single output.
        """
        source = StoreFeeds(spark, root)
        for name in names:
            getattr(source, name).write.mode("overwrite").parquet(f"{staged.rstrip('/')}/{name}")
        return cls(spark, root, staged, names)

    def _current(self, name: str) -> DataFrame:
        if name in self.staged_names:
            return self._staged(name)
        return getattr(StoreFeeds, name).func(self)

    @cached_property
    def customers_latest(self) -> DataFrame:
        return self._current("customers_latest")

    @cached_property
    def orders_latest(self) -> DataFrame:
        return self._current("orders_latest")

    @cached_property
    def lines_latest(self) -> DataFrame:
        return self._current("lines_latest")

    @cached_property
    def lines_latest_per_order(self) -> DataFrame:
        return self._current("lines_latest_per_order")

    @cached_property
    def products_latest(self) -> DataFrame:
        return self._current("products_latest")

    @cached_property
    def stock_latest(self) -> DataFrame:
        return self._current("stock_latest")

    @cached_property
    def refunds_latest(self) -> DataFrame:
        return self._current("refunds_latest")

