"""Nightly refresh of the dated facts: only the months that new deliveries touch are rebuilt.

Each fact lies in one folder per month. A refresh finds out which months a batch of
deliveries touches, directly or through a late line, a refund or an order that moved to
another date, and builds those months anew beside the old ones. Once the written
months pass their checks, a new list of the folders that make up the tables is
published. Readers go by the newest list, so they see all of a batch or nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_metrics.functions import month_of
from retail_metrics.functions.money import AMOUNT6
from retail_metrics.operators import model
from retail_metrics.operators.dedup import latest_per_key
from retail_metrics.plans.feeds import StoreFeeds
from retail_metrics.plans.sqlparts import FCT_ORDERS_SQL, STOCK_LATEST_SQL
from retail_metrics.plans.warehouse import FCT_RETURNS_SQL, FCT_REVENUE_DAILY_SQL, revenue_daily
from retail_metrics.session import run_folder
from retail_metrics.sources.schemas import FACT_DATES, FACT_SCHEMAS, FEED_KEYS, MONTH
from retail_metrics.sources.sinks import write_table_counted

KEYS = {
    "fct_orders": ["order_id"],
    "fct_returns": ["order_id", "product_id", "refund_date"],
    "fct_inventory_daily": ["product_id", "date"],
    "fct_revenue_daily": ["date"],
}
AMOUNTS = {"fct_returns": "refund_amount", "fct_revenue_daily": "net_revenue"}
SCHEMAS = {name: FACT_SCHEMAS[name] for name in KEYS if name in FACT_SCHEMAS} | {
    "fct_revenue_daily": T.StructType(
        [T.StructField("date", T.DateType()), T.StructField("gross_revenue", T.DecimalType(38, 2))]
        + [T.StructField(c, T.DecimalType(38, 6)) for c in ("discounts", "refunds", "net_revenue")]
    )
}
PUBLISHED = "version long, until timestamp_ntz, table_name string, month date, path string, row_count long, checksum decimal(38,0)"

WAREHOUSE_MONTH_REFRESH_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, CAST(date_trunc('month', {FACT_DATES[name]}) AS DATE) AS month, count(*) AS row_count,
       {f"coalesce(sum({AMOUNTS[name]}), 0)" if name in AMOUNTS else "NULL"} AS amount
FROM ({sql}) GROUP BY ALL"""
    for name, sql in {
        "fct_orders": FCT_ORDERS_SQL,
        "fct_returns": FCT_RETURNS_SQL,
        "fct_inventory_daily": f"SELECT product_id, received_date AS date FROM ({STOCK_LATEST_SQL})",
        "fct_revenue_daily": FCT_REVENUE_DAILY_SQL,
    }.items()
)


class FailedCheck(ValueError):
    """A written table broke a rule; nothing of its batch was published."""


@dataclass
class Slice:
    """Current orders of some months with all their lines and refunds."""

    orders_latest: DataFrame
    lines_latest: DataFrame
    refunds_latest: DataFrame


class MonthlyFacts:
    """The dated facts stored under ``path``, refreshed batch by batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def published(self) -> list[Row]:
        """The newest list: a row per table and month, and one without a table that says up to when loads are in."""
        try:
            lists = self.spark.read.schema(PUBLISHED).json(f"{self.path}/published/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        newest = lists.agg(F.max("version")).first()[0]
        return lists.where(F.col("version") == newest).collect()

    def table(self, name: str, months: list[Row] | None = None) -> DataFrame:
        """One published table."""
        paths = [r.path for r in (self.published() if months is None else months) if r.table_name == name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMAS[name])

    def refresh(self, root: str, since: dt.datetime, until: dt.datetime) -> list[tuple[str, dt.date | None]]:
        """Fold in what was loaded from ``since`` up to, not at, ``until``; returns the months that changed.

        Replaying a batch, also an older one, changes nothing.
        """
        now = self.published()
        until = max([until, *(r.until for r in now if r.table_name is None)])
        feeds = StoreFeeds(self.spark, root)
        known = {name: feeds.raw(name).where(F.col("ingested_at") < until) for name in FEED_KEYS}
        new = {name: rows.where(F.col("ingested_at") >= since) for name, rows in known.items()}
        built = self.build(known, new, self.table("fct_orders", now))
        staged = {name: self.stage(rows, name, f"{run_folder(self.spark, 'month_refresh')}/{name}") for name, (_, rows) in built.items()}
        return self.publish(now, {name: months for name, (months, _) in built.items()}, staged, until)

    def build(self, known: Mapping[str, DataFrame], new: Mapping[str, DataFrame], stored_orders: DataFrame) -> dict[str, tuple[set, DataFrame]]:
        """Per fact the months that ``new`` deliveries touch, and their rows from all ``known`` ones."""
        latest = lambda name, rows: latest_per_key(rows, FEED_KEYS[name])
        orders = latest("order_feed", known["order_feed"])
        touched = reduce(DataFrame.unionByName, (new[n].select("order_id") for n in ("order_feed", "order_item_feed", "refund_feed"))).distinct()
        dates = orders.select("order_id", "order_date").unionByName(stored_orders.select("order_id", "order_date"))
        order_months = months_of(dates.join(touched, "order_id", "left_semi"), "order_date")

        # The large feeds are cut down to the orders in question before they are deduplicated.
        of_months = orders.where(in_months("order_date", order_months))
        of_orders = lambda name, chosen: latest(name, known[name].join(chosen.select("order_id").distinct(), "order_id", "left_semi"))
        part = Slice(of_months, of_orders("order_item_feed", of_months), of_orders("refund_feed", of_months))

        refunds = latest("refund_feed", known["refund_feed"])
        repriced = new["order_item_feed"].select("order_id", "product_id").unionByName(new["refund_feed"].select("order_id", "product_id")).distinct()
        refund_months = months_of(refunds.join(repriced, ["order_id", "product_id"], "left_semi"), "refund_date")
        returned = refunds.where(in_months("refund_date", refund_months))

        stock_months = months_of(new["stock_feed"], "received_date")
        counts = latest("stock_feed", known["stock_feed"].where(in_months("received_date", stock_months)))
        return {
            "fct_orders": (order_months, model.fct_orders(part.orders_latest)),
            "fct_revenue_daily": (order_months, revenue_daily(part)),
            "fct_returns": (refund_months, model.fct_returns(returned, of_orders("order_item_feed", returned))),
            "fct_inventory_daily": (stock_months, model.fct_inventory_daily(counts)),
        }

    def stage(self, rows: DataFrame, name: str, path: str) -> list[Row]:
        """Write months to a new folder and check them; a row per month with its folder, rows and checksum."""
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField(MONTH, T.DateType())])
        types = lambda fields: [(f.name, f.dataType) for f in fields]
        if types(rows.schema) != types(SCHEMAS[name]):
            raise FailedCheck(f"{name}: columns are {rows.schema.simpleString()}")
        written = write_table_counted(rows.withColumn(MONTH, month_of(FACT_DATES[name])).hint("rebalance", MONTH), path, [MONTH])
        if not written:
            return []
        stored = self.spark.read.schema(schema).parquet(path)
        repeated = stored.groupBy(*KEYS[name]).count().where("count > 1").limit(1).count()
        if repeated:
            raise FailedCheck(f"{name}: {', '.join(KEYS[name])} repeats")
        folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)
        checksum = F.sum(F.xxhash64(*SCHEMAS[name].fieldNames()).cast("decimal(38,0)"))
        months = stored.groupBy(MONTH).agg(F.min(folder).alias("path"), F.count(F.lit(1)).alias("row_count"), checksum.alias("checksum")).collect()
        if sum(r.row_count for r in months) != written:
            raise FailedCheck(f"{name}: {written} rows were written, but other than that are stored")
        return months

    def publish(self, now: list[Row], touched: Mapping[str, set], staged: Mapping[str, list[Row]], until: dt.datetime) -> list[tuple[str, dt.date | None]]:
        """Replace the touched months whose rows differ in a new list of folders."""
        old = {(r.table_name, r.month): tuple(r)[2:] for r in now if r.table_name}
        months = {key: entry for key, entry in old.items() if key[1] not in touched[key[0]]}
        for name, rows in staged.items():
            for r in rows:
                entry = old.get((name, r.month))
                same = entry and entry[-2:] == (r.row_count, r.checksum)
                months[name, r.month] = entry if same else (name, r.month, r.path, r.row_count, r.checksum)
        changed = sorted((key for key in old.keys() | months.keys() if old.get(key) != months.get(key)), key=str)
        version = max((r.version for r in now), default=0) + 1
        if changed or until not in [r.until for r in now]:
            rows = [(version, until, *entry) for entry in [*months.values(), (None,) * 5]]
            # A version that another writer published first is never replaced.
            self.spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("errorifexists").json(f"{self.path}/published/{version}")
        return changed

    def summary(self) -> DataFrame:
        """Rows and amounts per table and month, from the published tables."""
        now = self.published()
        counts = []
        for name, date in FACT_DATES.items():
            amount = F.coalesce(F.sum(AMOUNTS[name]), F.lit(0)) if name in AMOUNTS else F.lit(None)
            rows = self.table(name, now).groupBy(month_of(date).alias(MONTH))
            counts.append(rows.agg(F.count(F.lit(1)).alias("row_count"), amount.cast(AMOUNT6).alias("amount")).select(F.lit(name).alias("table_name"), "*"))
        return reduce(DataFrame.unionByName, counts)


def months_of(rows: DataFrame, date: str) -> set[dt.date | None]:
    """The distinct months of a date column, null for rows without one."""
    return {r[0] for r in rows.select(month_of(date)).distinct().collect()}


def in_months(date: str, months: set[dt.date | None]) -> F.Column:
    """Whether a date lies in one of ``months``; a null date does if they hold null."""
    dated = month_of(date).isin([m for m in months if m is not None])
    return F.when(F.col(date).isNull(), F.lit(None in months)).otherwise(dated)


def warehouse_month_refresh(spark: SparkSession, root: str, store: str | None = None, batches: int = 3) -> DataFrame:
    """Load all deliveries in ``batches`` stretches of time, one refresh each; the final rows per table and month."""
    facts = MonthlyFacts(spark, store or run_folder(spark, "monthly_facts"))
    feeds = StoreFeeds(spark, root)
    loads = reduce(DataFrame.unionByName, (feeds.raw(name).select("ingested_at") for name in ("order_feed", "order_item_feed", "refund_feed", "stock_feed")))
    first, last = loads.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    if first is not None:
        end = last + dt.timedelta(microseconds=1)
        cuts = [first + (end - first) * i / batches for i in range(batches)] + [end]
        for since, until in zip(cuts, cuts[1:]):
            facts.refresh(root, since, until)
    return facts.summary()
