"""Loads and exports: incremental order upsert and CSV export of the reports."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.plans import customers, inventory, reports
from retail_metrics.plans.feeds import StoreFeeds
from retail_metrics.session import checkpoint_root
from retail_metrics.sources.schemas import ORDER_FEED
from retail_metrics.sources.sinks import export_csv
from retail_metrics.sources.table_store import KeyedStore


def _stable_folder(spark: SparkSession, job: str, root: str) -> str:
    slug = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}/{slug}"


def warehouse_incremental_upsert(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    batches_per_commit: int = 256,
    stop_after: int | None = None,
) -> DataFrame:
    """Merge order deliveries, one load (``ingested_at``) per batch, into a stored table.

    Batches are applied in ascending load time, ``batches_per_commit`` per
    commit; each commit records the loads it applied, so a replayed load is
    skipped and a run stopped after any commit resumes at the first
    unapplied load. ``stop_after`` ends the run after that many commits (to
    exercise resumption). Returns the stored table: one latest row per order.
    """
    feed = StoreFeeds(spark, root).raw("order_feed")
    target = KeyedStore(spark, store or _stable_folder(spark, "order_upsert", root), ORDER_FEED, ["order_id"])
    # One entry per load (file delivery), not per row: bounded by the number of loads.
    loads = [
        r["load"]
        for r in feed.select("ingested_at")
        .distinct()
        .orderBy("ingested_at")
        .select(F.col("ingested_at").cast("string").alias("load"))
        .collect()
    ]
    applied = target.applied()
    pending = [t for t in loads if t not in applied]
    commits = 0
    for i in range(0, len(pending), batches_per_commit):
        if stop_after is not None and commits >= stop_after:
            break
        group = pending[i : i + batches_per_commit]
        stamps = [F.lit(t).cast("timestamp_ntz") for t in group]
        rows = feed.where(F.col("ingested_at").between(stamps[0], stamps[-1]) & F.col("ingested_at").isin(stamps))
        target.merge(rows, group)
        commits += 1
    return target.current()


REPORTS = {
    "daily_report": reports.daily_report,
    "ltv_by_days_report": customers.ltv_by_days_report,
    "inventory_alerts_report": inventory.inventory_alerts_report,
}


def report_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the three served reports as CSV folders with a header; rows written per report.

    Each report goes to ``<out>/<report>``; a rerun replaces the files. The
    row counts are read back from the written files.
    """
    out = (out or _stable_folder(spark, "report_export", root)).rstrip("/")
    counts = []
    for name, job in REPORTS.items():
        path = f"{out}/{name}"
        export_csv(job(spark, root), path)
        counts.append((name, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(counts, "report string, rows_written bigint")
