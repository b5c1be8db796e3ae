"""Readers of the raw store feeds.

A feed lives under a root folder as ``<root>/<feed>.parquet`` (one file or a
folder of part files). It is read with its declared schema, so columns are
bound by name and typed up front; Catalyst then prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_metrics.sources.schemas import FEEDS


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema."""
    if name not in FEEDS:
        raise KeyError(f"unknown feed {name!r}; known: {sorted(FEEDS)}")
    return spark.read.schema(FEEDS[name]).parquet(feed_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read any Parquet table stored under ``root`` by name."""
    return spark.read.parquet(feed_path(root, name))
