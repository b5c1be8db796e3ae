"""Landing delivered CSV files of all feeds as typed staging tables, malformed records set aside."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_metrics.sources.csv_ingest import FIELDS, REASON, read_records
from retail_metrics.sources.schemas import FEED_KEYS, FEEDS

REJECTED = "rejected"


def land_feeds(spark: SparkSession, folder: str, out: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Load ``<folder>/<feed>`` of each feed into ``out``; returns what became of each delivered file.

    Text is kept as delivered; an empty field is null. Files are parsed once: sound and
    malformed records are written side by side and read with :func:`landed` and
    :func:`rejects`. ``out`` must be new.
    """
    out = out.rstrip("/")
    load_time = ingested_at or dt.datetime.now().replace(microsecond=0)
    for feed in FEED_KEYS:
        records = read_records(spark, f"{folder.rstrip('/')}/{feed}", FEEDS[feed], load_time, na_tokens=("",))
        records.withColumn(REJECTED, F.col(REASON).isNotNull()).write.partitionBy(REJECTED).parquet(f"{out}/{feed}")
    return reduce(DataFrame.unionByName, (file_summary(spark, out, feed) for feed in FEED_KEYS))


def _records(spark: SparkSession, out: str, feed: str) -> DataFrame:
    fields = [*FEEDS[feed].fields, T.StructField(REASON, T.StringType()), T.StructField(FIELDS, T.ArrayType(T.StringType())), T.StructField(REJECTED, T.BooleanType())]
    return spark.read.schema(T.StructType(fields)).parquet(f"{out.rstrip('/')}/{feed}")


def landed(spark: SparkSession, out: str, feed: str) -> DataFrame:
    """The typed staging table of ``feed``."""
    return _records(spark, out, feed).where(~F.col(REJECTED)).select(*FEEDS[feed].fieldNames())


def rejects(spark: SparkSession, out: str) -> DataFrame:
    """Malformed records of all feeds with their file, the reason and their fields as delivered."""
    tables = [
        _records(spark, out, feed).where(REJECTED).select(F.lit(feed).alias("table_name"), "source_file", "ingested_at", REASON, FIELDS)
        for feed in FEED_KEYS
    ]
    return reduce(DataFrame.unionByName, tables)


def file_summary(spark: SparkSession, out: str, feed: str) -> DataFrame:
    """Per delivered file: its records, how many were loaded and rejected, and the characters of loaded text."""
    text = [f.name for f in FEEDS[feed].fields if isinstance(f.dataType, T.StringType) and f.name != "source_file"]
    length = reduce(lambda a, b: a + b, (F.coalesce(F.length(c), F.lit(0)) for c in text), F.lit(0))
    return _records(spark, out, feed).groupBy(F.lit(feed).alias("table_name"), "source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col(REJECTED)).alias("loaded"),
        F.count_if(REJECTED).alias(REJECTED),
        F.coalesce(F.sum(F.when(~F.col(REJECTED), length)), F.lit(0)).cast("bigint").alias("text_chars"),
    )
