"""Type-2 price history of products.

A product's deliveries are ordered by ``(ingested_at, ingest_seq)``; a version
opens at the first delivery and at every delivery whose price differs from
the previous delivery's price (null equals null and differs from any value).
A version ends when the next one opens; the current version has a null end.
The window is per product and sees one row per catalog delivery of it, which
is bounded by the number of catalog updates, not by order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_versions(
    rows: DataFrame,
    key: str = "product_id",
    tracked: str = "price",
    ts: str = "ingested_at",
    seq: str = "ingest_seq",
) -> DataFrame:
    """Versions of ``tracked`` per ``key``, each with its neighbours.

    Next to ``start_date`` and ``end_date`` a version has ``previous_price`` and
    ``previous_start`` of the version before it, and ``is_first``. Changes within
    one load follow each other in order of ``seq``.
    """
    deliveries = rows.select(key, tracked, ts, seq).distinct()
    ordered = Window.partitionBy(key).orderBy(ts, seq)
    opened = deliveries.withColumn("_prev", F.lag(tracked).over(ordered)).withColumn(
        "_n", F.row_number().over(ordered)
    )
    versions = opened.where((F.col("_n") == 1) | ~F.col(tracked).eqNullSafe(F.col("_prev")))
    return versions.select(
        key,
        tracked,
        F.col(ts).alias("start_date"),
        F.lead(ts).over(ordered).alias("end_date"),
        F.lag(tracked).over(ordered).alias("previous_price"),
        F.lag(ts).over(ordered).alias("previous_start"),
        (F.col("_n") == 1).alias("is_first"),
    )


def scd2_history(rows: DataFrame, key: str = "product_id", tracked: str = "price") -> DataFrame:
    """Versions of ``tracked`` per ``key`` with ``start_date`` and ``end_date``."""
    return price_versions(rows, key, tracked).select(key, tracked, "start_date", "end_date")
