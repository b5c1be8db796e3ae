"""Latest delivery per business key.

Feeds re-deliver records with changes; the latest delivery of a key, by
``(ingested_at, ingest_seq)``, is the truth. Rows with equal delivery order
are identical copies, so any of them may be kept.

The operator is a ``row_number`` window filtered to 1. Spark plans that as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards
at most one row per key: a key repeated millions of times (a hot customer, a
replayed file) costs one row per task in the shuffle, not millions. Null keys
form one group, as a window partition does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_metrics.sources.schemas import DELIVERY_ORDER


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = DELIVERY_ORDER,
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for every key.

    ``cluster_by`` (a subset of ``keys``) hash-partitions the input on fewer
    columns first. A later aggregation or join on those columns then reuses the
    partitioning instead of shuffling again: order lines deduplicated on
    ``(order_id, product_id)`` but clustered by ``order_id`` can be summed per
    order and joined to orders without another exchange.
    """
    keys = list(keys)
    if cluster_by:
        missing = set(cluster_by) - set(keys)
        if missing:
            raise ValueError(f"cluster_by {sorted(missing)} must be a subset of keys {keys}")
        df = df.repartition(*cluster_by)
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """Drop identical re-loaded rows (rows equal in ``ingest_seq`` are copies).

    A plain ``distinct`` is a keys-only hash aggregate with map-side
    combining, cheaper than ``dropDuplicates`` which carries ``first()``.
    """
    return df.distinct()
