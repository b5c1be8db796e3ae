"""Running totals over a global order without bringing all rows to one task.

A window without partition keys sorts everything in one task. Here the rows are
split into ranges of the order and written; each task sums its own range, and only
one total per range is carried on to the next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_metrics.session import run_folder


def with_running_totals(rows: DataFrame, order_by: Sequence[str | Column], totals: Mapping[str, Column], within: Sequence[str] = ()) -> DataFrame:
    """Add per name in ``totals`` the sum of its column over all earlier rows, 0 at the first.

    With ``within``, each of its groups starts anew, and a group may hold any share of the
    rows. ``order_by`` must tell the rows of a group apart. The ranges are written to the
    session's shared folder, so that every later stage sees the same ones.
    """
    spark = rows.sparkSession
    path = run_folder(spark, "running_totals")
    ranged = rows.repartitionByRange(*within, *order_by).withColumn("_range", F.spark_partition_id())
    for name, amount in totals.items():
        ranged = ranged.withColumn(name, F.coalesce(amount, F.lit(0)))
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)

    # One row per range and group: as few as there are tasks, plus one per group.
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*within, "_range").agg(*(F.sum(name).alias(name) for name in totals))
    before = sums.select(*within, "_range", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in totals))
    own = Window.partitionBy(*within, "_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    for name in totals:
        ranged = ranged.withColumn(name, F.coalesce(F.sum(name).over(own), F.lit(0)))
    keys = [ranged[c].eqNullSafe(before[c]) for c in [*within, "_range"]]
    carried = ranged.join(before, keys, "inner")
    return carried.select(*(ranged[c] for c in rows.columns if c not in totals), *((ranged[n] + before[f"_{n}"]).alias(n) for n in totals))
