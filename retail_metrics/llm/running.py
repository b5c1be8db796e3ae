"""Running totals over a global order without bringing all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_metrics.llm.tables import freeze


def with_running_start(df: DataFrame, order: list[str], amount: str, start: str, job: str, within: str | None = None) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over all earlier rows, per value of ``within`` if given.

    Rows are range-partitioned by ``order`` (which must begin with ``within``)
    and written, so each task sums its own range and only one total per range is
    carried on. ``order`` must tell all rows apart; ``within`` has no nulls.
    """
    group = [within] if within else []
    placed = freeze(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()), job)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*group, "_part").agg(F.sum(amount).alias("_sum"))
    before = sums.select(*group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("_own", F.coalesce(F.sum(amount).over(own), F.lit(0)))
    return summed.join(before, [*group, "_part"]).withColumn(start, F.col("_own") + F.col("_before")).drop("_part", "_own", "_before")
