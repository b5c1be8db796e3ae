"""As-of lookup of a versioned value for (key, day) probes.

Spark has no as-of join. Joining every fact row to every version of its key
would emit all pairs within a key, and windowing raw facts per key would put
a hot key's rows in one task. Instead, the facts are reduced to their
distinct ``(key, day)`` probes, which are bounded by keys times calendar days
whatever the fact volume. Probes and versions are unioned and ordered per key
by day, versions before probes on the same day; the value in force at a probe
is the last version seen, carried forward by ``last(..., ignorenulls)``. The
result is equi-joined back to the facts on ``(key, day)``, a join adaptive
execution can split when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_at_day_end(
    probes: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    value: str,
    start: str = "start_date",
) -> DataFrame:
    """For each distinct (key, day) probe, the value of the version with the
    greatest ``start`` before the midnight ending ``day`` (null if none).

    Returns ``key, day, <value>``.
    """
    p = probes.select(key, day).distinct().select(
        key,
        F.col(day).alias("_day"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("_start"),
        F.lit(None).cast(versions.schema[value].dataType).alias("_value"),
        F.lit(False).alias("_is_version"),
    )
    v = versions.select(
        key,
        F.to_date(F.col(start)).alias("_day"),
        F.lit(0).alias("_kind"),
        F.col(start).cast("timestamp_ntz").alias("_start"),
        F.col(value).alias("_value"),
        F.lit(True).alias("_is_version"),
    )
    ordered = (
        Window.partitionBy(key)
        .orderBy("_day", "_kind", "_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Carry the latest version as a struct so a null value is carried too.
    carried = p.unionByName(v).withColumn(
        "_in_force",
        F.last(F.when(F.col("_is_version"), F.struct(F.col("_value").alias("v"))), ignorenulls=True).over(
            ordered
        ),
    )
    return carried.where(~F.col("_is_version")).select(
        key, F.col("_day").alias(day), F.col("_in_force.v").alias(value)
    )
