"""Reading tables, drawing learning samples and freezing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.session import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Have the session hand texts to Python in batches of 8 MB instead of 64, so that many tasks fit in an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def freeze(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and row numbers or partition ids in ``df`` keep their values. Nothing reads the
    shuffle files of the write again, so they are deleted with its end.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, job)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def remainder(key: str, modulus: int) -> Column:
    """crc32 of a key's decimal text modulo ``modulus``; a null key gives null."""
    return F.crc32(F.col(key).cast("string")) % modulus


def drawn(key: str, share: Column | float) -> Column:
    """True for a repeatable pseudo-random ``share`` of keys."""
    return F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < F.lit(float(1 << 30)) * share
