"""Table sinks: Parquet tables and CSV exports, both replacing earlier output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing whatever the path held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table_counted(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count is an observed metric of the write itself, so it costs no
    second pass over the data.
    """
    observation = Observation("written")
    write_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(observation.get["rows"])


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text with one header line per file.

    Values are written in their plain text form and null as an empty field;
    a rerun replaces the previous files.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
