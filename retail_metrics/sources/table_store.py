"""A stored current table: the latest row per key, merged batch by batch.

Plain Parquet has no ``MERGE``. ``KeyedStore`` keeps a table of the latest row
per business key under one folder and merges batches of incoming rows into it
with these guarantees:

* **Latest wins.** A stored row is replaced only by a row later in
  ``order_by`` (``ingested_at``, then ``ingest_seq``); earlier rows change
  nothing. The merge is associative, commutative and idempotent, so batches
  may be applied in groups, replayed or re-ordered without changing the result.
* **Work follows the batch.** A merge writes its own rows as a new part and
  takes in only those newest parts that are not much larger, so a small batch
  never rewrites a large table, each row is rewritten a logarithmic number of
  times, and a table of n rows has about log2(n) parts. Readers resolve the
  latest row per key over all parts.
* **Atomic commits.** A part lies in a folder of its own and counts only once a
  commit log entry names it, so a merge interrupted before its log entry is
  invisible and is simply redone. Of two writers of one version the second fails.
* **Replays are no-ops.** Batch ids already in the log are skipped.

Parts that no entry but old ones names stay on disk, as readers may still use
them; they can be deleted once no such reader is left.

Layout::

    <path>/data/<part>/part-*.parquet   rows, one per key within a part
    <path>/_log/v=<n>/part-*.json       commit n: the table's parts, and the batches it added
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_metrics.operators.dedup import latest_per_key
from retail_metrics.sources.schemas import DELIVERY_ORDER
from retail_metrics.sources.sinks import write_table_counted

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField(
            "parts",
            T.ArrayType(T.StructType([T.StructField("part", T.StringType()), T.StructField("rows", T.LongType())])),
        ),
        T.StructField("batches", T.ArrayType(T.StringType())),
    ]
)


class KeyedStore:
    """Latest row per key, stored as a few Parquet parts of growing size."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        keys: Sequence[str],
        order_by: Sequence[str] = DELIVERY_ORDER,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.order_by = list(order_by)

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(f"{self.path}/_log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def _head(self, log: DataFrame) -> tuple[int, list[tuple[str, int]]]:
        """Newest version and its parts (folder, rows), oldest first."""
        rows = log.select("version", "parts").orderBy(F.col("version").desc()).limit(1).collect()
        return (rows[0].version, [(p.part, p.rows) for p in rows[0].parts or []]) if rows else (0, [])

    def applied(self) -> set[str]:
        """Batch ids already merged."""
        return {r.batch for r in self._log().select(F.explode("batches").alias("batch")).collect()}

    def _read(self, parts: Sequence[tuple[str, int]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{part}" for part, _ in parts])

    def current(self) -> DataFrame:
        """The stored table as of the latest commit."""
        _, parts = self._head(self._log())
        rows = self._read(parts)
        return latest_per_key(rows, self.keys, self.order_by) if len(parts) > 1 else rows

    def merge(self, rows: DataFrame, batch_ids: Sequence[str]) -> bool:
        """Merge ``rows`` as the batches ``batch_ids``; False when all were applied."""
        log = self._log()
        known = log.select(F.explode("batches").alias("batch")).where(F.col("batch").isin(list(batch_ids)))
        applied = {r.batch for r in known.collect()}
        pending = [b for b in batch_ids if b not in applied]
        if not pending:
            return False
        version, parts = self._head(log)
        incoming = rows.select(*self.schema.fieldNames()).persist()
        try:
            size = incoming.count()
            if size:
                kept = list(parts)
                while kept and kept[-1][1] <= 2 * size:
                    size += kept.pop()[1]
                merged = latest_per_key(self._read(parts[len(kept) :]).unionByName(incoming), self.keys, self.order_by)
                part = uuid.uuid4().hex
                parts = [*kept, (part, write_table_counted(merged, f"{self.path}/data/{part}"))]
            (
                self.spark.createDataFrame([(version + 1, parts, pending)], _LOG_SCHEMA)
                .coalesce(1)
                .write.mode("errorifexists")  # another writer's version is never replaced
                .json(f"{self.path}/_log/v={version + 1}")
            )
        finally:
            incoming.unpersist()
        return True
