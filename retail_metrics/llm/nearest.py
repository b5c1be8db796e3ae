"""Exact top-k search by inner product with an impact-ordered index.

Vectors are dealt into blocks. In a block, components are sorted into posting
segments by size, their impact. The segments are added to all scores from the
largest impact down. What a candidate has left bounds how far its score can
still move; once few candidates can reach a query's k best, only those are
scored exactly. Every block meets every block of queries, and the blocks'
bests are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_metrics.llm.tables import freeze, read_table, small_batches
from retail_metrics.llm.words import portions

BLOCK_ROWS, QUERY_ROWS = 16_384, 512
LEVELS = (0.5, 0.25, 0.125, 0.0625)  # lower ends of the impact segments, as shares of the largest component


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    table = np.zeros((len(sizes), max(1, sizes.max(initial=0))), np.int64)
    table[np.arange(table.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return table


class ImpactIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        impact = np.abs(vectors)
        floors = [*(np.ceil(impact.max(initial=0) * share) for share in LEVELS), 0]
        self.segments, above = [], np.inf
        for floor in floors:
            rest = np.where(impact < floor, vectors, 0).astype(float)
            self.segments.append((np.where((impact >= floor) & (impact < above), vectors, 0).astype(float), np.sqrt((rest**2).sum(axis=1))))
            above = floor

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of the query, candidate id, score) of each query's k best, ties to smaller ids."""
        width = max(queries.shape[1], self.vectors.shape[1])
        wide = lambda t: np.pad(t, ((0, 0), (0, width - t.shape[1])))
        queries, most = wide(queries), min(k, len(self.ids))
        own = query_ids[:, None] == self.ids
        length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))[:, None] * (1 + 1e-9)
        scores = np.zeros(own.shape)
        for segment, left in self.segments:
            scores += queries.astype(float) @ wide(segment).T
            slack = length * left
            surely = np.where(own, -np.inf, scores - slack)
            enough = np.partition(surely, -most, axis=1)[:, -most:].min(axis=1, keepdims=True)
            possible = (scores + slack + 1e-6 >= enough) & ~own
            if possible.sum() <= 4 * k * len(queries):  # proven: the k best are among these
                break
        q, c = np.nonzero(possible)
        exact = np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", queries[q[i : i + 65536]], wide(self.vectors)[c[i : i + 65536]]) for i in range(0, len(q), 65536))])
        order = np.lexsort((self.ids[c], -exact, q))
        q, c, exact = q[order], c[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        return q[rank < k], self.ids[c[rank < k]], exact[rank < k]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): the k largest inner products of each query with all other vectors.

    Both tables have ``id`` (long) and ``vector`` (array of integers); rows with
    null ids or vectors take no part, and a query isn't compared with rows of its
    own id. Equal scores go to smaller ids. Other columns are ignored.
    """
    small_batches(vectors.sparkSession)

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        count = max(1, -(-rows.count() // size))
        dealt = rows.groupBy(F.pmod(F.xxhash64("id", "vector"), F.lit(count)).alias(name))
        return dealt.agg(F.collect_list("id").alias(f"{name}_ids"), F.collect_list("vector").alias(f"{name}_vectors")), count

    usable = lambda df: df.select(F.col("id").cast("long"), F.col("vector").cast("array<long>")).where("id IS NOT NULL AND vector IS NOT NULL")
    asked, parts = blocks(usable(queries).distinct(), QUERY_ROWS, "q")
    held, _ = blocks(usable(vectors), BLOCK_ROWS, "c")
    # The stated queries meet all vectors, block by block.
    met = held.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("q", F.col("q").cast("long")).join(asked, "q")

    def search(batches):
        for batch in portions(batches):
            lists = {name: batch.column(name) for name in ("q_ids", "q_vectors", "c_ids", "c_vectors")}
            for i in range(batch.num_rows):
                row = {name: column[i].values for name, column in lists.items()}
                index = ImpactIndex(row["c_ids"].to_numpy(), as_matrix(row["c_vectors"]))
                ids = row["q_ids"].to_numpy()
                q, found, scores = index.search(ids, as_matrix(row["q_vectors"]), k)
                yield pa.record_batch({"query_id": pa.array(ids[q]), "id": pa.array(found), "score": pa.array(scores)})

    best = met.select("q_ids", "q_vectors", "c_ids", "c_vectors").mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, components taken as whole 1024ths."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = read_table(spark, root, "embeddings").where(F.forall("embedding", finite))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = freeze(rows.select(F.col("vec_id").alias("id"), whole.alias("vector")), "vectors")
    return exact_top_k(vectors, vectors.where(F.col("id") % 100 == 0)).withColumnRenamed("id", "vec_id")
