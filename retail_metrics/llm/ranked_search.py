"""Ranked search for texts by the words they share, with an upper bound per document.

The index keeps, for each document, its terms with their counts and a sketch: terms
are hashed to a fixed number of places, and a place holds the largest count of the
terms that fall there. A term adds the more to a document's score the more often it
occurs, so the sketch bounds the score of any query from above, and one matrix
product gives the bounds of a batch of documents for all queries at once. Documents
are then scored exactly in order of falling bound, until no bound is left that could
reach a query's k best so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_metrics.llm.tables import freeze, read_table, small_batches
from retail_metrics.llm.words import portions, split_words, string_bytes

PLACES = 1024
MOST = 255  # a place that holds this stands for any larger count
BLOCK_TERMS = 50_000
BLOCK_CELLS = 1 << 22

# Every byte that isn't part of a term becomes a space: ASCII but letters and digits.
TERM_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def term_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms, counts, ends, lengths): hashes and counts of each text's terms, their ends per text, and all its terms."""
    data, offsets = string_bytes(column)
    words = split_words(TERM_BYTES[data], offsets, lower=True)
    text = np.repeat(np.arange(len(column)), words.counts)
    order = np.lexsort((words.hashes, text))
    text, terms = text[order], words.hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])])[: len(terms)])
    counts = np.diff(np.append(first, len(terms)))
    return terms[first], counts, np.searchsorted(text[first], np.arange(len(column)), "right"), words.counts


def packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per text."""
    bounds = np.concatenate([[0], ends]).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column, and how many each row has."""
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int32)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return values.view(kind), np.diff(bounds) // np.dtype(kind).itemsize


def lexical_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, length, sketch, terms, counts) of every row of ``docs`` that has a key and at least one term."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            terms, counts, ends, lengths = term_counts(batch.column("text"))
            held = np.diff(np.concatenate([[0], ends]))
            sketch = np.zeros((batch.num_rows, PLACES), np.uint8)
            np.maximum.at(sketch, (np.repeat(np.arange(batch.num_rows), held), terms % np.uint64(PLACES)), np.minimum(counts, MOST).astype(np.uint8))
            columns = {
                "id": batch.column("id"),
                "length": pa.array(lengths),
                "sketch": packed(sketch.ravel(), np.arange(1, batch.num_rows + 1) * PLACES),
                "terms": packed(terms, ends),
                "counts": packed(counts.astype(np.uint32), ends),
            }
            yield pa.record_batch(columns).filter(pa.array(lengths > 0))

    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("id IS NOT NULL")
    return rows.mapInArrow(index, "id long, length long, sketch binary, terms binary, counts binary")


@dataclass
class Queries:
    """Queries as lists of terms: query i has the entries starts[i] to starts[i + 1]."""

    ids: np.ndarray
    terms: np.ndarray  # sorted hashes of all queries' terms
    entry_term: np.ndarray
    entry_count: np.ndarray
    starts: np.ndarray


def read_queries(rows: list) -> Queries:
    terms = [np.frombuffer(r.terms, np.uint64) for r in rows]
    known, entry_term = np.unique(np.concatenate(terms), return_inverse=True)
    counts = np.concatenate([np.frombuffer(r.counts, np.uint32) for r in rows]).astype(np.int64)
    return Queries(np.array([r.id for r in rows]), known, entry_term, counts, np.concatenate([[0], np.cumsum([len(t) for t in terms])]))


def found_terms(known: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` are ``known``, and their places there."""
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    hit = np.flatnonzero(known[at] == terms)
    return hit, at[hit]


def impact(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term that occurs ``count`` times adds per unit of its weight, in whole millionths."""
    return 1_000_000_000 * count // (1000 * count + 12 * damping)


class Searcher:
    """Keeps the k best documents of each query over the batches of one task."""

    def __init__(self, queries: Queries, weights: np.ndarray, documents: int, total_length: int, k: int) -> None:
        self.queries, self.weights, self.k = queries, weights, k
        self.documents, self.total_length = documents, total_length
        size = len(queries.ids)
        self.scores, self.found = np.zeros((size, k), np.int64), np.full((size, k), np.iinfo(np.int64).max)
        self.by_place = np.zeros((PLACES, size))
        owner = np.repeat(np.arange(size), np.diff(queries.starts))
        place = (queries.terms % np.uint64(PLACES)).astype(np.int64)[queries.entry_term]
        np.add.at(self.by_place, (place, owner), (weights[queries.entry_term] * queries.entry_count).astype(float))

    def add(self, batch: pa.RecordBatch) -> None:
        """Search some documents; few enough that they fit a table of documents by query terms."""
        ids = batch.column("id").to_numpy()
        damping = 75 + 25 * batch.column("length").to_numpy() * self.documents // self.total_length
        sketch = unpacked(batch.column("sketch"), np.uint8)[0].reshape(-1, PLACES).astype(np.int64)
        highest = np.where(sketch == MOST, 1_000_000, impact(sketch, damping[:, None]))
        bounds = (highest.astype(float) @ self.by_place) * (1 + 1e-9)
        terms, held = unpacked(batch.column("terms"), np.uint64)
        counts, _ = unpacked(batch.column("counts"), np.uint32)
        hit, term = found_terms(self.queries.terms, terms)
        doc = np.repeat(np.arange(len(ids)), held)[hit]
        parts = np.zeros((len(ids), len(self.queries.terms)), np.int64)
        parts[doc, term] = self.weights[term] * impact(counts[hit].astype(np.int64), damping[doc])

        order = np.argsort(-bounds, axis=0)
        asked, first, step = np.arange(bounds.shape[1]), 0, self.k
        while len(asked) and first < len(ids):
            chosen = order[first : first + step, asked]
            # A bound equal to the k-th score could still win by its smaller id.
            possible = bounds[chosen, asked] >= np.maximum(self.scores[asked, -1], 1)
            self.rescore(parts, ids, chosen[possible], np.broadcast_to(asked, chosen.shape)[possible])
            asked = asked[possible[-1]]  # bounds fall: one that is too low ends the search
            first, step = first + step, step * 2

    def rescore(self, parts: np.ndarray, ids: np.ndarray, doc: np.ndarray, query: np.ndarray) -> None:
        starts = self.queries.starts
        size = starts[query + 1] - starts[query]
        for a, z in slices(size, BLOCK_CELLS):
            reach = np.cumsum(size[a:z])
            entry = np.arange(reach[-1]) + np.repeat(starts[query[a:z]] - reach + size[a:z], size[a:z])
            values = parts[np.repeat(doc[a:z], size[a:z]), self.queries.entry_term[entry]] * self.queries.entry_count[entry]
            self.keep(query[a:z], ids[doc[a:z]], np.add.reduceat(values, reach - size[a:z]))

    def keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new scores into the k best, ties to smaller ids."""
        good = scores > 0
        touched = np.unique(query[good])
        query = np.concatenate([query[good], np.repeat(touched, self.k)])
        ids = np.concatenate([ids[good], self.found[touched].ravel()])
        scores = np.concatenate([scores[good], self.scores[touched].ravel()])
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.scores[query[best], rank[best]], self.found[query[best], rank[best]] = scores[best], ids[best]

    def results(self) -> pa.RecordBatch:
        query, rank = np.nonzero(self.scores)
        return pa.record_batch({"query_id": pa.array(self.queries.ids[query]), "id": pa.array(self.found[query, rank]), "score": pa.array(self.scores[query, rank])})


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges whose sizes add up to about ``most``, one element at least."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, most + (ends[first - 1] if first else 0), "right")))
        yield first, last
        first = last


def ranked_search(index: DataFrame, queries: DataFrame, k: int = 20, key: str = "item_id", text: str = "text") -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` documents of ``index`` that score highest.

    ``index`` is a written :func:`lexical_index`. A term is a run of letters, digits and
    characters beyond ASCII, A-Z taken as a-z; a query's repeated terms count repeatedly.
    Rare terms weigh more, and a term's further occurrences add less and less, the sooner
    so in short documents; all scores are whole numbers. Only scores above 0 are returned,
    equal ones in order of ascending ids.

    Queries without a key or a term find nothing, repeated rows count once, and different
    texts of one key are searched as one. Documents with repeated ids are ranked one by one.
    The index is read twice for each ``BLOCK_TERMS`` terms of the queries.
    """
    spark = index.sparkSession
    small_batches(spark)
    documents, total_length = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    said = queries.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL").distinct()
    whole = said.groupBy("id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    asked = freeze(lexical_index(whole, "id").select("id", "terms", "counts"), "search_queries")
    blocks = ceil((asked.agg(F.sum(F.octet_length("terms"))).first()[0] or 0) / 8 / BLOCK_TERMS)

    best = spark.createDataFrame([], "query_id long, id long, score long")
    for block in range(blocks if documents else 0):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        if rows:
            best = best.unionByName(search_block(index, read_queries(rows), documents, total_length, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def search_block(index: DataFrame, queries: Queries, documents: int, total_length: int, k: int) -> DataFrame:
    """Each task's k best documents for a block of queries."""
    context = index.sparkSession.sparkContext
    known = context.broadcast(queries.terms)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value), np.int64)
        for batch in batches:
            total += np.bincount(found_terms(known.value, unpacked(batch.column("terms"), np.uint64)[0])[1], minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(held), "documents": pa.array(total[held])})

    held = index.select("terms").mapInArrow(holders, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    weights = np.zeros(len(queries.terms), np.int64)
    for term, count in held.collect():
        weights[term] = floor(1000 * log((2 * documents + 2) / (2 * count + 1)))
    plan = context.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*plan.value, documents, total_length, k)
        rows = max(1, BLOCK_CELLS // max(PLACES, len(plan.value[0].terms), len(plan.value[0].ids)))
        for batch in portions(batches):
            for start in range(0, batch.num_rows, rows):
                searcher.add(batch.slice(start, rows))
        yield searcher.results()

    return index.mapInArrow(search, "query_id long, id long, score long")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    index = freeze(lexical_index(read_table(spark, root, "documents")), "lexical_index")
    found = ranked_search(index, read_table(spark, root, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
