"""Uniform random shuffle of a table into shards of exact sizes.

How many rows each input partition sends to each target is drawn first, as one
table of exact counts: a multivariate hypergeometric draw, as if all rows had
been shuffled and cut. Every task draws its own line of that table from shared
seeds, so the table is never held anywhere as a whole. A task then deals its
rows to the targets in random order, the rows are exchanged once, and each
target puts what it got in random order again. Targets are pieces of shards, so
a shard can be far larger than what one task can sort.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_metrics.llm.tables import read_table, small_batches

PIECE_ROWS = 10_000
WIDE = 10**9  # numpy draws from smaller populations only


def wide_draw(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Hypergeometric draw from a population of any size.

    Probabilities are followed from the mode outwards by their ratios; beyond 40
    standard deviations they are below what a double can add.
    """
    total = good + bad
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    deviation = (draws * (good / total) * (bad / total) * ((total - draws) / max(1, total - 1))) ** 0.5
    reach = int(40 * deviation) + 40
    up = np.arange(mode, min(high, mode + reach), dtype=float)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=float)
    rise = np.cumprod((good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1)))
    fall = np.cumprod(down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1)))
    weights = np.cumsum(np.concatenate([fall[::-1], [1.0], rise]))
    return mode - len(fall) + int(np.searchsorted(weights, rng.random() * weights[-1], "right"))


def good_drawn(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """How many of ``draws`` rows come from the first of two groups, for many pairs of groups."""
    wide = np.maximum(good, bad) >= WIDE
    out = rng.hypergeometric(np.where(wide, 0, good), np.where(wide, 0, bad), np.where(wide, 0, draws))
    for i in np.flatnonzero(wide):
        out[i] = wide_draw(rng, int(good[i]), int(bad[i]), int(draws[i]))
    return out


def deal(rng: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """Uniformly choose ``rows`` of all free places; how many lie in each target, ``room`` being their free places."""
    levels = [np.pad(room, (0, (1 << (len(room) - 1).bit_length()) - len(room)))]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
    drawn = np.array([rows])
    for level in levels[-2::-1]:
        first, second = level.reshape(-1, 2).T
        of_first = good_drawn(rng, first, second, drawn)
        drawn = np.stack([of_first, drawn - of_first], axis=1).ravel()
    return drawn[: len(room)]


def sent_by(partition: int, ends: np.ndarray, room: np.ndarray, seed: int) -> np.ndarray:
    """Rows that ``partition`` sends to each target; ``ends`` counts the rows up to and with each partition.

    The partitions are halved until one is left. A half's draw has its own seed,
    so all tasks that pass it agree, and the lines of all partitions add up to ``room``.
    """
    first, last = 0, len(ends)
    before = lambda i: int(ends[i - 1]) if i else 0
    while last - first > 1:
        middle = (first + last) // 2
        lower = deal(np.random.default_rng([seed, first, last]), room, before(middle) - before(first))
        if partition < middle:
            room, last = lower, middle
        else:
            room, first = room - lower, middle
    return room


def even_sizes(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)


def shard_rows(rows: DataFrame, shards: int, seed: int = 0, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``rows`` with ``shard`` (int, from 0) and ``slot`` (long, its place in the shard, gapless from 0).

    Every order of the rows is equally likely, and the sizes of shards differ by
    one at most. Nulls, empty texts and repeated rows are rows like others; an
    empty table stays empty, and with fewer rows than shards some stay empty.
    Columns of ``rows`` named ``shard`` or ``slot`` are replaced.

    The rows are read twice, first to count each partition. ``rows`` must
    therefore come from files without a shuffle between (write other tables
    first); a partition that changes in the meantime stops the job.
    """
    small_batches(rows.sparkSession)
    rows = rows.drop("shard", "slot")
    held = {r["part"]: r["count"] for r in rows.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    ends = np.cumsum([held.get(i, 0) for i in range(max(held, default=0) + 1)])
    sizes = even_sizes(int(ends[-1]), shards)
    pieces = [even_sizes(int(size), max(1, -(-int(size) // piece_rows))) for size in sizes]
    room = np.concatenate(pieces)
    shard_of = np.repeat(np.arange(shards, dtype=np.int32), [len(p) for p in pieces])
    start_of = np.concatenate([np.cumsum(p) - p for p in pieces])
    plan = rows.sparkSession.sparkContext.broadcast((ends, room, shard_of, start_of))

    def label(batches):
        ends, room, shard_of, start_of = plan.value
        part = TaskContext.get().partitionId()
        counts = sent_by(part, ends, room, seed) if part < len(ends) else np.zeros(len(room), int)
        rng = np.random.default_rng([seed, part])
        targets = rng.permutation(np.repeat(np.arange(len(room), dtype=np.int32), counts))
        done = 0
        for batch in batches:
            own = targets[done : done + batch.num_rows]
            done += batch.num_rows
            if len(own) < batch.num_rows:
                break
            order = rng.integers(-(1 << 63), 1 << 63, len(own))
            yield pa.record_batch({"row": batch.column("row"), "shard": pa.array(shard_of[own]), "start": pa.array(start_of[own]), "order": pa.array(order)})
        if done != len(targets):
            raise RuntimeError(f"partition {part} held {len(targets)} rows when counted, now another number")

    fields = [T.StructField("row", rows.schema), T.StructField("shard", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("order", T.LongType())]
    dealt = rows.select(F.struct("*").alias("row")).mapInArrow(label, T.StructType(fields))
    piece = Window.partitionBy("shard", "start").orderBy("order")
    placed = dealt.withColumn("slot", F.col("start") + F.row_number().over(piece) - 1)
    return placed.select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most, with size and checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    return shard_rows(read_table(spark, root, "documents"), 16).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
