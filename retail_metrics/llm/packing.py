"""Packing token sequences to a fixed length and a steady mixture of sources.

Documents wait in one queue per source. Each round grants every source credit
in proportion to its weight, and a source sends a quantum of tokens whenever its
credit covers one; what is left over is carried on. The moment a quantum is sent
follows from its place in the queue alone, so a distributed sort yields the
order that serving the queues one by one would give, across all windows and
partitions. The sorted stream is cut into full windows; only the last one can
be short.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.llm.running import with_running_start
from retail_metrics.llm.subwords import encoder, tokenizer_file
from retail_metrics.llm.tables import freeze, read_table, small_batches
from retail_metrics.llm.words import portions, string_bytes

WINDOW, QUANTUM, END_ID = 2048, 256, 1


def tokenize(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", source: str = "source", end_id: int = END_ID) -> DataFrame:
    """One row per document with its ids as little-endian bytes (two each if the vocabulary allows), an end id last.

    A null text gives the end id alone; null sources share the queue ``''``.
    ``row`` tells documents apart even where ids repeat. The result is written,
    since tokenizing is the costly part.
    """
    small_batches(docs.sparkSession)

    def encode(batches):
        words = encoder(path)
        kind = np.uint16 if words.size <= 1 << 16 else np.uint32
        for batch in portions(batches):
            data, offsets = string_bytes(batch.column("text"))
            for first, end, ids, places in words.encode_batch(data, offsets, control=True):
                places = places + np.arange(end - first + 1)
                joined = np.full(int(places[-1]), end_id, kind)
                inner = np.ones(len(joined), bool)
                inner[places[1:] - 1] = False
                joined[inner] = ids
                width = joined.itemsize
                stored = pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer((places * width).astype(np.int32)), pa.py_buffer(joined)])
                yield pa.record_batch([batch.column("doc")[first:end], batch.column("source")[first:end], pa.array(np.diff(places)), stored], names=["doc", "source", "tokens", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.col(text).alias("text"))
    return freeze(found.mapInArrow(encode, f"doc {kind}, source string, tokens long, ids binary").withColumn("row", F.monotonically_increasing_id()), "tokens")


def plan_pieces(queued: DataFrame, weights: dict[str, float] | None = None, window: int = WINDOW, quantum: int = QUANTUM) -> DataFrame:
    """Cut documents (``row``, ``source``, ``tokens``) into pieces of windows.

    Returns row, start (place in the document), length, sequence_id and offset.
    Without ``weights`` each source counts by its share of all tokens, so all
    queues last to the end; with weights, a queue that runs dry leaves its share
    to the others, and unlisted sources weigh nothing extra: their share of tokens.
    """
    totals = queued.groupBy("source").agg(F.sum("tokens").cast("double").alias("weight"))
    if weights:
        every = totals.agg(F.sum("weight")).first()[0] or 1.0
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        totals = totals.withColumn("weight", F.coalesce(F.try_element_at(given, F.col("source")) * every, F.col("weight")))
    waiting = with_running_start(queued.select("row", "source", "tokens"), ["source", "row"], "tokens", "queued", "queues", within="source")
    step = F.explode(F.sequence(F.floor(F.col("queued") / quantum), F.floor((F.col("queued") + F.col("tokens") - 1) / quantum)))
    # Equal sources start with different credit, or they would all send in the same round.
    credit = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    cut = waiting.join(totals, "source").withColumn("step", step)
    begin = F.greatest(F.col("step") * quantum, F.col("queued"))
    sent = cut.select(
        ((F.col("step") + credit) / F.col("weight")).alias("turn"),
        "source",
        "row",
        (begin - F.col("queued")).alias("start"),
        (F.least((F.col("step") + 1) * quantum, F.col("queued") + F.col("tokens")) - begin).alias("length"),
    )
    placed = with_running_start(sent, ["turn", "source", "row", "start"], "length", "place", "stream")
    last = F.floor((F.col("place") + F.col("length") - 1) / window)
    parts = placed.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("place") / window), last)))
    begin = F.greatest(F.col("sequence_id") * window, F.col("place"))
    return parts.select(
        "row",
        (F.col("start") + begin - F.col("place")).alias("start"),
        (F.least((F.col("sequence_id") + 1) * window, F.col("place") + F.col("length")) - begin).alias("length"),
        "sequence_id",
        (begin % window).alias("offset"),
    )


def pack(
    docs: DataFrame,
    path: str,
    weights: dict[str, float] | None = None,
    window: int = WINDOW,
    quantum: int = QUANTUM,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences and their ids.

    Every id of every document lies in exactly one piece. An empty table gives no
    pieces, and other columns of ``docs`` are left out.
    """
    tokens = tokenize(docs, path, key, text, source)
    pieces = plan_pieces(tokens, weights, window, quantum)
    by_row = pieces.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("pieces"))
    width = 2 if encoder(path).size <= 1 << 16 else 4

    def slice_ids(batches):
        for batch in portions(batches):
            pieces = batch.column("pieces")
            counts = np.diff(pieces.offsets.to_numpy())
            of = np.repeat(np.arange(len(counts)), counts)
            flat = {name: pieces.flatten().field(i).to_numpy() for i, name in enumerate(("start", "length", "sequence_id", "offset"))}
            ids = [np.frombuffer(x.as_buffer(), f"<u{width}").astype("<u4") for x in batch.column("ids")]
            cut = [ids[i][a : a + n] for i, a, n in zip(of, flat["start"], flat["length"], strict=True)]
            yield pa.record_batch(
                {
                    key: batch.column("doc").take(pa.array(of)),
                    **{name: pa.array(flat[name]) for name in ("start", "length")},
                    "ids_crc32": pa.array([zlib.crc32(x) for x in cut], pa.int64()),
                    "doc_tokens": batch.column("tokens").take(pa.array(of)),
                    **{name: pa.array(flat[name]) for name in ("sequence_id", "offset")},
                }
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return tokens.join(by_row, "row").select("doc", "tokens", "ids", "pieces").mapInArrow(slice_ids, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, sources in proportion to their size."""
    return pack(read_table(spark, root, "documents"), tokenizer_file())
