"""Removing long passages that already occur in an earlier document.

A passage counts from ``window`` words on, and the document with the smallest
key keeps it. The work is spread by what documents share:

1. Every window is represented by the smallest hash of the short word runs in
   it, its anchor. Equal windows have equal anchors, so only documents that
   share an anchor can share a window.
2. The first document with an anchor becomes a reference for all later ones
   that have it. It is indexed by a suffix automaton, through which those
   documents are streamed; the matching length at each word tells which windows
   the reference contains. Each automaton goes only to the tasks that need it.
3. A window with a shared anchor that its reference lacks can still have a
   first occurrence in a third document. These few windows are compared by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.llm.subwords import spans
from retail_metrics.llm.tables import freeze, read_table, small_batches
from retail_metrics.llm.words import Words, gram_hashes, mix, portions, range_hashes, split_words, string_bytes, text_slices

WINDOW, RUN = 50, 10


class SuffixAutomaton:
    """All word sequences that occur in one reference text."""

    def __init__(self, words: list[int]) -> None:
        edges, link, size = [{}], [-1], [0]
        last = 0
        for word in words:
            new = len(edges)
            edges.append({})
            link.append(0)
            size.append(size[last] + 1)
            at = last
            while at >= 0 and word not in edges[at]:
                edges[at][word] = new
                at = link[at]
            if at >= 0:
                after = edges[at][word]
                if size[at] + 1 == size[after]:
                    link[new] = after
                else:
                    split = len(edges)
                    edges.append(edges[after].copy())
                    link.append(link[after])
                    size.append(size[at] + 1)
                    link[after] = link[new] = split
                    while at >= 0 and edges[at].get(word) == after:
                        edges[at][word] = split
                        at = link[at]
            last = new
        self.edges, self.link, self.size = edges, link, size

    def windows(self, words: list[int], window: int) -> list[int]:
        """Starts of the windows of ``words`` that occur in the reference."""
        edges, link, size = self.edges, self.link, self.size
        state = length = 0
        found = []
        for i, word in enumerate(words):
            after = edges[state].get(word)
            while after is None and state:
                state = link[state]
                length = size[state]
                after = edges[state].get(word)
            if after is not None:
                state = after
                length += 1
                if length >= window:
                    found.append(i - window + 1)
        return found


def window_anchors(words: Words, window: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Window starts (word numbers in the batch) and the anchor of each window."""
    smallest = gram_hashes(words.hashes, run)
    width, have = window - run + 1, 1
    while have < width and len(smallest):
        step = min(have, width - have)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        have += step
    room = np.maximum(0, words.counts - window + 1)
    starts = spans(words.offsets[:-1], room)
    return starts, smallest[starts] if len(starts) else np.zeros(0, np.uint64)


def shared_anchors(docs: DataFrame, window: int, run: int) -> DataFrame:
    """(key, owner, anchors) for each document and earlier document it shares anchors with."""

    def find(batches):
        for batch in portions(batches):
            data, offsets = string_bytes(batch.column("text"))
            for first, end, piece, bounds in text_slices(data, offsets):
                words = split_words(piece, bounds)
                starts, anchors = window_anchors(words, window, run)
                changed = np.ones(len(starts), bool)
                changed[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
                of = np.searchsorted(words.offsets, starts[changed], "right") - 1
                yield pa.record_batch({"key": batch.column("key")[first:end].take(pa.array(of)), "anchor": pa.array(anchors[changed].view(np.int64))})

    found = freeze(docs.mapInArrow(find, "key long, anchor long"), "anchors")
    owners = found.groupBy("anchor").agg(F.min("key").alias("owner"), F.max("key").alias("last")).where("owner < last").drop("last")
    return found.join(owners, "anchor").where("owner < key").groupBy("key", "owner").agg(F.collect_set("anchor").alias("anchors"))


def match_references(docs: DataFrame, shared: DataFrame, window: int, run: int) -> DataFrame:
    """Per document and reference: ``found`` window starts, and the ``open`` windows its reference doesn't settle."""

    def match(batches):
        indexed, automaton = None, None
        for batch in portions(batches):
            texts = split_words(*string_bytes(batch.column("text")))
            references = split_words(*string_bytes(batch.column("owner_text")))
            owners = list(zip(batch.column("owner").to_pylist(), batch.column("owner_sum").to_pylist(), strict=True))
            starts, anchors = window_anchors(texts, window, run)
            bounds = np.searchsorted(starts, texts.offsets)
            found, left = [], []
            for i, asked in enumerate(batch.column("anchors")):
                a, z = texts.offsets[i], texts.offsets[i + 1]
                if owners[i] != indexed:
                    indexed = owners[i]
                    automaton = SuffixAutomaton(references.hashes[references.offsets[i] : references.offsets[i + 1]].tolist())
                found.append(np.array(automaton.windows(texts.hashes[a:z].tolist(), window), np.int64))
                due = np.isin(anchors[bounds[i] : bounds[i + 1]], asked.values.to_numpy().view(np.uint64))
                due[found[-1]] = False
                left.append(np.flatnonzero(due))
            places = np.concatenate(left) + np.repeat(texts.offsets[:-1], [len(x) for x in left])
            hashes = [range_hashes(codes, places, places + window).view(np.int64) for codes in (texts.hashes, mix(texts.hashes))]
            rows = pa.StructArray.from_arrays([pa.array(x) for x in (*hashes, np.concatenate(left).astype(np.int32))], ["a", "b", "start"])
            lists = lambda parts, values: pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), values)
            yield pa.record_batch(
                {"key": batch.column("key"), "sum": batch.column("sum"), "found": lists(found, pa.array(np.concatenate(found).astype(np.int32))), "open": lists(left, rows)}
            )

    references = docs.select(F.col("key").alias("owner"), F.col("text").alias("owner_text"), F.col("sum").alias("owner_sum"))
    pairs = shared.join(docs, "key").join(references, "owner").select("key", "sum", "text", "owner", "owner_sum", "owner_text", "anchors")
    return freeze(pairs.mapInArrow(match, "key long, sum long, found array<int>, open array<struct<a: long, b: long, start: int>>"), "matches")


def repeated_windows(docs: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """(key, sum, starts): where documents (key, sum, text) hold windows that an earlier one also has."""
    found = match_references(docs, shared_anchors(docs, window, run), window, run)
    opened = found.select("key", "sum", F.inline("open"))
    first = opened.groupBy("a", "b").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").drop("last")
    settled = opened.join(first, ["a", "b"]).where("first < key").groupBy("key", "sum").agg(F.collect_set("start").alias("starts"))
    starts = found.select("key", "sum", F.col("found").alias("starts")).unionByName(settled)
    return starts.groupBy("key", "sum").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"))


def cut_windows(window: int):
    """A function of (texts, window starts): the text left, the words there were, and the words removed."""

    @F.arrow_udf("struct<text: string, words: long, removed: long>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        kept, counts, removed = [], [], []
        data, offsets = string_bytes(texts)
        for first, end, piece, bounds in text_slices(data, offsets):
            words = split_words(piece, bounds)
            for i in range(end - first):
                a, z = words.offsets[i], words.offsets[i + 1]
                own, cuts = starts[first + i], [bounds[i], bounds[i + 1]]
                gone = np.zeros(0, bool)
                if own.is_valid and len(own.values):
                    change = np.zeros(z - a + 1, np.int64)
                    change[own.values.to_numpy()] += 1
                    change[own.values.to_numpy() + window] -= 1
                    gone = np.cumsum(change)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    cuts[1:1] = np.append(words.starts[a:z], bounds[i + 1])[edges]
                kept.append(b"".join(piece[x:y].tobytes() for x, y in zip(cuts[::2], cuts[1::2], strict=True)).decode())
                counts.append(z - a)
                removed.append(int(gone.sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["text", "words", "removed"])

    return cut


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, run: int = RUN) -> DataFrame:
    """Add ``kept``: the ``text`` left, how many ``words`` there were, and how many were ``removed``.

    Every word is removed that lies in a run of ``window`` words also found in a
    document with a smaller (integer) key. White space between kept words stays.
    A null text counts as empty. Rows with a null key lose nothing and serve no
    other row as reference; rows with equal keys don't repeat one another. Other
    columns stay as they are, except an earlier ``kept``.
    """
    small_batches(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    named = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(content).alias("sum"), content.alias("text")).where("key IS NOT NULL")
    removals = repeated_windows(named, window, run).select(F.col("key").alias("_key"), F.col("sum").alias("_sum"), F.col("starts").alias("_starts"))
    joined = docs.join(removals, (F.col(key).cast("long") == F.col("_key")) & (F.xxhash64(content) == F.col("_sum")), "left")
    return joined.withColumn("kept", cut_windows(window)(content, F.col("_starts"))).drop("_key", "_sum", "_starts")


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 50 words or more that an earlier document has.

    The text left is given by the hash of its words joined by single spaces.
    """
    kept = without_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("kept.text", r"[\x20\x09-\x0D]+", " "))
    return kept.select(
        "doc_id", F.col("kept.words").alias("n_words"), F.col("kept.removed").alias("n_removed"), F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256")
    )
