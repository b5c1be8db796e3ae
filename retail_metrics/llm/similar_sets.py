"""Exact similarity join of documents by the Jaccard index of their word n-grams.

Sets that overlap by ``percent`` differ in a bounded number of elements, given
their sizes. Elements are hashed into segments, so many that the differences
can't touch them all: two similar sets agree on some segments. What is indexed
depends on the band of sizes, by estimated cost: subsets of segments, or
segments together with their neighbourhoods of one deletion. Sets that meet in
the index are then compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from functools import cache, partial, reduce
from itertools import combinations
from math import ceil, comb, exp, floor, inf, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.llm.components import connected_components
from retail_metrics.llm.tables import freeze, read_table, small_batches
from retail_metrics.llm.words import gram_hashes, mix, portions, range_hashes, split_words, string_bytes, text_slices

BLOCK_ELEMENTS = 200_000
TABLE_CELLS = 1 << 20
BUCKET_ENTRIES = 1_000_000
INDEXED_SETS = 64  # sets whose full index entries a task holds at once
ROUNDS = 2  # parts of the index that are shuffled one after the other, so that only one is on disk
WEAK = 1
EMPTY = 1  # empty segments a set may have on top of those that its differences can spoil


def word_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct word n-grams; a shorter text is one n-gram, one without words none."""
    words = split_words(data, offsets, lower=True)
    grams, sets = gram_hashes(words.hashes, size), []
    for a, z in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        if z - a >= size:
            sets.append(np.unique(grams[a : z - size + 1]))
        else:
            sets.append(range_hashes(words.hashes[a:z], np.zeros(1, int), np.full(1, z - a)) if z > a else np.zeros(0, np.uint64))
    return sets


def spared_segments(differences: int, size: float) -> float:
    """Segments needed so that some can agree on more than ``WEAK`` elements even if all weak ones are left out."""
    for segments in range(differences + 1, ceil(size) + 1):
        weak = segments * exp(-size / segments) * (1 + size / segments)
        if segments - differences - 1 >= weak + 2 * sqrt(weak):
            return segments
    return inf


@cache
def band_plan(band: int, percent: int) -> tuple[str, int, int, int]:
    """(what to index, segments, subset size, weak segments to spare) for sets of a size band and the one above.

    Costs count the entries per set, and the sets that would meet by chance
    because an entry stands for few elements.
    """
    ratio = 100 / percent
    low, middle = ratio**band, floor(ratio ** (band + 1) + 1e-6)
    differences = floor((100 - percent) / (100 + percent) * (middle + min(floor(middle * ratio + 1e-6), floor(ratio ** (band + 2) + 1e-6))) + 1e-6)
    if differences == 0:
        return "none", 0, 0, 0
    cost = lambda entries, elements: entries * (1 + 1000 * exp(-elements))
    segments = spared_segments(differences, low)
    options = [(segments, ("subsets", segments, 1, segments - differences - 1))]
    for k in (2, 3):
        segments = differences + k + EMPTY
        options.append((cost(comb(segments, k), k * low / segments), ("subsets", segments, k, 0)))
    parts = ceil((differences + 1) / 2) + 2 * EMPTY
    options.append((cost(parts + low, low / parts - 1), ("deletions", parts, 1, 0)))
    return min(options)[1]


@cache
def subsets(segments: int, k: int) -> np.ndarray:
    return np.array(list(combinations(range(segments), k)))


@cache
def entry_count(size: int, percent: int) -> int:
    """About how many entries a set of ``size`` elements gets."""
    band = floor(log(size) / log(100 / percent) + 1e-9) if size else 0
    plans = [band_plan(b, percent) for b in (band - 1, band) if b >= 0 and size]
    return sum({"none": 0, "subsets": comb(segments, k), "deletions": segments + size}[kind] for kind, segments, k, _ in plans)


def index_entries(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Hashes under which each set is indexed: any two similar, unequal sets share one."""
    found = []
    step = log(100 / percent)
    for own in sets:
        entries = []
        if len(own):
            band = floor(log(len(own)) / step + 1e-9)
            for b in (band - 1, band):
                kind, segments, k, spare = band_plan(b, percent) if b >= 0 else ("none", 0, 0, 0)
                if kind == "none":
                    continue
                of = (own % np.uint64(segments)).astype(np.int64)
                spread = mix(own)
                # Sums modulo 2**64 from two exact sums of 32-bit halves.
                halves = [np.bincount(of, part.astype(float), segments).astype(np.uint64) for part in (spread & np.uint64(0xFFFFFFFF), spread >> np.uint64(32))]
                sums = halves[0] + (halves[1] << np.uint64(32))
                place = np.arange(segments, dtype=np.uint64) + np.uint64((b + 1) << 32)
                # Empty segments say nothing: all sets with an entry of such segments alone would meet. Further segments
                # make up for leaving those entries out. The few sets with more empty ones still agree on others,
                # unless their differences happen to spoil every single one of those.
                held = np.bincount(of, minlength=segments)
                if kind == "deletions":
                    entries += [mix(sums + mix(place))[held > 0], mix(sums[of] - spread + mix(place)[of])[held[of] > 1]]
                elif k == 1:
                    # Similar sets agree on more than ``spare`` segments, so as many with hardly any elements can be left out.
                    weak = held <= WEAK
                    keys = mix(sums + mix(place))
                    entries.append(keys[~weak] if weak.sum() <= spare else keys)
                else:
                    keys = mix(sums + mix(place))
                    chosen = subsets(segments, k)
                    chosen = chosen[(held > 0)[chosen].any(axis=1)]
                    entries.append(mix(mix(keys)[chosen].sum(axis=1, dtype=np.uint64)))
        found.append(np.concatenate(entries) if entries else np.zeros(0, np.uint64))
    return found


def similar_within(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what similar pairs (one of ``left``, one of ``right``) connect, at most one per set."""
    sizes = np.array([len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)
    owner, element = owner[shared[element]], column[element[shared[element]]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common, width = np.zeros((len(left), len(right)), np.float32), max(64, TABLE_CELLS // max(1, len(sets)))
    for start in range(0, int(shared.sum()), width):
        a, z = np.searchsorted(element, [start, start + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[a:z], element[a:z] - start] = 1
        common += table[left] @ table[right].T
    alike = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
    label = np.arange(len(sets))
    first, second = (side[at] for side, at in zip((left, right), np.nonzero(alike), strict=True))
    while True:
        lower = label.copy()
        np.minimum.at(lower, first, label[second])
        np.minimum.at(lower, second, lower[first])
        lower = lower[lower]
        if (lower == label).all():
            return [(i, int(root)) for i, root in enumerate(label) if i != root]
        label = lower


def identified(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sizes, identifying hashes and elements of texts' sets."""
    sets = word_sets(data, offsets, size)
    counts = np.array([len(s) for s in sets])
    ends = np.cumsum(counts)
    return counts, range_hashes(mix(np.concatenate(sets)), ends - counts, ends), sets


def packed_entries(texts: pa.Array, size: int, percent: int, buckets: int, part: int) -> pa.RecordBatch | None:
    """The index entries of one of the ``ROUNDS`` parts, packed by bucket for `meetings`; None if there are none."""
    known, entries, marks, places, owners = np.zeros(0, np.uint64), [], [], [], []
    for _, _, piece, bounds in text_slices(*string_bytes(texts)):
        _, ids, sets = identified(piece, bounds, size)
        # Copies of a set need one entry per batch.
        new = np.setdiff1d(np.unique(ids, return_index=True)[1], np.flatnonzero(np.isin(ids, known)))
        before, known = len(known), np.concatenate([known, ids[new]])
        # A batch has many more entries than sets, so of each only what goes on is kept, in few bytes.
        for start in range(0, len(new), INDEXED_SETS):
            found = index_entries([sets[i] for i in new[start : start + INDEXED_SETS]], percent)
            owner = np.repeat(np.arange(before + start, before + start + len(found), dtype=np.uint32), [len(x) for x in found])
            found = np.concatenate(found)
            mark, bucket = np.divmod((found >> np.uint64(32)).astype(np.uint32), np.uint32(buckets))
            own = bucket % ROUNDS == part
            entries.append(found[own].astype(np.uint32))
            marks.append(mark[own].astype(np.uint8))
            places.append(bucket[own])
            owners.append(owner[own])
    if not any(map(len, entries)):
        return None
    bucket = np.concatenate(places)
    del places
    order = np.argsort(bucket, kind="stable").astype(np.uint32)
    bucket = bucket[order]
    entries, marks, owners = np.concatenate(entries)[order], np.concatenate(marks)[order], np.concatenate(owners)[order]
    del order
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    held = bucket[starts].astype(np.int64)
    del bucket
    packed = []
    for a, z in zip(starts, [*starts[1:], len(entries)], strict=True):
        first = np.flatnonzero(np.append(True, owners[a + 1 : z] != owners[a : z - 1]))
        packed.append((entries[a:z].tobytes(), marks[a:z].tobytes(), np.diff(first, append=z - a).astype(np.uint32).tobytes(), known[owners[a:z][first]].tobytes()))
    columns = dict(zip(("entries", "marks", "counts", "sets"), (pa.array(c, pa.binary()) for c in zip(*packed, strict=True)), strict=True))
    return pa.record_batch({"bucket": pa.array(held), **columns})


def meetings(rows: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Edges (a, b) that connect all sets sharing an index entry.

    Entries go to ``buckets`` by hash, so that each bucket's entries can be sorted in
    the memory of one task. A batch's entries for a bucket travel as 40 further bits of
    their hashes, set after set, with the number of entries of each set. Sets that meet by
    chance are told apart when they are compared, but must stay few: once there is about one
    for each class of similar sets, they chain most classes to one group. The index is larger
    than the texts, so it is made and shuffled in ``ROUNDS`` parts.
    """

    def index(batches, part):
        for batch in portions(batches):
            packed = packed_entries(batch.column("text"), size, percent, buckets, part)
            if packed is not None:
                yield packed

    def meet(batches):
        for batch in portions(batches):
            for packed in batch.column("packed"):
                parts = [[column.as_py() for column in packed.values.field(i)] for i in range(4)]
                entries = np.frombuffer(b"".join(parts[0]), np.uint32).astype(np.uint64) << np.uint64(8)
                entries |= np.frombuffer(b"".join(parts[1]), np.uint8)
                counts, sets = (np.frombuffer(b"".join(part), kind) for part, kind in zip(parts[2:], (np.uint32, np.int64), strict=True))
                owners = np.repeat(sets, counts)
                order = np.argsort(entries)
                entries, owners = entries[order], owners[order]
                starts = np.flatnonzero(np.concatenate([[True], entries[1:] != entries[:-1]]))
                least = np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.append(starts, len(entries))))
                edges = np.unique(np.stack([owners, least], axis=1)[owners != least], axis=0)
                yield pa.record_batch({"a": pa.array(edges[:, 0]), "b": pa.array(edges[:, 1])})

    met = []
    for part in range(min(ROUNDS, buckets)):
        indexed = rows.select("text").mapInArrow(partial(index, part=part), "bucket long, entries binary, marks binary, counts binary, sets binary")
        packed = indexed.groupBy("bucket").agg(F.collect_list(F.struct("entries", "marks", "counts", "sets")).alias("packed"))
        met.append(freeze(packed.select("packed").mapInArrow(meet, "a long, b long").distinct(), "meetings"))
    return reduce(DataFrame.unionByName, met)


def similarity_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """(key, n_shingles, component_id) for every row: the smallest key reachable over similar documents.

    Two documents are linked when ``100 * shared >= percent * union`` of their
    distinct ``size``-word n-grams, A-Z taken as a-z. Null and empty texts have
    no n-grams and no links; a null key stays null. Equal sets are
    compared once. Sets and n-grams are told apart by 64-bit hashes.
    """
    small_batches(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def describe(batches):
        for batch in portions(batches):
            for first, end, piece, bounds in text_slices(*string_bytes(batch.column("text"))):
                counts, ids, _ = identified(piece, bounds, size)
                entries = pa.array([entry_count(n, percent) for n in counts.tolist()], pa.int64())
                sizes = {"n_shingles": pa.array(counts), "entries": entries}
                yield pa.record_batch({"key": batch.column("key")[first:end], **sizes, "id": pa.array(ids.view(np.int64), mask=counts == 0)})

    described = freeze(rows.mapInArrow(describe, f"key {kind}, n_shingles long, entries long, id long"), "sets")
    entries = described.agg(F.coalesce(F.sum("entries"), F.lit(0))).first()[0]
    near = connected_components(meetings(rows, size, percent, buckets=1 + entries // BUCKET_ENTRIES), "near")
    groups = freeze(near.unionByName(near.select(F.col("root").alias("node"), "root").distinct()), "groups")

    # Groups are cut into blocks by size, and every two blocks of a group are compared.
    first = described.where("id IS NOT NULL").groupBy("id").agg(F.min("key").alias("key"), F.max("n_shingles").alias("size"))
    members = groups.join(first, F.col("node") == F.col("id")).select("root", "id", "key", "size")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    placed = members.join(blocks, "root").withColumn("own", F.pmod(F.hash("id"), F.col("blocks")))
    sent = placed.join(rows, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = sent.groupBy("root", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")).agg(
        F.collect_list(F.struct("id", "own", "text")).alias("members")
    )

    def compare(batches):
        for batch in portions(batches):
            a, b = [], []
            for q, members in zip(batch.column("q"), batch.column("members"), strict=True):
                ids, own, texts = (members.values.field(i) for i in range(3))
                sets, ids = word_sets(*string_bytes(texts), size), ids.to_numpy()
                later = own.to_numpy() == q.as_py()
                right = np.flatnonzero(later)
                left = right if later.all() else np.flatnonzero(~later)
                for i, root in similar_within(sets, left, right, percent):
                    a.append(ids[i])
                    b.append(ids[root])
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    classes = connected_components(pairs.select("q", "members").mapInArrow(compare, "a long, b long"), "links")
    labelled = described.join(classes, F.col("id") == F.col("node"), "left").select(
        "key", "n_shingles", F.coalesce("root", "id").alias("class")
    )
    smallest = labelled.where("class IS NOT NULL").groupBy("class").agg(F.min("key").alias("smallest"))
    return labelled.join(smallest, "class", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("smallest", "key").alias("component_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: three-word n-grams, similarity of 90 % or more."""
    return similarity_classes(read_table(spark, root, "documents"))
