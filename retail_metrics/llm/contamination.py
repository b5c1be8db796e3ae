"""Finding benchmark items in documents, reworded ones included.

Documents and items are cut into overlapping passages, weighted by TF-IDF. Items
are compared with passages about as long as themselves, as a short item would
hardly weigh in a long one. A passage whose weight lies mostly in words that no
item has can't resemble one and is left out at once. Passages close to an item
are found by cosine, both of the words themselves and in a latent space from a
randomised singular value decomposition of the passages that stay. These
candidates are confirmed by their longest common subsequence with the item; a
looser match also needs the item's answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.llm.subwords import spans
from retail_metrics.llm.tables import freeze, read_table, small_batches
from retail_metrics.llm.words import Words, portions, split_words, string_bytes, text_slices

PASSAGE, STRIDE = 32, 16
WIDTHS = np.array([8, 16, PASSAGE])  # of passages in documents; each overlaps the next by half
LATENT, SPARE = 64, 8
COSINE, SURE, LOOSE = 0.55, 0.75, 0.5
ITEMS_AT_ONCE = 2000
BUCKETS = 1 << 18  # for the frequencies of words that no item has

# Punctuation parts words here, so that it can change without hiding a passage.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def plain_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    return split_words(_PLAIN[data], offsets, lower=True)


def passages(counts: np.ndarray, width: int = PASSAGE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, end word) of the passages of texts with so many words."""
    stride = width // 2
    each = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - width) // stride)), 0)
    of = np.repeat(np.arange(len(counts)), each)
    first = (np.arange(len(of)) - np.repeat(np.cumsum(each) - each, each)) * stride
    return of, first, np.minimum(first + width, counts[of])


class Pattern:
    """A word sequence that texts are compared with."""

    def __init__(self, words: list[int]) -> None:
        places: dict[int, int] = {}
        for i, word in enumerate(words):
            places[word] = places.get(word, 0) | 1 << i
        self.length = len(words)
        self.words = np.array(sorted(places), np.uint64)
        self.places = [places[word] for word in sorted(places)]

    def common(self, text: np.ndarray, least: float = 0) -> int:
        """Length of the longest common subsequence with ``text``, by adding up bit rows; 0 if surely below ``least``."""
        if not self.length:
            return 0
        at = np.minimum(np.searchsorted(self.words, text), len(self.words) - 1)
        held = at[self.words[at] == text]
        if len(held) < least or len(np.unique(held)) + self.length - len(self.words) < least:
            return 0
        full = (1 << self.length) - 1
        row = full
        for word in held.tolist():
            if both := row & self.places[word]:
                row = (row + both | row - both) & full
        return self.length - row.bit_count()


@dataclass
class Items:
    """Benchmark passages: what each is compared with, and its vector over the vocabulary."""

    ids: list[int]
    patterns: list[Pattern]
    answers: list[Pattern]
    vocabulary: np.ndarray  # sorted word hashes
    terms: list[np.ndarray]
    widths: np.ndarray  # of the document passages that each is compared with

    @staticmethod
    def of(ids: list[int], texts: list[str]) -> Items:
        ends = [text.rstrip(" \t\r\n.!?\"')") for text in texts]
        last = [text[max(text.rfind(c) for c in ".!?\n") + 1 :] for text in ends]
        words, answers = (plain_words(*string_bytes(pa.array(t, pa.string()))) for t in (texts, last))
        lists = lambda w: [w.hashes[a:z].tolist() for a, z in zip(w.offsets[:-1], w.offsets[1:], strict=True)]
        vocabulary = np.unique(words.hashes)
        whole, answers = lists(words), lists(answers)
        of, first, end = passages(words.counts)
        cut = [whole[i][max(0, a - STRIDE) : z + STRIDE] for i, a, z in zip(of, first, end, strict=True)]
        terms = [np.searchsorted(vocabulary, np.array(whole[i][a:z], np.uint64)) for i, a, z in zip(of, first, end, strict=True)]
        widths = WIDTHS[np.searchsorted(WIDTHS[:-1] * 3 // 2, end - first)]
        return Items([ids[i] for i in of], [Pattern(c) for c in cut], [Pattern(answers[i]) for i in of], vocabulary, terms, widths)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary; other words share ``BUCKETS`` places after it."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary) + (hashes % np.uint64(BUCKETS)).astype(np.int64))


def document_frequencies(docs: DataFrame, items: Items) -> tuple[np.ndarray, int]:
    """In how many documents the words of each place occur, over all documents, and their number.

    Words that share a place count as one, so none is taken for rarer than it is.
    """
    size = len(items.vocabulary) + BUCKETS

    def count(batches):
        total, rows = np.zeros(size + 1, np.int64), 0
        for batch in portions(batches):
            for first, end, piece, bounds in text_slices(*string_bytes(batch.column("text"))):
                words = plain_words(piece, bounds)
                at = items.places(words.hashes)
                keys = np.unique(np.repeat(np.arange(end - first), words.counts) * size + at)
                total[:-1] += np.bincount(keys % size, minlength=size)
                rows += end - first
        total[-1] = rows
        yield pa.record_batch({"word": pa.array(np.flatnonzero(total)), "count": pa.array(total[total > 0])})

    sums = docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros(size + 1, np.int64)
    total[sums["word"].to_numpy()] = sums["count"].to_numpy()
    return total[:-1], int(total[-1])


def possible_passages(docs: DataFrame, items: Items, weights: np.ndarray) -> DataFrame:
    """Passages with enough weight in words of the items they are compared with to reach the least cosine.

    Each has its ``width``, its ``terms``, its full ``length`` as a vector and the ``words`` around it.
    """
    size, inner = len(items.vocabulary), {}
    for width in np.unique(items.widths).tolist():
        inner[width] = np.zeros(len(weights), bool)
        inner[width][np.concatenate([items.terms[i] for i in np.flatnonzero(items.widths == width)])] = True

    def find(batches):
        square = weights**2
        for batch in portions(batches):
            for first, end, piece, bounds in text_slices(*string_bytes(batch.column("text"))):
                words = plain_words(piece, bounds)
                at = items.places(words.hashes)
                squares = square[at]
                total = np.concatenate([[0], np.cumsum(squares)])
                terms = np.where(at < size, at, -1).astype(np.int32)
                for width, held in inner.items():
                    inside = np.concatenate([[0], np.cumsum(squares * held[at])])
                    of, start, stop = passages(words.counts, width)
                    a, z = start + words.offsets[of], stop + words.offsets[of]
                    own, whole = inside[z] - inside[a], total[z] - total[a]
                    keep = np.flatnonzero((own >= COSINE**2 * whole) & (own > 0))
                    of, a, z, length = of[keep], a[keep], z[keep], np.sqrt(whole[keep])
                    low, high = np.maximum(words.offsets[of], a - width), np.minimum(words.offsets[of + 1], z + width)
                    lists = lambda values, a, z: pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, z - a)), pa.int32()), pa.array(values[spans(a, z - a)]))
                    yield pa.record_batch(
                        {
                            "key": batch.column("key")[first:end].take(pa.array(of)),
                            "width": pa.array(np.full(len(of), width)),
                            "terms": lists(terms, a, z),
                            "length": pa.array(length),
                            "words": lists(words.hashes.view(np.int64), low, high),
                        }
                    )

    return freeze(docs.mapInArrow(find, "key long, width long, terms array<int>, length double, words array<long>"), "passages")


@dataclass
class Bags:
    """Terms of many passages in one array: passage i has those from starts[i] to starts[i + 1]."""

    terms: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of_lists(lists: list[np.ndarray]) -> Bags:
        return Bags(np.concatenate(lists), np.cumsum([0, *map(len, lists)]))

    @staticmethod
    def of_column(column: pa.ListArray) -> Bags:
        """Terms of the vocabulary only; others are negative."""
        terms, starts = column.flatten().to_numpy(), column.offsets.to_numpy()
        known = terms >= 0
        return Bags(terms[known], np.concatenate([[0], np.cumsum(known)])[starts - starts[0]])

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """Per passage, the sum of ``rows`` at its terms."""
        total, held = np.zeros((len(self.starts) - 1, rows.shape[1]), rows.dtype), np.diff(self.starts) > 0
        for a in range(0, len(total), 2048):
            own = np.flatnonzero(held[a : a + 2048]) + a
            if len(own):
                first = self.starts[own[0]]
                total[own] = np.add.reduceat(rows[self.terms[first : self.starts[own[-1] + 1]]], self.starts[own] - first)
        return total

    def lengths(self, weights: np.ndarray) -> np.ndarray:
        return np.sqrt(self.sums(weights[:, None] ** 2)[:, 0])


def project(bags: Bags, weights: np.ndarray, basis: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """Passages' TF-IDF vectors of length one, mapped by ``basis`` (word, direction)."""
    lengths = bags.lengths(weights) if lengths is None else lengths
    return bags.sums((weights[:, None] * basis).astype(np.float32)) / np.maximum(lengths, 1e-12)[:, None]


class WordCosines:
    """Cosines of passages with items by their words, from a list of items per word."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray) -> None:
        count, owner = len(items), np.repeat(np.arange(len(items)), [len(t) for t in items])
        held, times = np.unique(np.concatenate(items) * count + owner, return_counts=True)
        word, self.item = held // count, held % count
        value = times * weights[word]
        self.value = value * weights[word] / np.sqrt(np.bincount(self.item, value**2, count))[self.item]
        self.starts, self.count = np.searchsorted(word, np.arange(len(weights) + 1)), count

    def of(self, bags: Bags, lengths: np.ndarray) -> np.ndarray:
        found = np.zeros((len(lengths), self.count), np.float32)
        for start in range(0, len(lengths), 256):
            bounds = bags.starts[start : start + 257]
            flat, rows = bags.terms[bounds[0] : bounds[-1]], len(bounds) - 1
            sizes = self.starts[flat + 1] - self.starts[flat]
            at = spans(self.starts[flat], sizes)
            row = np.repeat(np.repeat(np.arange(rows) * self.count, np.diff(bounds)), sizes)
            found[start : start + 256] = np.bincount(row + self.item[at], self.value[at], rows * self.count).reshape(rows, -1)
        return found / lengths[:, None]


def latent_space(found: DataFrame, items: Items, weights: np.ndarray, seed: int = 5) -> np.ndarray:
    """Leading right singular vectors of all passages' TF-IDF rows, by a randomised range finder.

    Both passes add up small matrices per task; the items' own passages take part.
    """

    def summed(basis: np.ndarray, back: bool) -> np.ndarray:
        """A'(A basis), or (A basis)'(A basis), over all passages A."""

        def product(bags, lengths):
            lengths = bags.lengths(weights) if lengths is None else lengths
            y = project(bags, weights, basis, lengths)
            if not back:
                return (y.T @ y).astype(float)
            # The same sums the other way round: per term, over the passages that hold it.
            order = np.argsort(bags.terms, kind="stable")
            holders = np.repeat(np.arange(len(y)), np.diff(bags.starts))[order]
            by_term = Bags(holders, np.searchsorted(bags.terms[order], np.arange(len(weights) + 1)))
            return by_term.sums(y / np.maximum(lengths, 1e-12)[:, None]).astype(float) * weights[:, None]

        def partial(batches):
            total = 0
            for batch in portions(batches):
                if batch.num_rows:
                    total = total + product(Bags.of_column(batch.column("terms")), batch.column("length").to_numpy())
            if not np.isscalar(total):
                yield pa.record_batch({"row": pa.array(np.arange(len(total))), "v": pa.array(list(total), pa.list_(pa.float64()))})

        sums = [F.sum(F.col("v")[j]).alias(f"v{j}") for j in range(basis.shape[1])]
        rows = found.select("terms", "length").mapInArrow(partial, "row long, v array<double>").groupBy("row").agg(*sums).toArrow()
        total = product(Bags.of_lists(items.terms), None)
        if rows.num_rows:
            total[rows["row"].to_numpy()] += np.stack([rows[f"v{j}"].to_numpy() for j in range(basis.shape[1])], axis=1)
        return total

    start = np.random.default_rng(seed).normal(size=(len(weights), min(LATENT + SPARE, len(weights))))
    basis, _ = np.linalg.qr(summed(start, back=True))
    values, turn = np.linalg.eigh(summed(basis, back=False))
    return basis @ turn[:, np.argsort(-values)[:LATENT]]


def find_items(docs: DataFrame, items: Items) -> DataFrame:
    frequency, rows = document_frequencies(docs, items)
    weights = np.log((rows + 1) / (frequency + 1)) + 1e-3
    found = possible_passages(docs, items, weights)
    weights = weights[: len(items.vocabulary)]
    space = latent_space(found, items, weights)
    unit = lambda t: t / np.maximum(1e-12, np.linalg.norm(t, axis=1, keepdims=True))
    targets = unit(project(Bags.of_lists(items.terms), weights, space))
    groups = [(width, np.flatnonzero(items.widths == width)) for width in np.unique(items.widths)]
    groups = [(width, own, targets[own].T, WordCosines([items.terms[i] for i in own], weights)) for width, own in groups]

    def confirm(batches):
        for batch in portions(batches):
            keys, item, share = [], [], []
            widths, lengths, around = (batch.column(c) for c in ("width", "length", "words"))
            words, bounds = around.flatten().to_numpy().view(np.uint64), around.offsets.to_numpy()
            bounds, near = bounds - bounds[0], []
            for width, own, latent, by_words in groups:
                rows = np.flatnonzero(widths.to_numpy() == width)
                if len(rows):
                    terms, sizes = Bags.of_column(batch.column("terms").take(pa.array(rows))), lengths.to_numpy()[rows]
                    close = (unit(project(terms, weights, space, sizes)) @ latent >= COSINE) | (by_words.of(terms, sizes) >= COSINE)
                    near += [(rows[p], own[i]) for p, i in zip(*np.nonzero(close), strict=True)]
            for p, i in near:
                text, pattern, answer = words[bounds[p] : bounds[p + 1]], items.patterns[i], items.answers[i]
                part = pattern.common(text, LOOSE * pattern.length) / pattern.length
                if part >= SURE or part >= LOOSE and answer.length and answer.common(text) >= 0.8 * answer.length:
                    keys.append(batch.column("key")[p].as_py())
                    item.append(items.ids[i])
                    share.append(part)
            yield pa.record_batch({"key": pa.array(keys, pa.int64()), "item_id": pa.array(item, pa.int64()), "overlap": pa.array(share, pa.float64())})

    return found.mapInArrow(confirm, "key long, item_id long, overlap double")


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item_id, overlap): documents that hold a benchmark item, and how much of it at most.

    Keys and item ids are integers. Null texts and keys, and items without words,
    take no part; other columns are ignored. Items are searched for in sets of
    bounded size, so that what each task is sent stays small.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL AND text IS NOT NULL")
    asked = benchmark.select(F.col(item).cast("long").alias("id"), F.col(item_text).alias("text")).where(F.col("id").isNotNull() & F.col("text").rlike("[^\\x00-\\x2F:-@\\[-`{-\\x7F]"))
    sets = -(-asked.count() // ITEMS_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], "key long, item_id long, overlap double")
    for i in range(sets):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(sets)) == i).toArrow()
        if own.num_rows:
            found = found.unionByName(find_items(rows, Items.of(own["id"].to_pylist(), own["text"].to_pylist())))
    return found.groupBy("key", "item_id").agg(F.max("overlap").alias("overlap")).withColumnRenamed("key", key)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold an item of the benchmark, with the item and its share found."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
