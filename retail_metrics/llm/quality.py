"""Text quality as a generalised additive model with pairwise interactions.

Each text is reduced to a few measures of form. Boosting visits the measures in
turn and adds a shallow tree over one measure's bins at a time, so the trees of
a measure sum to one lookup table; the most useful pairs then get a table over
both. Scoring adds up table entries, so each part of a score can be read off.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.llm.tables import drawn, read_table, remainder, small_batches
from retail_metrics.llm.words import portions, range_hashes, split_words, string_bytes, text_slices

MEASURES = (
    "log_bytes", "log_words", "word_length", "upper_share", "digit_share", "mark_share", "stop_share", "beyond_ascii_share",
    "marked_word_share", "distinct_word_share", "top_word_share", "distinct_line_share", "line_length",
)  # fmt: off
SAMPLE_ROWS = 20_000
BINS = 32

_CLASSES = np.zeros((5, 256), np.uint8)
_CLASSES[0, 65:91] = 1  # upper case
_CLASSES[1, 48:58] = 1  # digits
_CLASSES[2, [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:?!'\"-"]] = 1  # marks rare in prose
_CLASSES[3, [ord(c) for c in ".,;:?!"]] = 1  # punctuation of prose
_CLASSES[4, 128:] = 1  # bytes of characters beyond ASCII


def repetition(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the number of distinct hashes and how often the commonest one occurs."""
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(offsets))
    keys = np.sort((owner << np.uint64(40)) | (hashes >> np.uint64(24)))
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    runs = np.diff(np.append(starts, len(keys)))
    of = (keys[starts] >> np.uint64(40)).astype(int)
    most = np.zeros(texts)
    np.maximum.at(most, of, runs)
    return np.bincount(of, minlength=texts), most


def text_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``MEASURES`` per text; an empty text gives zeros."""
    size = np.diff(offsets)
    words = split_words(data, offsets, lower=True)
    count = words.counts
    totals = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])
    upper, digits, marks, stops, beyond = (totals(kind[data]) for kind in _CLASSES)
    last = data[words.ends - 1] if len(words.ends) else np.zeros(0, np.uint8)
    marked = np.diff(np.concatenate([[0], np.cumsum((_CLASSES[2] | (np.arange(256) == 33))[last], dtype=np.int64)])[words.offsets])
    distinct, top = repetition(words.hashes, words.offsets)
    breaks = np.flatnonzero(data == 10)
    edges = np.unique(np.concatenate([breaks + 1, offsets[:-1][size > 0]])).astype(np.int64)
    edges = edges[edges < len(data)]
    line_offsets = np.searchsorted(edges, offsets)
    lines = np.diff(line_offsets)
    kinds, _ = repetition(range_hashes(data.astype(np.uint64) + np.uint64(1), edges, np.append(edges[1:], len(data))), line_offsets)
    some, n, rows = np.maximum(1, size), np.maximum(1, count), np.maximum(1, lines)
    return np.stack(
        [np.log1p(size), np.log1p(count), size / n, upper / some, digits / some, marks / some, stops / some, beyond / some,
         marked / n, distinct / n, top / n, kinds / rows, size / rows], axis=1,
    ).astype(np.float32)  # fmt: off


def _tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Newton steps of a small tree over consecutive bins, split greedily by gain."""
    gain = lambda a, b: slope[a:b].sum() ** 2 / (weight[a:b].sum() + 1)
    parts = [(0, len(slope))]
    while len(parts) < leaves:
        s, w = np.concatenate([[0], slope.cumsum()]), np.concatenate([[0], weight.cumsum()])
        best = (1e-9, None, None)
        for a, b in parts:
            if b - a > 1:
                cut = np.arange(a + 1, b)
                gains = (s[cut] - s[a]) ** 2 / (w[cut] - w[a] + 1) + (s[b] - s[cut]) ** 2 / (w[b] - w[cut] + 1) - gain(a, b)
                if gains.max() > best[0]:
                    best = (gains.max(), (a, b), int(cut[gains.argmax()]))
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    step = np.zeros(len(slope))
    for a, b in parts:
        step[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1)
    return step


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best cut of a two-measure table into four rectangles."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    low = lambda t: t[:-1, :-1]
    quarters = lambda t: (low(t), t[:-1, -1:] - low(t), t[-1:, :-1] - low(t), t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + low(t))
    gains = sum(a**2 / (b + 1) for a, b in zip(quarters(s), quarters(w), strict=True))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    step = np.zeros_like(slope)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for columns in (slice(0, j + 1), slice(j + 1, None)):
            step[rows, columns] = slope[rows, columns].sum() / (weight[rows, columns].sum() + 1)
    return float(gains.max()), step


@dataclass
class AdditiveModel:
    base: float
    cuts: list[np.ndarray]
    tables: np.ndarray  # measure, bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair, bin of the first, bin of the second measure

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cut, column, "right") for cut, column in zip(self.cuts, x.T, strict=True)])

    def logits(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.base)
        for table, own in zip(self.tables, bins, strict=True):
            total += table[own]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[a], bins[b]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.bins(x)), -30, 30)))

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, rounds: int = 120, pair_count: int = 6, rate: float = 0.15) -> AdditiveModel:
        """Boost single measures in cycles, then the pairs that explain most of what is left.

        Without rows of both classes every text gets the smoothed share of class 1.
        """
        share = (y.sum() + 0.5) / (len(y) + 1)
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
        model = AdditiveModel(float(np.log(share / (1 - share))), cuts, np.zeros((x.shape[1], BINS)), [], np.zeros((0, BINS, BINS)))
        if len(np.unique(y)) < 2:
            return model
        bins = model.bins(x)
        logits = np.full(len(y), model.base)

        def pulls(cells, size):
            p = 1 / (1 + np.exp(-logits))
            return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

        for _ in range(rounds):
            for m in range(len(bins)):
                step = rate * _tree(*pulls(bins[m], BINS))
                model.tables[m] += step
                logits += step[bins[m]]
        cells = {pair: bins[pair[0]] * BINS + bins[pair[1]] for pair in combinations(range(len(bins)), 2)}
        square = lambda pair: _quadrants(*(v.reshape(BINS, BINS) for v in pulls(cells[pair], BINS * BINS)))
        model.pairs = sorted(cells, key=lambda pair: -square(pair)[0])[:pair_count]
        model.pair_tables = np.zeros((len(model.pairs), BINS, BINS))
        for _ in range(rounds // 3):
            for k, pair in enumerate(model.pairs):
                step = rate * square(pair)[1]
                model.pair_tables[k] += step
                logits += step.ravel()[cells[pair]]
        return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on about ``rows`` labelled texts, drawn by a hash of the key; null labels and keys teach nothing."""
    small_batches(docs.sparkSession)
    usable = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    sample = usable.where(drawn("key", min(1.0, rows / max(1, usable.count()))))
    # About ``rows`` small rows, whatever the size of the tables.
    drawn_texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key").select("text", "label")

    def measure(batches):
        for batch in portions(batches):
            data, offsets = string_bytes(batch.column("text"))
            for first, end, piece, bounds in text_slices(data, offsets):
                x = text_measures(piece, bounds)
                yield pa.record_batch({"label": batch.column("label")[first:end], "x": pa.array(x.tolist(), pa.list_(pa.float32()))})

    found = drawn_texts.mapInArrow(measure, "label double, x array<float>").toArrow()
    x = np.array(found["x"].to_pylist(), np.float32).reshape(-1, len(MEASURES))
    return AdditiveModel.fit(x, found["label"].to_numpy())


def with_quality(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1); null counts as an empty text, an earlier column of that name is replaced."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few lookup tables

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = string_bytes(texts)
        parts = [shared.value.score(text_measures(piece, bounds)) for _, _, piece, bounds in text_slices(data, offsets)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn("quality_score", score(F.col(text)))


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document and whether it reaches ``threshold``.

    A fifth of the documents, by a hash of their id, is held out from learning.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    model = fit_quality_model(docs, read_table(spark, root, "labels").where(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= threshold).cast("int").alias("predicted")
    )
