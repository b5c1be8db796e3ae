"""Language identification in two steps: the language family, then the language.

Texts become square-rooted frequencies of hashed letter trigrams. A linear
support vector machine per family, against all others, picks the family;
inside it one machine per pair of languages votes. Related languages are thus
told apart by features that only need to separate them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_metrics.llm.tables import drawn, read_table, remainder, small_batches
from retail_metrics.llm.words import portions, string_bytes, text_slices

# Language codes by family; a code not listed here is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
UNDETERMINED = "und"
FEATURES = 4096
SAMPLE_PER_LANGUAGE = 500

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def trigram_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: square roots of hashed trigram frequencies (unit length)."""
    letters = _FOLD[data]
    capital = np.zeros(len(data), bool)  # accented Latin capitals, C3 80 to C3 9E in UTF-8
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    letters[capital] += 32
    before = np.concatenate([[32], letters[:-1]]).astype(np.uint32)[: len(data)]
    after = np.concatenate([letters[1:], [32]]).astype(np.uint32)[: len(data)]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled] = 32
    after[offsets[1:][np.diff(offsets) > 0] - 1] = 32
    code = (before * np.uint32(0x9E3779B1) + letters * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    rows = len(offsets) - 1
    cell = np.repeat(np.arange(rows) * FEATURES, np.diff(offsets)) + code
    counts = np.bincount(cell[letters != 32], minlength=rows * FEATURES).reshape(rows, FEATURES).astype(np.float32)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, classes weighted equally."""
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights = np.zeros(x.shape[1] + 1, np.float32)
    ahead, momentum = weights.copy(), 1.0
    for _ in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead[:-1] + ahead[-1])) * sign * share
        slope = np.append(-2 * (slack @ x), -2 * slack.sum()) + penalty * ahead
        stepped = (ahead - slope / 4.1).astype(np.float32)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = stepped + np.float32((momentum - 1) / faster) * (stepped - weights)
        weights, momentum = stepped, faster
    return weights


@dataclass
class LanguageModel:
    families: list[list[str]]
    family_weights: np.ndarray
    pairs: list[tuple[int, int, int]]  # family, place of the first and of the second language in it
    pair_weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, langs: list[str]) -> LanguageModel:
        family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
        groups: dict[str, list[str]] = {}
        for lang in sorted(set(langs)):
            groups.setdefault(family_of.get(lang, lang), []).append(lang)
        families, labels = list(groups.values()), np.array(langs, dtype=object)
        machines = [fit_machine(x, np.isin(labels, group)) for group in families] if len(families) > 1 else []
        pairs, pair_machines = [], []
        for f, group in enumerate(families):
            for a, b in combinations(range(len(group)), 2):
                rows = (labels == group[a]) | (labels == group[b])
                pairs.append((f, a, b))
                pair_machines.append(fit_machine(x[rows], labels[rows] == group[a]))
        stack = lambda parts: np.stack(parts, axis=1) if parts else np.zeros((x.shape[1] + 1, 0), np.float32)
        return LanguageModel(families, stack(machines), pairs, stack(pair_machines))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence between 0 and 1 per row."""
        rows = len(x)
        if not self.families:
            return np.full(rows, UNDETERMINED, object), np.zeros(rows)
        chosen, sure = np.zeros(rows, int), np.ones(rows)
        if len(self.families) > 1:
            margins = (x @ self.family_weights[:-1] + self.family_weights[-1]).astype(float)
            chosen = margins.argmax(axis=1)
            spread = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
            sure = 1 / spread.sum(axis=1)
        votes = np.zeros((rows, max(map(len, self.families))))
        margins = (x @ self.pair_weights[:-1] + self.pair_weights[-1]).astype(float)
        for k, (family, a, b) in enumerate(self.pairs):
            first = 1 / (1 + np.exp(-4 * np.clip(margins[:, k], -50, 50)))
            here = chosen == family
            votes[here, a] += first[here]
            votes[here, b] += 1 - first[here]
        size = np.array([len(group) for group in self.families])[chosen]
        best = votes.argmax(axis=1)
        sure = sure * np.where(size > 1, votes.max(axis=1) / np.maximum(1, size - 1), 1)
        return np.array([self.families[f][b] for f, b in zip(chosen, best, strict=True)], object), np.clip(sure, 0, 1)


def fit_language_model(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language, drawn by a hash of the key.

    Rows with a null key, language or text, or a text without a letter, teach nothing.
    """
    small_batches(labelled.sparkSession)
    usable = labelled.where(F.col(lang).isNotNull() & F.col(key).isNotNull())
    sizes = dict(usable.groupBy(lang).count().collect())
    share = F.lit(0.0)
    for code, count in sizes.items():
        share = F.when(F.col(lang) == code, min(1.0, per_language / count)).otherwise(share)

    def features(batches):
        for batch in portions(batches):
            data, offsets = string_bytes(batch.column("text"))
            for first, end, piece, bounds in text_slices(data, offsets):
                x = trigram_features(piece, bounds).astype(np.float16)
                yield pa.record_batch({"lang": batch.column("lang")[first:end], "x": pa.array([row.tobytes() for row in x], pa.binary())})

    sample = usable.where(drawn(key, share) & F.col(text).rlike(r"\p{L}")).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = sample.mapInArrow(features, "lang string, x binary").toArrow()
    x = np.zeros((rows.num_rows, FEATURES), np.float32)
    for i, stored in enumerate(rows["x"]):
        x[i] = np.frombuffer(stored.as_buffer(), np.float16)
    return LanguageModel.fit(x, rows["lang"].to_pylist())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``; earlier columns of those names are replaced.

    A null text or one without any letter gets ``und`` and 0.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # size is fixed by the languages, not by the rows

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [np.zeros(0, object)], [np.zeros(0)]
        data, offsets = string_bytes(texts)
        for _, _, piece, bounds in text_slices(data, offsets):
            found = shared.value.predict(trigram_features(piece, bounds))
            langs.append(found[0])
            scores.append(found[1])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(langs), pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("lang_pred", predict(F.col(text)))
    return found.withColumn("lang_score", F.when(lettered, F.col("lang_pred.score")).otherwise(0.0)).withColumn(
        "lang_pred", F.when(lettered, F.col("lang_pred.lang")).otherwise(UNDETERMINED)
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document.

    A fifth of the documents, by a hash of their id, is held out from learning,
    so accuracy can be measured on them.
    """
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
