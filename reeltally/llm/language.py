"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are the TF-IDF values of hashed n-grams. The weights are trained with FTRL-Proximal
(follow-the-regularised-leader) using L1 and L2 penalties (McMahan et al., "Ad click prediction",
2013). Probabilities are then calibrated with temperature scaling (Guo et al., "On calibration of
modern neural networks", 2017).
"""

import itertools
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, rlike, struct, when

from reeltally.llm import kernels, learning

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 18
_NUM_FEATURES = 1 << _HASH_BITS
_BATCH_ROWS = 32
_MIN_STEPS = 200
_CALIBRATION_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.05, 20, 121)


class _SparseVectors(NamedTuple):
    """L2-normalised sparse vectors in CSR layout, one per text. No vector is empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def logits(self, weights: np.ndarray) -> np.ndarray:
        terms = weights.take(self.features, axis=0) * self.values[:, None]
        return np.add.reduceat(terms, self.offsets[:-1], dtype=np.float64)


def _count_ngrams(texts: pa.Array) -> learning.SparseCounts:
    code_points, offsets = learning.to_normalized_code_points(texts)
    dtype = np.uint32 if len(texts) * _NUM_FEATURES <= 1 << 32 else np.uint64
    rows = np.repeat(np.arange(len(texts), dtype=dtype) << _HASH_BITS, np.diff(offsets))
    hashes = np.ones(len(code_points), np.uint32)
    flat_indices = []
    for shift in range(_MAX_NGRAM_LENGTH):
        num_ngrams = len(code_points) - shift
        hashes = (hashes[:num_ngrams] + code_points[shift:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        within_text = rows[:num_ngrams] == rows[shift:]
        flat_indices.append(
            (rows[:num_ngrams] | hashes >> 32 - _HASH_BITS)[within_text]
        )
    return learning.count_features(np.concatenate(flat_indices), _NUM_FEATURES)


def _vectors(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    counts = _count_ngrams(texts)
    offsets = counts.offsets(len(texts))
    values = (1 + np.log(counts.count, dtype=np.float32)) * idf[counts.feature]
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    return _SparseVectors(
        offsets, counts.feature.astype(np.int32), values / norms[counts.text]
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _has_letter(text: Column | str) -> Column:
    return coalesce(rlike(text, lit(r"\p{L}")), lit(False))


class _FtrlOptimizer:
    """FTRL-Proximal optimizer that derives weights in closed form from accumulated gradients."""

    _RATE, _SMOOTHING = 1.0, 0.5

    def __init__(self, num_classes: int, l1: float, l2: float):
        self._l1, self._l2 = l1, l2
        self._linear, self._squares = np.zeros(
            (2, _NUM_FEATURES, num_classes), np.float32
        )

    def weights(self, features: np.ndarray | slice) -> np.ndarray:
        linear = self._linear[features]
        curvature = (
            self._SMOOTHING + np.sqrt(self._squares[features])
        ) / self._RATE + self._l2
        return (np.clip(linear, -self._l1, self._l1) - linear) / curvature

    def learn(self, batch: _SparseVectors, labels: np.ndarray) -> None:
        active_features, inverse = np.unique(batch.features, return_inverse=True)
        weights = self.weights(active_features)
        errors = np.exp(_log_softmax(batch._replace(features=inverse).logits(weights)))
        errors[np.arange(len(labels)), labels] -= 1
        row_ids = kernels.offsets_to_parent_indices(batch.offsets)
        gradient = np.transpose(
            [np.bincount(inverse, e[row_ids] * batch.values) for e in errors.T]
        )
        old_squares = self._squares[active_features]
        self._squares[active_features] = new_squares = old_squares + gradient**2
        self._linear[active_features] += (
            gradient
            - (np.sqrt(new_squares) - np.sqrt(old_squares)) / self._RATE * weights
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the softmax temperature that maximises the likelihood of the labels.

    Label smoothing adds one pseudo-example spread uniformly over the classes. Without it, a
    perfectly classified sample would drive the temperature towards zero.
    """
    num_rows, num_classes = logits.shape
    targets = (num_rows * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_rows + 1
    )
    return float(
        max(_TEMPERATURES, key=lambda t: (targets * _log_softmax(logits / t)).sum())
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Trained classifier: language labels, IDF and weights per hashed n-gram, and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """Return struct (lang, score) for the most likely language of the untruncated text.

        Ties are broken alphabetically. Returns ``und`` with score 0 if the text is null or has no
        letters, or if the model had no training data.
        """
        unknown = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        return_type = "struct<lang: string, score: double>"
        predicted = kernels.apply_to_texts(text, lambda: self._predictions, return_type)
        return when(_has_letter(text), predicted).otherwise(unknown)

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: list[str] | None = None,
    ) -> DataFrame:
        """Filter to rows whose ``text`` is in ``languages`` (default: any trained language)."""
        predicted = self.predict("text")
        is_target_lang = predicted.lang.isin(
            self.languages if languages is None else languages
        )
        return docs.filter(is_target_lang & (predicted.score >= min_score))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory so later batches are scored consistently without retraining."""
        learning.save_arrays(
            spark,
            path,
            languages=np.array(self.languages, str),
            idf=self.idf,
            weights=self.weights.reshape(-1),
            temperature=np.array([self.temperature]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        arrays = learning.load_arrays(spark, path)
        languages = arrays["languages"].tolist()
        idf = arrays["idf"]
        weights = arrays["weights"].reshape(len(idf), len(languages))
        return cls(languages, idf, weights, arrays["temperature"].item())

    def _predictions(self, texts: pa.Array) -> pa.Array:
        log_probs = _log_softmax(
            _vectors(texts, self.idf).logits(self.weights) / self.temperature
        )
        top_langs = pa.array(self.languages).take(log_probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [top_langs, np.exp(log_probs.max(axis=1))], ["lang", "score"]
        )


def train_language_model(
    docs: DataFrame,
    sample_rows: int = 8000,
    sample_bytes: int = 32 << 20,
    l1: float = 0.02,
    l2: float = 0.1,
    epochs: int = 2,
) -> LanguageModel:
    """Train on documents (doc_id, text, lang) with a non-null ``lang`` and at least one letter.

    IDF is computed over all such documents. Weights and temperature are fitted on disjoint splits
    of a deduplicated sample capped by ``sample_rows`` and ``sample_bytes``. Ids are used only for
    sampling and may be null; other columns are ignored.
    """
    examples = docs.filter(col("lang").isNotNull() & _has_letter("text")).select(
        "doc_id", "text", col("lang").alias("label")
    )
    doc_frequencies, num_docs = learning.compute_document_frequencies(
        examples, _count_ngrams, _NUM_FEATURES, kernels.CHUNK_BYTES
    )
    idf = (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)
    sample = learning.sample_training_data(
        examples, sample_rows, sample_bytes
    ).toArrow()
    if not len(sample):
        return LanguageModel([], idf, np.zeros((_NUM_FEATURES, 0), np.float32), 1.0)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    order = sample["turn"].to_numpy().argsort()
    batches = [
        (_vectors(texts.take(rows), idf), labels[rows])
        for rows in np.split(order, range(_BATCH_ROWS, len(order), _BATCH_ROWS))
    ]
    num_holdout = int(len(batches) * _CALIBRATION_FRACTION)
    calibration = batches[:num_holdout]
    training = batches[num_holdout:]

    optimizer = _FtrlOptimizer(len(languages), l1, l2)
    steps = max(epochs * len(training), _MIN_STEPS)
    for batch in itertools.islice(itertools.cycle(training), steps):
        optimizer.learn(*batch)
    weights = optimizer.weights(slice(None))
    temperature = 1.0
    if calibration:
        logits = np.vstack([vectors.logits(weights) for vectors, _ in calibration])
        temperature = fit_temperature(logits, labels[order[: len(logits)]])
    return LanguageModel(languages.tolist(), idf, weights, temperature)
