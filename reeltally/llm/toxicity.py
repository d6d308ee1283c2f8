"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Unlabelled text is a mix of toxic and clean text with a known class prior. The loss on clean text
is therefore the loss on all unlabelled text minus the prior times the loss on toxic text labelled
as clean. A flexible model can drive this estimate below zero by overfitting, so training switches
to gradient ascent on it whenever that happens (Kiryo et al., "Positive-unlabeled learning with
non-negative risk estimator", 2017).

Features are length-normalized counts of words and word stems. Term weights are constrained to be
non-negative, so benign terms cannot offset toxic ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, make_valid_utf8, xxhash64

from reeltally.llm import kernels, learning
from reeltally.sources.workspace import materialize, release, replace

_STEM_LENGTHS = (4, 5, 6, 7)
_COUNT_CHUNK_BYTES = 1 << 20
# Minimum log-likelihood ratio for a term to count as overrepresented in toxic texts.
_MIN_EVIDENCE = 5.0
_TRAINING_STEPS = 300
_FIRST_RATE, _LAST_RATE = 0.2, 0.02


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and stem, and the index of the text each came from."""
    codes, offsets = learning.to_normalized_code_points(texts)
    starts = np.flatnonzero(codes == 0)
    lengths = np.diff(starts, append=len(codes)) - 1
    positions = np.arange(len(codes)) - np.repeat(starts, lengths + 1)
    multipliers = kernels.mix64(np.arange(64, dtype=np.uint64))
    prefix_sums = np.cumsum(multipliers[positions & 63] * codes)
    starts = starts[lengths > 0]
    lengths = lengths[lengths > 0]
    text_indices = kernels.offsets_to_parent_indices(starts.searchsorted(offsets))
    terms = [
        (
            prefix_sums[starts + lengths] - prefix_sums[starts] + np.uint64(1),
            text_indices,
        )
    ]
    for stem_length in _STEM_LENGTHS:
        has_stem = lengths >= stem_length
        starts = starts[has_stem]
        lengths = lengths[has_stem]
        text_indices = text_indices[has_stem]
        terms.append(
            (prefix_sums[starts + stem_length] - prefix_sums[starts], text_indices)
        )
    return tuple(map(np.concatenate, zip(*terms)))


def _count_terms(texts: pa.Array, vocabulary: np.ndarray) -> learning.SparseCounts:
    hashes, text_indices = _hash_terms(texts)
    term_ids = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    known = term_ids >= 0
    return learning.count_features(
        text_indices[known] * len(vocabulary) + term_ids[known], len(vocabulary)
    )


def _count_documents_per_term(docs: DataFrame, output_col: str) -> DataFrame:
    """Return each ``term`` with its document frequency in ``output_col``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in kernels.iter_text_chunks(batch[0], _COUNT_CHUNK_BYTES):
                hashes, text_indices = _hash_terms(texts)
                encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                terms = encoded.dictionary
                term_ids = encoded.indices.to_numpy()
                counts = learning.count_features(
                    text_indices * len(terms) + term_ids, len(terms)
                )
                yield pa.record_batch(
                    {"term": terms, "texts": np.bincount(counts.feature)}
                )

    texts = docs.select(make_valid_utf8("text").alias("text"))
    partial_sums = texts.mapInArrow(count_partition, "term bigint, texts bigint")
    return partial_sums.groupBy("term").agg(F.sum("texts").alias(output_col))


def _select_discriminative_terms(toxic_docs: DataFrame, docs: DataFrame) -> np.ndarray:
    """Select terms that occur in multiple toxic texts, at a rate well above the corpus rate."""
    observed = col("observed")
    expected = toxic_docs.count() * (col("frequency") + 0.5) / (docs.count() + 1)
    log_likelihood_ratio = observed * log(observed / expected) - (observed - expected)
    selected_terms = (
        _count_documents_per_term(toxic_docs, "observed")
        .filter(observed > 1)
        .join(_count_documents_per_term(docs, "frequency"), "term")
        .filter((observed > 1.5 * expected) & (log_likelihood_ratio >= _MIN_EVIDENCE))
        .select("term")
        .toArrow()
    )
    return np.sort(selected_terms["term"].to_numpy()).view(np.uint64)


def _compute_sublinear_tf(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """Return each text's length-normalized term frequencies as a list of (term, value)."""
    counts = _count_terms(texts, vocabulary)
    # A compromise between raw count and relative frequency; the factor is 1 for a 2,000-byte text.
    length_norm = (3000 / (1000 + pc.binary_length(texts).to_numpy())) ** 0.7
    entries = [counts.feature, counts.count * length_norm[counts.text]]
    entries = pa.StructArray.from_arrays(entries, ["term", "value"])
    return kernels.to_list_array(entries, counts.offsets(len(texts)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class _FeatureMatrix:
    """A sparse document-term matrix with a trailing intercept column."""

    def __init__(self, term_freqs: pa.ListArray, num_terms: int):
        self.rows = len(term_freqs)
        self.columns = num_terms + 1
        self._row = term_freqs.value_parent_indices().to_numpy()
        self._column, self._value = (
            field.to_numpy() for field in term_freqs.flatten().flatten()
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        margins = np.bincount(self._row, weights[self._column] * self._value, self.rows)
        return _sigmoid(margins + weights[-1])

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score (the sigmoid loss if all texts are clean) and its gradient."""
        scores = self.scores(weights)
        row_grads = scores * (1 - scores) / self.rows
        term_grads = np.bincount(
            self._column, row_grads[self._row] * self._value, self.columns - 1
        )
        return scores.mean(), np.append(term_grads, row_grads.sum())


def _fit(
    toxic: _FeatureMatrix, unlabelled: _FeatureMatrix, prior: float, l1: float
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam; the last weight is the intercept."""
    weights, moment1, moment2 = np.zeros((3, toxic.columns))
    weights[-1] = np.log(prior / (1 - prior))
    for step, lr in enumerate(np.linspace(_FIRST_RATE, _LAST_RATE, _TRAINING_STEPS), 1):
        toxic_loss, toxic_grad = toxic.mean_score(weights)
        total_loss, total_grad = unlabelled.mean_score(weights)
        clean_risk = total_loss - prior * toxic_loss
        clean_grad = total_grad - prior * toxic_grad
        gradient = clean_grad - prior * toxic_grad if clean_risk >= 0 else -clean_grad
        gradient[:-1] += l1 * prior / toxic.rows
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.001 * (gradient**2 - moment2)
        weights -= (
            lr
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear classifier over a vocabulary of term hashes; the last weight is the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Score a text from 0 to 1 without truncation; null or empty text gets the lowest score."""
        return kernels.apply_to_texts(text, lambda: self._scores, "double")

    def keep_clean(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to the rows whose ``text`` scores below ``threshold``."""
        return docs.filter(self.score("text") < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory, so later batches are scored consistently without retraining."""
        vocabulary = self.vocabulary.view(np.int64)
        learning.save_arrays(spark, path, vocabulary=vocabulary, weights=self.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        arrays = learning.load_arrays(spark, path)
        return cls(arrays["vocabulary"].view(np.uint64), arrays["weights"])

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _FeatureMatrix(
            _compute_sublinear_tf(texts, self.vocabulary), len(self.vocabulary)
        )
        return pa.array(features.scores(self.weights))


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    sample_rows: int = 20_000,
    sample_bytes: int = 48 << 20,
    l1: float = 0.03,
) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text), using those in ``confirmed`` (doc_id) as toxic examples.

    ``prior`` is the fraction of all documents that are toxic, confirmed or not. Document
    frequencies come from the full corpus, and terms are selected from all distinct confirmed
    documents. Only the weights are fitted on a deduplicated sample of confirmed and unlabelled
    documents, capped by ``sample_rows`` and ``sample_bytes``; terms missing from the sample get no
    weight. Null texts are treated as empty; null confirmed ids and other columns are ignored. With
    no confirmed documents or a prior of 0, every score is 0; otherwise, with a prior of 1, it is 1.
    """
    docs = docs.select("doc_id", "text")
    ids = materialize(confirmed.select("doc_id").distinct())
    sample_ids = materialize(ids.orderBy(xxhash64("doc_id")).limit(sample_rows))
    positives = docs.join(broadcast(sample_ids), "doc_id", "left_semi")
    examples = positives.withColumn("label", lit(True)).union(
        docs.select("*", lit(False))
    )
    sample = replace(
        learning.sample_training_data(examples, sample_rows, sample_bytes), sample_ids
    )
    has_both_labels = sample.select("label").distinct().count() == 2
    if not (has_both_labels and 0 < prior < 1):
        release(ids, sample)
        intercept = np.inf if has_both_labels and prior >= 1 else -np.inf
        return ToxicityModel(np.zeros(0, np.uint64), np.array([intercept]))
    toxic_docs = replace(docs.join(ids, "doc_id", "left_semi").distinct(), ids)
    terms = _select_discriminative_terms(toxic_docs, docs)
    release(toxic_docs)
    term_freqs = kernels.apply_to_texts(
        "text",
        lambda: partial(_compute_sublinear_tf, vocabulary=terms),
        "array<struct<term: bigint, value: double>>",
    )
    rows = (
        sample.select("label", "turn", term_freqs.alias("counts"))
        .toArrow()
        .sort_by("turn")
    )
    release(sample)
    toxic, unlabelled = (
        _FeatureMatrix(rows["counts"].filter(label_mask).combine_chunks(), len(terms))
        for label_mask in (rows["label"], pc.invert(rows["label"]))
    )
    weights = _fit(toxic, unlabelled, prior, l1)
    is_nonzero = weights[:-1] > 0
    return ToxicityModel(terms[is_nonzero], weights[np.append(is_nonzero, True)])
