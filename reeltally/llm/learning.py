"""Shared text classifier utilities: normalization, feature counts, sampling and model storage."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from reeltally.llm import kernels

# Code points that separate words: controls, spaces, digits, punctuation and common symbols.
_SEPARATOR_RANGES = (
    (0x00, 0x40),
    (0x5B, 0x60),
    (0x7B, 0xBF),
    (0xD7, 0xD7),
    (0xF7, 0xF7),
    (0x2000, 0x20CF),
    (0x3000, 0x3003),
)


class SparseCounts(NamedTuple):
    """A sparse text-by-feature count matrix in COO format, sorted by text and then by feature."""

    text: np.ndarray
    feature: np.ndarray
    count: np.ndarray

    def offsets(self, num_texts: int) -> np.ndarray:
        """Return CSR row offsets: the start of each text's entries, plus the final end offset."""
        return self.text.searchsorted(np.arange(num_texts + 1))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 25% evaluation split; false for a null id."""
    return (crc32(col(doc_id).cast("string")) % 4).eqNullSafe(2)


def to_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts, and the text offsets.

    Each run of separators collapses to a single 0, and every text begins and ends with a 0.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    offsets = kernels.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    utf32_bytes = str(kernels.flatten_bytes(padded)[0], "utf-8").encode("utf-32-le")
    codes = np.frombuffer(utf32_bytes, "<u4")
    letter_lookup = np.ones(_SEPARATOR_RANGES[-1][1] + 2, bool)
    for first, last in _SEPARATOR_RANGES:
        letter_lookup[first : last + 1] = False
    is_letter = letter_lookup.take(codes, mode="clip")
    mask = is_letter | np.roll(is_letter, 1)
    mask[offsets[:-1]] = True
    return (codes * is_letter)[mask], kernels.lengths_to_offsets(
        np.add.reduceat(mask, offsets[:-1])
    )


def count_features(flat_indices: np.ndarray, num_features: int) -> SparseCounts:
    """Count feature occurrences, each encoded as ``text_index * num_features + feature_index``."""
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return SparseCounts(
        *np.divmod(flat_indices.astype(np.int64), max(num_features, 1)), counts
    )


def compute_document_frequencies(
    docs: DataFrame,
    count_fn: Callable[[pa.Array], SparseCounts],
    num_features: int,
    chunk_bytes: int,
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each feature and the total number of documents.

    Each task processes ``chunk_bytes`` of text at a time and emits one row per observed feature.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            doc_counts[num_features] += len(batch)
            for texts in kernels.iter_text_chunks(batch[0], chunk_bytes):
                np.add.at(doc_counts, count_fn(texts).feature, 1)
        observed = np.flatnonzero(doc_counts)
        yield pa.record_batch({"feature": observed, "texts": doc_counts[observed]})

    totals = (
        docs.select(make_valid_utf8("text").alias("text"))
        .mapInArrow(aggregate_partition, "feature bigint, texts bigint")
        .groupBy("feature")
        .sum("texts")
        .toArrow()
    )
    doc_counts = np.zeros(num_features + 1, np.int64)
    doc_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return doc_counts[:num_features], int(doc_counts[num_features])


def sample_training_data(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Draw a deterministic, stratified sample of examples (doc_id, label, text).

    Returns ``label``, ``text`` and a pseudorandom sort key, ``turn``. The sample has at most
    ``max_rows`` distinct rows and ends with the text that reaches ``max_bytes``. Labels are
    balanced as far as their row counts allow. Texts are never truncated.
    """
    examples = examples.select("doc_id", "label", make_valid_utf8("text").alias("text"))
    examples = examples.filter("label IS NOT NULL").fillna({"text": ""})
    counts = examples.groupBy("label").count().collect()
    class_size = coalesce(
        *(when(col("label") == label, n) for label, n in counts), lit(0)
    )
    # The "ticket" column approximates a row's rank in a random ordering within its label.
    hashed = examples.select(
        "label", "text", xxhash64("doc_id", "text", "label").alias("draw")
    )
    hashed = hashed.withColumn(
        "ticket", shiftrightunsigned("draw", 11) / 2.0**53 * class_size
    )
    candidates = (
        hashed.filter(col("ticket") <= max_rows)
        .select("ticket", octet_length("text").alias("bytes"))
        .distinct()
        .orderBy("ticket")
        .take(max_rows)
    )
    num_rows = kernels.lengths_to_offsets([row.bytes for row in candidates])[
        :-1
    ].searchsorted(max_bytes)
    cutoff = candidates[num_rows - 1].ticket if num_rows else -1.0
    sample = hashed.filter(col("ticket") <= cutoff).selectExpr(
        "label", "text", "xxhash64(draw) turn"
    )
    return sample.distinct()


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write a model's flat arrays as one row of a new Parquet table."""
    row = pa.table({name: [values] for name, values in arrays.items()})
    spark.createDataFrame(row).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`save_arrays`, keyed by name."""
    row = spark.read.parquet(path).toArrow()
    return {
        name: row[name][0].values.to_numpy(zero_copy_only=False)
        for name in row.column_names
    }
