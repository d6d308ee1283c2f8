"""Document fingerprinting with one-permutation, b-bit MinHash.

Li, Owen and Zhang, "One permutation hashing", 2012; Shrivastava, "Optimal densification for fast
and accurate minwise hashing", 2017; Li and Koenig, "b-bit minwise hashing", 2010.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from reeltally.llm import kernels
from reeltally.llm.shingles import hash_shingles

_PROBES_PER_CHUNK = 1 << 14


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of ``bins`` values of ``bits`` bits, over shingles of ``shingle_words`` words.

    The column functions operate row by row, so duplicate rows, other columns and empty DataFrames
    pass through unchanged.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "the values must fill whole 64-bit words, at least two to a word"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, bit-packed into an array of 64-bit words.

        Texts may be of any length. Those with the same set of shingles get the same fingerprint,
        as do all null, empty and whitespace-only texts.
        """
        return kernels.apply_to_texts(text, lambda: self._fingerprints, "array<bigint>")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        The estimate is corrected for chance collisions in the low bits of different minima.
        """
        low_bit_mask = np.uint64(
            sum(1 << bit for bit in range(0, 64, self.bits))
        ).astype(np.int64)

        def count_mismatches(word: Column) -> Column:
            shifted = (shiftrightunsigned(word, shift) for shift in range(self.bits))
            any_bit_set = reduce(lambda a, b: a.bitwiseOR(b), shifted)
            return bit_count(any_bit_set.bitwiseAND(int(low_bit_mask)))

        xor_words = zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        mismatches = aggregate(
            xor_words, lit(0), lambda acc, word: acc + count_mismatches(word)
        )
        random_baseline = self.bins * (1 - 0.5**self.bits)
        return when(
            xor_words.isNotNull(), greatest(1 - mismatches / random_baseline, lit(0.0))
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        hashes, text_indices = hash_shingles(texts, self.shingle_words)
        bins = (hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        flat_indices = text_indices * self.bins + bins.astype(np.int64)
        minima = np.full((len(texts), self.bins), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(minima.reshape(-1), flat_indices, hashes)
        filled = np.zeros(minima.shape, bool)
        filled.reshape(-1)[flat_indices] = True
        filled[~filled.any(axis=1)] = True
        _densify(minima, filled)
        # Rehash per bin so that densified bins sharing a minimum have independent collisions.
        values = kernels.mix64(
            minima ^ kernels.mix64(np.arange(self.bins, dtype=np.uint64))
        )
        low_bits = (values & np.uint64((1 << self.bits) - 1)).reshape(
            -1, 64 // self.bits
        )
        words = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=1)
        offsets = np.arange(len(texts) + 1) * (self.bins * self.bits // 64)
        return kernels.to_list_array(words.view(np.int64), offsets)


def _densify(minima: np.ndarray, filled: np.ndarray) -> None:
    """Fill each empty bin in place from the first non-empty bin in its probe sequence."""
    rows, bins = np.nonzero(~filled)
    num_attempts = 0
    while len(rows):
        attempts = np.arange(
            num_attempts,
            num_attempts + 1 + min(num_attempts, _PROBES_PER_CHUNK // len(rows)),
        )
        probe_hashes = kernels.mix64((bins[:, None] << 32 | attempts).astype(np.uint64))
        probes = (probe_hashes % np.uint64(minima.shape[1])).astype(np.int64)
        hits = filled[rows[:, None], probes]
        resolved = hits.any(axis=1)
        source_bins = probes[resolved, hits[resolved].argmax(axis=1)]
        minima[rows[resolved], bins[resolved]] = minima[rows[resolved], source_bins]
        rows = rows[~resolved]
        bins = bins[~resolved]
        num_attempts = num_attempts + len(attempts)


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    words = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(words, ""))
