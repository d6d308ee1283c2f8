"""Hashing of word shingles (overlapping word n-grams)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reeltally.llm import kernels

# Matches the seed of Spark's ``xxhash64``, so that SQL can compute the same hashes.
_SEED = 42


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash and source text index of every shingle, including duplicates.

    Words are split on ASCII whitespace, and A to Z are lowercased. A shingle is ``width`` words
    joined by spaces. A text with fewer words yields one shingle; a text with no words yields none.
    """
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.binary()), b"", b" "
    )
    data, offsets = kernels.flatten_bytes(padded)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_word_end = is_whitespace & ~np.roll(is_whitespace, 1)
    mask = is_word_end | ~is_whitespace
    normalized = np.where(is_whitespace, np.uint8(ord(" ")), data)[mask].tobytes()
    ends = np.flatnonzero(is_word_end[mask])
    starts = np.append(0, ends + 1)

    word_offsets = np.flatnonzero(is_word_end).searchsorted(offsets)
    word_counts = np.diff(word_offsets)
    shingle_offsets = kernels.lengths_to_offsets(
        np.maximum(word_counts - width + 1, word_counts > 0)
    )
    text_indices = kernels.offsets_to_parent_indices(shingle_offsets)
    first = (
        np.arange(len(text_indices)) + (word_offsets - shingle_offsets)[text_indices]
    )
    last = np.minimum(first + width, word_offsets[text_indices + 1]) - 1
    spans = zip(memoryview(starts[first]), memoryview(ends[last]))
    hash_fn = xxhash.xxh64_intdigest
    hashes = (hash_fn(normalized[start:end], _SEED) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(text_indices)), text_indices
