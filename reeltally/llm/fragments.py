"""Tokenization cache that avoids re-encoding repeated words within a task."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.kernels import to_binary_array, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Maps UTF-8 strings to their concatenated token ids and the offsets of each string's ids.
Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are guaranteed to follow a word boundary.

    A boundary occurs where a space or line feed follows a visible character, or where a comma or
    full stop follows an ASCII letter. Non-ASCII whitespace has the lead byte C2, E1, E2 or E3, so
    characters with these lead bytes are never treated as visible.
    """
    is_boundary = np.zeros(len(data), bool)
    prev, curr = data[:-1], data[1:]
    is_boundary[1:] = ((curr == ord(" ")) | (curr == ord("\n"))) & (prev > ord(" "))
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[1:] |= ((curr == ord(",")) | (curr == ord("."))) & (
        (prev | 32) - np.uint8(97) < 26
    )
    return is_boundary


class FragmentCache:
    """Encodes texts to token ids, packed as ``TOKEN_ID_DTYPE`` bytes, with per-fragment caching.

    With ``by_word``, texts are split using :func:`find_word_boundaries`, which gives the same ids
    for any tokenizer that also splits there. Otherwise each text is one fragment. At most
    ``capacity`` short fragments are cached; the rest are re-encoded in later calls.
    """

    _LONGEST_KEPT = 64

    def __init__(self, encode: Encoder, by_word: bool, capacity: int = 500_000):
        self._encode = encode
        self._by_word = by_word
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1] = self._by_word and find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        is_short = pc.binary_length(fragments).to_numpy() <= self._LONGEST_KEPT
        fragments = fragments.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, fragments)), pa.binary())
        misses = np.flatnonzero(cached.is_null())
        if not len(misses):
            return cached
        ids, offsets = self._encode(fragments[misses].tolist())
        encoded = to_binary_array(
            ids.astype(TOKEN_ID_DTYPE), offsets * TOKEN_ID_DTYPE.itemsize
        )
        to_cache = np.flatnonzero(is_short[misses])[: self._capacity - len(self._known)]
        self._known.update(
            zip(fragments[misses[to_cache]], encoded.take(to_cache).to_numpy(False))
        )
        indices = np.arange(len(cached))
        indices[misses] = len(cached) + np.arange(len(misses))
        return pa.concat_arrays([cached, encoded]).take(indices)
