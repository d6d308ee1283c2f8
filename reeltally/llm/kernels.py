"""Helpers for applying NumPy kernels to a text column in size-bounded chunks."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

Kernel = Callable[[pa.Array], pa.Array]

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_chunks(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole values, each exceeding ``limit`` by at most one value."""
    starts = lengths_to_offsets(sizes.fill_null(0).to_numpy() + 32)[:-1]
    boundaries = [*np.flatnonzero(np.diff(starts // limit, prepend=-1)), len(values)]
    return (values[start:end] for start, end in itertools.pairwise(boundaries))


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``limit`` bytes, replacing nulls with empty strings."""
    return (
        chunk.fill_null("")
        for chunk in iter_chunks(texts, pc.binary_length(texts), limit)
    )


def apply_to_texts(
    text: Column | str,
    make_kernel: Callable[[], Kernel],
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel as an Arrow UDF that returns one ``return_type`` value per text.

    The kernel is created once per task. It receives nulls as empty strings and invalid UTF-8 bytes
    as replacement characters.
    """

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            yield from map(kernel, iter_text_chunks(batch, limit))

    return apply_kernel(make_valid_utf8(text))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the string offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
