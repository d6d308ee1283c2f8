"""Compact binary encoding for (id, weight) lists that are replicated to many tasks.

IDs are delta-encoded. Each delta and weight is stored as a little-endian varint: seven data bits
per byte, with the high bit as the continuation flag. All 64-bit values round-trip losslessly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, sort_array

_VARINT_THRESHOLDS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def _encode_baskets(baskets: pa.Array) -> pa.Array:
    ids, weights = (
        field.to_numpy().astype(np.int64) for field in baskets.flatten().flatten()
    )
    basket_offsets = np.append(0, baskets.value_lengths().to_numpy().cumsum())
    deltas = np.diff(ids, prepend=0)
    deltas[basket_offsets[:-1]] = ids[basket_offsets[:-1]]
    values = np.column_stack([deltas, weights]).ravel().view(np.uint64)
    widths = _VARINT_THRESHOLDS.searchsorted(values, "right") + 1
    byte_offsets = np.append(0, widths.cumsum())
    byte_idx = (
        np.arange(byte_offsets[-1]) - np.repeat(byte_offsets[:-1], widths)
    ).astype(np.uint8)
    data = (np.repeat(values, widths) >> 7 * byte_idx).astype(np.uint8) | 128
    data[byte_offsets[1:] - 1] &= 127
    buffers = [None, pa.py_buffer(byte_offsets[2 * basket_offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(baskets), buffers).cast(
        pa.binary()
    )


def pack_basket(basket: Column | str) -> Column:
    """Sort a non-empty array of (id, weight) structs and encode it as binary."""
    return arrow_udf(_encode_baskets, "binary")(sort_array(basket))


def unpack_baskets(baskets: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode :func:`pack_basket` outputs into basket sizes and flat arrays of IDs and weights."""
    data = np.frombuffer(b"".join(baskets), np.uint8)
    end_indices = np.flatnonzero(data < 128)
    values = data[end_indices].astype(np.int64)
    widths = np.diff(end_indices, prepend=-1).astype(np.int8)
    for offset in range(1, widths.max()):
        has_more = widths > offset
        values[has_more] = (
            values[has_more] << 7 | data[end_indices[has_more] - offset] & 127
        )
    deltas, weights = values.reshape(-1, 2).T
    basket_offsets = end_indices.searchsorted(np.cumsum([0, *map(len, baskets)])) // 2
    sizes = np.diff(basket_offsets)
    basket_starts = basket_offsets[:-1]
    ids = deltas.cumsum()
    ids -= np.repeat(ids[basket_starts] - deltas[basket_starts], sizes)
    return sizes, ids, weights
