"""Byte-level byte-pair encoding (BPE) and decoding, using a bucket queue of merge ranks.

All uncached pre-tokens in a chunk of texts form one linked list of tokens. Mergeable pairs are
bucketed by rank, and a hierarchical bitmap finds the lowest non-empty bucket. The queue uses lazy
deletion: entries remain when a neighbour changes and are skipped as stale when popped. Running
time is therefore linear in the number of bytes, even for a pre-token of several megabytes.
"""

import base64
import itertools
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from reeltally.llm import kernels
from reeltally.llm.fragments import TOKEN_ID_DTYPE, FragmentCache

# GPT-2 pre-tokenization pattern: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = -1
_ENCODE_CHUNK_SIZE = 3 << 20
_DECODE_CHUNK_SIZE = 1 << 20


class RankQueue:
    """Priority queue of positions bucketed by rank, lowest rank first.

    The bottom bitmap level has one bit per rank, set if that rank has a bucket. Each higher level
    has one bit per 64-bit word in the level below, set if that word is non-zero.
    """

    def __init__(self, ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._levels: list[list[int]] = []
        while not self._levels or ranks > 1:
            ranks = (ranks + 63) // 64
            self._levels.append([0] * ranks)

    def __bool__(self) -> bool:
        return bool(self._levels[-1][0])

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping negative ranks."""
        valid = np.flatnonzero(ranks >= 0)
        if not len(valid):
            return
        valid = valid[ranks[valid].argsort()]
        ranks, positions = ranks[valid], positions[valid]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._mark(rank)
            self._buckets[rank].append(positions[start:end])

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class _TokenList:
    """Doubly linked list of tokens, each stored at the position of its first byte.

    A sentinel position separates adjacent pre-tokens so that no pair crosses their boundary.
    """

    def __init__(self, tables: dict, pretokens: list[bytes]):
        self._size = tables["size"]
        self._pairs = tables["pairs"]
        self._ranks = tables["ranks"]
        self.gaps = kernels.lengths_to_offsets(
            np.fromiter(map(len, pretokens), np.int64, len(pretokens)) + 1
        )
        data = np.frombuffer(b"\0".join([b"", *pretokens, b""]), np.uint8)
        self.token = tables["byte_ranks"][data]
        self.token[self.gaps] = _NONE
        self._before = np.arange(-1, len(data) - 1, dtype=np.int32)
        self._after = self._before + 2
        # The rank of the pair that starts at each position; queue entries that differ are stale.
        self._rank = np.append(
            tables["byte_pair_ranks"][data[:-1], data[1:]], np.int32(_NONE)
        )
        self._rank[self.gaps] = self._rank[self.gaps - 1] = _NONE

    def merge_all(self) -> None:
        """Repeatedly merge each pre-token's lowest-ranked pair, taking the leftmost on ties."""
        queue = RankQueue(self._size)
        queue.push(self._rank, self._before + 1)
        while queue:
            rank, positions = queue.pop()
            positions = positions[self._rank[positions] == rank]
            if len(positions):
                positions.sort()
                changed = self._merge(rank, positions)
                queue.push(self._rank[changed], changed)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * np.int64(self._size + 1) + right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._ranks[indices], _NONE)

    def _merge(self, rank: int, candidates: np.ndarray) -> np.ndarray:
        """Merge pairs of the given rank and return the positions to requeue."""
        positions = self._disjoint(candidates)
        deferred = candidates[:0]
        if (creates_lower_rank := self._undercuts(rank, positions)).any():
            pretokens, first = np.unique(
                self.gaps.searchsorted(positions[creates_lower_rank]), return_index=True
            )
            limit = np.full(len(self.gaps), len(self.token))
            limit[pretokens] = positions[creates_lower_rank][first]
            deferred = candidates[
                candidates > limit[self.gaps.searchsorted(candidates)]
            ]
            positions = np.setdiff1d(positions, deferred, assume_unique=True)
        removed = self._after[positions]
        self.token[positions] = rank
        self.token[removed] = self._rank[removed] = _NONE
        self._after[positions] = successors = self._after[removed]
        self._before[successors] = positions
        predecessors = self._before[positions]
        non_adjacent = np.concatenate([[True], predecessors[1:] != positions[:-1]])
        changed = np.concatenate([positions, predecessors[non_adjacent]])
        self._rank[changed] = self._rank_of(
            self.token[changed], self.token[self._after[changed]]
        )
        return np.concatenate([changed, deferred])

    def _disjoint(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in ``aaaaa``, by keeping every other one from the left."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        chain_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return positions[(index - chain_start) % 2 == 0]

    def _undercuts(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Flag merges that may create a lower-ranked pair, so later merges must be deferred."""
        merged = np.full(len(positions), rank)
        left = self.token[self._before[positions]]
        right = self.token[self._after[self._after[positions]]]
        new_ranks = self._rank_of(
            np.stack([left, merged, merged]), np.stack([merged, right, merged])
        )
        return ((new_ranks >= 0) & (new_ranks < rank)).any(axis=0)


def _build_merge_tables(ranks: dict[bytes, int]) -> dict:
    """Build lookup tables that map bytes and token pairs to ranks."""
    size = max(ranks.values()) + 1
    merges = sorted(
        (ranks[token[:split]] * (size + 1) + ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    )
    pair_keys, merge_ranks = np.array([*merges, (np.iinfo(np.int64).max, _NONE)]).T
    byte_pair_ranks = [
        ranks.get(bytes(pair), _NONE)
        for pair in itertools.product(range(256), repeat=2)
    ]
    return {
        "size": size,
        "pairs": pair_keys.copy(),
        "ranks": merge_ranks.astype(np.int32),
        "byte_ranks": np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        "byte_pair_ranks": np.array(byte_pair_ranks, np.int32).reshape(256, 256),
    }


def _make_encoding_kernel(tables: dict, pattern: str) -> kernels.Kernel:
    find_matches = regex.compile(pattern).finditer

    def encode_fragments(fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pretokens, fragment_offsets = [], [0]
        for fragment in fragments:
            pretokens += [
                match[0].encode() for match in find_matches(fragment.decode())
            ]
            fragment_offsets.append(len(pretokens))
        tokens = _TokenList(tables, pretokens)
        tokens.merge_all()
        positions = np.flatnonzero(tokens.token != _NONE)
        return tokens.token[positions], positions.searchsorted(
            tokens.gaps[fragment_offsets]
        )

    cache = FragmentCache(encode_fragments, by_word=pattern == SPLIT_PATTERN)

    def encode(texts: pa.Array) -> pa.Array:
        data, offsets = kernels.flatten_bytes(cache(texts))
        return kernels.to_list_array(
            data.view("<i4"), offsets // TOKEN_ID_DTYPE.itemsize
        )

    return encode


def _decode_token_ids(ids: pa.Array, vocab: pa.Array) -> pa.Array:
    """Decode lists of token ids to bytes. Unknown ids map to the last entry of ``vocab``."""
    flat_ids = ids.flatten().fill_null(_NONE).to_numpy().astype(np.uint64)
    data, offsets = kernels.flatten_bytes(
        vocab.take(np.minimum(flat_ids, len(vocab) - 1))
    )
    row_offsets = kernels.lengths_to_offsets(
        ids.value_lengths().fill_null(0).to_numpy()
    )
    return kernels.to_binary_array(data, offsets[row_offsets])


class BytePairCodec:
    """BPE column functions for a vocabulary in which each token's id is its merge rank.

    All functions are row-wise, so duplicate rows, other columns and empty tables are preserved.
    """

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tables = _build_merge_tables(ranks)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        unknown_token = "\N{REPLACEMENT CHARACTER}".encode()
        self._pattern = pattern
        self._tables = spark.sparkContext.broadcast(tables)
        self._tokens = spark.sparkContext.broadcast(
            [
                token_by_rank.get(rank, unknown_token)
                for rank in range(tables["size"] + 1)
            ]
        )

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Load a codec from a rank file with one base64-encoded token and its rank per line."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in entries},
            pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to ids without truncation or special tokens. Null or empty text gives []."""
        tables, pattern = self._tables, self._pattern
        return kernels.apply_to_texts(
            text,
            lambda: _make_encoding_kernel(tables.value, pattern),
            "array<int>",
            _ENCODE_CHUNK_SIZE,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to bytes. A null list gives empty bytes; a null or unknown id gives U+FFFD."""
        broadcast_vocab = self._tokens

        @arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab = pa.array(broadcast_vocab.value, pa.binary())
            for batch in batches:
                for chunk in kernels.iter_chunks(
                    batch, batch.value_lengths(), _DECODE_CHUNK_SIZE
                ):
                    yield _decode_token_ids(chunk, vocab)

        return decode_batches(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return struct (ids, decoded) from :meth:`encode` then :meth:`decode` in a single UDF."""
        tables = self._tables
        pattern = self._pattern
        broadcast_vocab = self._tokens

        def make_kernel() -> kernels.Kernel:
            encode = _make_encoding_kernel(tables.value, pattern)
            vocab = pa.array(broadcast_vocab.value)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, _decode_token_ids(ids, vocab)], ["ids", "decoded"]
                )

            return encode_and_decode

        return_type = "struct<ids: array<int>, decoded: binary>"
        return kernels.apply_to_texts(
            text, make_kernel, return_type, _ENCODE_CHUNK_SIZE
        )
