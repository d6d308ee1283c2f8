"""Near-duplicate detection with SimHash, using per-segment popcounts to generate candidate pairs.

The popcounts of its segments map a fingerprint to a point. Flipping a bit changes one coordinate
by one, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. A grid-based range join finds all points within the distance threshold,
and their fingerprints are then compared exactly, so there are no false negatives.

A large cluster of near duplicates would need an all-pairs comparison, but an edge between already
connected texts does not change the components. Each skewed cell is therefore split into blocks
(slabs) that are first searched independently, which connects most of a cluster in linear time.
Only the members outside the largest component are then compared with the whole cell.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from reeltally.llm import kernels
from reeltally.llm.groups import with_component_id
from reeltally.llm.shingles import hash_shingles
from reeltally.llm.tiles import (
    count_cell_members,
    assign_diagonal_tiles,
    into_tiles,
    mark_largest_family,
    iter_tile_batches,
    rebatch_by_tile,
)
from reeltally.operators.components import connected_components, merge_components
from reeltally.operators.skew import salted_left_join
from reeltally.sources.workspace import materialize_and_clean_up, materialize

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
# Compare each row with this many following rows first, to connect clusters before the tile search.
_NEIGHBOURS = 8


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, text_indices = hash_shingles(texts, shingle_words)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash over all shingles of a text, or 0 if it has no words."""
    kernel = partial(_fingerprints, shingle_words=shingle_words)
    return kernels.apply_to_texts(text, lambda: kernel, "bigint")


def segment_counts(column: str, segment_bits: int) -> Column:
    """Replace each segment with the unary encoding of its popcount.

    The Manhattan distance between two points equals the Hamming distance between their encodings.
    """
    segment_mask = (1 << segment_bits) - 1
    count_exprs = (
        f"((1L << bit_count(({column} >> {shift}) & {segment_mask}L)) - 1 << {shift})"
        for shift in range(0, 64, segment_bits)
    )
    return expr(" | ".join(count_exprs))


def build_grid_masks(max_distance: int, segment_bits: int) -> list[int]:
    """Build grid masks so that any two points within ``max_distance`` share at least one cell.

    A grid has unit cells along the axes in its mask and ignores the others. A single grid over
    all axes would require probing thousands of neighbouring cells per point. Since the two points
    differ along at most ``max_distance`` axes, it is enough that some grid ignores all of those.
    To guarantee this, axes are indexed by vectors of ``max_distance + 1`` bits: any
    ``max_distance`` of them are orthogonal to some nonzero vector (Pagh, "Locality-sensitive
    hashing without false negatives", 2016). Distances above four are split across groups of axes.
    """
    num_groups = max_distance // 5 + 1
    num_grids = 2 ** (max_distance // num_groups + 1) - 1
    segment_masks = [
        (1 << segment_bits) - 1 << shift for shift in range(0, 64, segment_bits)
    ]
    grid_masks = {
        sum(
            segment_mask
            for axis, segment_mask in enumerate(segment_masks[group::num_groups])
            if (axis % num_grids + 1 & grid).bit_count() % 2
        )
        for group in range(num_groups)
        for grid in range(1, num_grids + 1)
    }
    return np.array(sorted(grid_masks), np.uint64).view(np.int64).tolist()


class _UnionFind:
    """Union-find structure that tracks the connected components of a batch's fingerprints."""

    def __init__(self, rows: pa.RecordBatch, max_distance: int):
        self._nodes, self._node_of = np.unique(
            rows["fingerprint"].to_numpy(), return_inverse=True
        )
        self._root = np.arange(len(self._nodes))
        self._max_distance = max_distance

    def tree_of(self, rows: np.ndarray) -> np.ndarray:
        return self._root[self._node_of[rows]]

    def verify(self, rows: np.ndarray, other_rows: np.ndarray) -> None:
        """Merge the components of candidate pairs within the maximum Hamming distance."""
        a = self._node_of[rows]
        b = self._node_of[other_rows]
        bits = self._nodes.view(np.uint64)
        is_match = np.bitwise_count(bits[a] ^ bits[b]) <= self._max_distance
        self._root = merge_components(self._root, a[is_match], b[is_match])

    def edges(self) -> pa.RecordBatch:
        roots = self._nodes[self._root]
        return pa.record_batch({"a": roots, "b": self._nodes}).filter(
            roots != self._nodes
        )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matches in each batch of tiles, at most one edge per row."""
    for rows in rebatch_by_tile(batches):
        forest = _UnionFind(rows, max_distance)
        points = rows["point"].to_numpy().view(np.uint64)
        for lag in range(1, _NEIGHBOURS + 1):
            nearby = np.flatnonzero(
                np.bitwise_count(points[:-lag] ^ points[lag:]) <= max_distance
            )
            forest.verify(nearby, nearby + lag)
        for tiles in iter_tile_batches(rows):
            for subset in tiles.across(
                forest.tree_of(tiles.left), forest.tree_of(tiles.right)
            ):
                diff_bits = (
                    points[subset.left][:, :, None] ^ points[subset.right][:, None, :]
                )
                forest.verify(
                    *subset.pairs(np.bitwise_count(diff_bits) <= max_distance)
                )
        yield forest.edges()


def _build_similarity_edges(
    entries: DataFrame, max_distance: int, slab_rows: int
) -> DataFrame:
    """Return fingerprint edges (a, b) with the same connectivity as all matches within cells."""

    def find_edges(tiled: DataFrame) -> DataFrame:
        kernel = partial(_find_spanning_edges, max_distance=max_distance)
        return tiled.mapInArrow(kernel, "a bigint, b bigint")

    skewed_cells = materialize(count_cell_members(entries, least=slab_rows + 1))
    with_cell_sizes = salted_left_join(
        entries, skewed_cells, "cell", "members", "fingerprint"
    )
    diagonal_edges = find_edges(
        assign_diagonal_tiles(with_cell_sizes, "fingerprint", slab_rows)
    )
    if skewed_cells.isEmpty():
        return diagonal_edges
    components = materialize(
        connected_components(diagonal_edges).toDF("fingerprint", "component")
    )
    skewed_entries = materialize(
        with_cell_sizes.filter("members IS NOT NULL")
        .join(components, "fingerprint", "left")
        .selectExpr(
            "cell",
            "point",
            "fingerprint",
            "coalesce(component, fingerprint) AS component",
        )
    )
    marked = mark_largest_family(skewed_entries, "fingerprint", "component").drop(
        "component"
    )
    return find_edges(into_tiles(marked, "fingerprint", slab_rows)).union(components)


@materialize_and_clean_up
def group_fingerprints(
    fingerprinted: DataFrame,
    max_distance: int = 4,
    segment_bits: int = 2,
    slab_rows: int = 2048,
) -> DataFrame:
    """Add ``component_id`` to a materialized (doc_id, fingerprint) table with no null fingerprints.

    The component id is the lowest doc id reachable through edges of Hamming distance at most
    ``max_distance``. Fingerprints are deduplicated before the search. ``segment_bits`` and
    ``slab_rows`` only affect performance: narrower segments give finer grids, and a task compares
    two blocks of about ``slab_rows`` rows from a skewed cell at a time.
    """
    if segment_bits not in (1, 2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segments must divide 64 bits, and the distance must not be negative"
        )
    deduped = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    entries = (
        deduped.select(
            "fingerprint", segment_counts("fingerprint", segment_bits).alias("point")
        )
        .withColumn("grid", explode(lit(build_grid_masks(max_distance, segment_bits))))
        .selectExpr("xxhash64(grid, point & grid) AS cell", "point", "fingerprint")
    )
    edges = _build_similarity_edges(entries, max_distance, slab_rows)
    components = materialize(with_component_id(deduped, "fingerprint", edges))
    return salted_left_join(
        fingerprinted, components, "fingerprint", "copies", "doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Null, empty and blank texts get fingerprint 0, which is matched like any other. Duplicate rows
    are preserved. The component id is null only if every id in the component is null. Other
    columns are ignored, and empty input gives an empty result.
    """
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    return group_fingerprints(materialize(docs.select("doc_id", simhash)), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per near-duplicate group: the document with the lowest id, with all columns.

    Documents are identified by ``doc_id``, so rows with a null id are dropped.
    """
    components = find_near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = components.filter("doc_id = component_id").select("doc_id")
    retained = docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    )
    return retained.dropDuplicates(["doc_id"])
