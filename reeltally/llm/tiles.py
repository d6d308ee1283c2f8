"""All-pairs comparison within each cell, split into tiles of bounded size.

A skewed cell is hash-partitioned into blocks (slabs), and each pair of blocks forms a tile. This
spreads the cell across tasks while still covering every pair. Pairs exist only as array indices
inside a task.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reeltally.operators.skew import salted_left_join
from reeltally.sources.workspace import materialize

# A row's side in its tile: both if its block is compared with itself, otherwise left or right.
_BOTH, _LEFT, _RIGHT = range(3)
_PAIRS_PER_CHUNK = 1 << 19


def count_cell_members(entries: DataFrame, least: int) -> DataFrame:
    """Return (cell, members) for cells with at least ``least`` entries."""
    cell_sizes = entries.groupBy("cell").agg(count("*").alias("members"))
    return cell_sizes.filter(col("members") >= least)


def mark_largest_family(entries: DataFrame, member: str, group_col: str) -> DataFrame:
    """Flag each cell's largest ``group_col`` group, so that comparisons within it can be skipped.

    Adds ``members`` (the cell size), ``settled`` (the size of its largest group) and
    ``is_settled`` (whether the entry belongs to that group).
    """
    cell_stats = materialize(
        entries.groupBy("cell", group_col)
        .count()
        .groupBy("cell")
        .agg(
            F.sum("count").alias("members"),
            F.max(struct("count", group_col)).alias("largest"),
        )
    )
    largest = col("largest")
    return (
        salted_left_join(entries, cell_stats, "cell", "members", member)
        .withColumns(
            {
                "settled": largest["count"],
                "is_settled": col(group_col) == largest[group_col],
            }
        )
        .drop("largest")
    )


def _repartition_by_tile(tiled: DataFrame) -> DataFrame:
    return tiled.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile", "side"
    )


def assign_diagonal_tiles(entries: DataFrame, member: str, slab_rows: int) -> DataFrame:
    """Assign entries to diagonal tiles only, in which a block is compared with itself.

    This covers all pairs unless the cell spans several blocks. Each entry needs a ``cell`` and
    that cell's size in ``members``, or null if the cell fits in one block.
    """
    num_blocks = coalesce(ceil(col("members") / slab_rows), lit(1))
    tile_cols = {"tile": pmod(xxhash64(member, "cell"), num_blocks), "side": lit(_BOTH)}
    return _repartition_by_tile(entries.withColumns(tile_cols).drop("members"))


def into_tiles(entries: DataFrame, member: str, slab_rows: int) -> DataFrame:
    """Replicate each entry from :func:`mark_largest_family` to its block's tiles, sorted by tile.

    A cell's largest group gets its own blocks, which are compared only with blocks outside it.
    """
    pending_blocks = ceil((col("members") - col("settled")) / slab_rows)
    settled_blocks = ceil(col("settled") / slab_rows)
    member_hash = xxhash64(member)
    num_blocks = pending_blocks + settled_blocks
    is_settled = col("is_settled")
    block_id = when(is_settled, pending_blocks + pmod(member_hash, settled_blocks))
    num_replicas = when(is_settled, pending_blocks).otherwise(num_blocks)
    own, other = col("own"), col("other")
    return _repartition_by_tile(
        entries.filter(pending_blocks > 0)
        .withColumn("own", block_id.otherwise(pmod(member_hash, pending_blocks)))
        .withColumn("other", explode(sequence(lit(0), num_replicas - 1)))
        .withColumn("tile", F.least(own, other) * num_blocks + greatest(own, other))
        .withColumn(
            "side", when(own < other, _LEFT).when(own > other, _RIGHT).otherwise(_BOTH)
        )
        .drop("members", "settled", "is_settled", "own", "other")
    )


def _find_tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    cell = rows["cell"].to_numpy()
    tile = rows["tile"].to_numpy()
    return np.flatnonzero(
        np.append(True, (cell[1:] != cell[:-1]) | (tile[1:] != tile[:-1]))
    )


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_tile_start = _find_tile_starts(rows)[-1]
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
        buffered = [rows.slice(last_tile_start)]
    yield from buffered


class TileBatch(NamedTuple):
    """Tiles of the same shape, each comparing the rows indexed by ``left`` and ``right``."""

    left: np.ndarray
    right: np.ndarray

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of each unique pair selected by a (tile, left, right) mask."""
        tile, left, right = np.nonzero(
            mask & (self.left[:, :, None] < self.right[:, None, :])
        )
        return self.left[tile, left], self.right[tile, right]

    def across(
        self, left_groups: np.ndarray, right_groups: np.ndarray
    ) -> Iterator[Self]:
        """Return sub-batches covering all cross-group pairs but few within a dominant group."""
        dominant = np.sort(right_groups)[:, [right_groups.shape[1] // 2]]
        row_mask, col_mask = (
            (ids != dominant).any(axis=0) for ids in (left_groups, right_groups)
        )
        parts = (self.left[:, row_mask], self.right), (
            self.left[:, ~row_mask],
            self.right[:, col_mask],
        )
        return (self._make(part) for part in parts if part[0].size and part[1].size)


def iter_tile_batches(rows: pa.RecordBatch) -> Iterator[TileBatch]:
    """Yield all comparisons for a batch of complete tiles, in chunks of bounded size."""
    starts = _find_tile_starts(rows)
    side = rows["side"].to_numpy()
    heights = np.add.reduceat(side != _RIGHT, starts)
    widths = np.add.reduceat(side != _LEFT, starts)
    ends = np.append(starts[1:], len(rows))
    has_pairs = (ends - starts > 1) & (heights * widths > 0)
    for height, width in set(
        zip(heights[has_pairs].tolist(), widths[has_pairs].tolist())
    ):
        tile_indices = np.flatnonzero(
            has_pairs & (heights == height) & (widths == width)
        )
        left = starts[tile_indices, None] + np.arange(height)
        right = ends[tile_indices, None] + np.arange(-width, 0)
        tile_step, row_step = (
            max(1, _PAIRS_PER_CHUNK // size) for size in (height * width, width)
        )
        for i in range(0, len(tile_indices), tile_step):
            for j in range(0, height, row_step):
                yield TileBatch(
                    left[i : i + tile_step, j : j + row_step], right[i : i + tile_step]
                )
