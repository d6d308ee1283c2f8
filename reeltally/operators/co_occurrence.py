"""Count movie co-occurrences across groups without generating a row per group and pair.

This is a tiled sparse matrix product. Movies are hash-partitioned into blocks and their candidate
partners into stripes. Each (block, stripe) tile receives a group's movies in that stripe once,
regardless of how many of the block's movies are in the group. Pairs are counted and filtered
within the task. The replicated groups dominate the shuffle, so they are packed, and a tile
recovers its block's movies from them instead of receiving a second copy.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from reeltally.functions.baskets import pack_basket, unpack_baskets
from reeltally.session import ROWS_PER_TASK, compute_task_count
from reeltally.sources.workspace import materialize, collect_metrics

# A movie in more groups than this is salted into slices, whose partial counts are then summed.
GROUPS_PER_SLICE = 50_000

# Approximate maximum number of movies from one group in a block or stripe.
BASKET_SIZE = 50_000

_ENTRIES_PER_TILE = 10_000_000
_ENTRIES_AT_ONCE = 1 << 18


class Pairs(NamedTuple):
    """Movie pairs with their weights and co-occurrence counts, sorted by both movie ids."""

    movie_id: np.ndarray
    other_movie_id: np.ndarray
    weight: np.ndarray
    other_weight: np.ndarray
    together: np.ndarray

    def take(self, selector: np.ndarray) -> Self:
        """Return the pairs selected by an index array or boolean mask."""
        return self._make(column[selector] for column in self)


# Takes pairs with complete counts and returns the indices of those to keep.
PairFilter = Callable[[Pairs], np.ndarray]


class _TileSide:
    """Group memberships on one side of a tile, with groups and movies indexed from 0."""

    def __init__(self, sizes: np.ndarray, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.first, self.movie = np.unique(
            ids, return_index=True, return_inverse=True
        )
        self.weights = weights[self.first]
        self.sizes = sizes.astype(np.int64)
        self.group = np.repeat(np.arange(len(sizes)), self.sizes)
        self._ends = self.sizes.cumsum()

    def movies_of(self, groups: np.ndarray) -> np.ndarray:
        """Return the concatenated movie indices of the given groups."""
        sizes = self.sizes[groups]
        offsets = np.repeat(self._ends[groups] - sizes.cumsum(), sizes)
        return self.movie[np.arange(len(offsets)) + offsets]


def _build_block_side(
    tile: pa.Table, stripe_side: _TileSide
) -> tuple[_TileSide, np.ndarray]:
    """Return the memberships of the block's movies and a mask of the sliced movies."""
    movies = tile["movie"].drop_null().combine_chunks().sort(by="movie_id")
    ids, weights, slices = (field.to_numpy() for field in movies.flatten())
    explicit_ids = tile["own"].drop_null().combine_chunks()
    in_block = np.isin(stripe_side.ids, ids[slices == 1])[stripe_side.movie]
    group = np.append(explicit_ids.value_parent_indices(), stripe_side.group[in_block])
    movie_id = np.append(
        explicit_ids.flatten(), stripe_side.ids[stripe_side.movie[in_block]]
    )[group.argsort()]
    block_side = _TileSide(
        np.bincount(group), movie_id, weights[ids.searchsorted(movie_id)]
    )
    return block_side, np.isin(block_side.ids, ids[slices > 1])


def _count_tile_pairs(
    tile: pa.Table, min_shared: int, pair_filter: PairFilter
) -> Iterator[Pairs]:
    """Yield the pair counts for one tile, given its rows from :func:`_build_tile_rows`.

    Uses prefix filtering: a qualifying pair must share a group outside the movie's
    ``min_shared - 1`` largest. Only the smaller groups are scanned for candidates, which are then
    looked up in the skipped groups.
    """
    if tile["others"].null_count == len(tile):
        return
    stripe_side = _TileSide(*unpack_baskets(tile["others"].drop_null().to_pylist()))
    block_side, is_sliced = _build_block_side(tile, stripe_side)
    width = len(stripe_side.ids)
    membership_keys = np.sort(stripe_side.group * width + stripe_side.movie)
    order = np.lexsort((-stripe_side.sizes[block_side.group], block_side.movie))
    movie = block_side.movie[order]
    group = block_side.group[order]
    rank = np.arange(len(movie)) - movie.searchsorted(movie)
    is_skipped = (rank < min_shared - 1) & ~is_sliced[movie]
    skipped_groups = np.full((min_shared - 1, len(block_side.ids)), -1)
    skipped_groups[rank[is_skipped], movie[is_skipped]] = group[is_skipped]
    movie = movie[~is_skipped]
    group = group[~is_skipped]

    sizes = stripe_side.sizes[group]
    chunk_ids = (sizes.cumsum() - sizes)[movie.searchsorted(movie)] // _ENTRIES_AT_ONCE
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(movie)]
    ):
        row_offsets = np.repeat(movie[start:end] * width, sizes[start:end])
        pair_keys, counts = np.unique(
            row_offsets + stripe_side.movies_of(group[start:end]), return_counts=True
        )
        a, b = np.divmod(pair_keys, width)
        for large_group in skipped_groups:
            probe_keys = large_group[a] * width + b
            counts += (
                membership_keys.take(
                    membership_keys.searchsorted(probe_keys), mode="clip"
                )
                == probe_keys
            )
        pairs = Pairs(
            block_side.ids[a],
            stripe_side.ids[b],
            block_side.weights[a],
            stripe_side.weights[b],
            counts,
        )
        ids_differ = pairs.movie_id != pairs.other_movie_id
        yield pairs.take(ids_differ & is_sliced[a])
        complete_pairs = pairs.take(ids_differ & ~is_sliced[a] & (counts >= min_shared))
        yield complete_pairs.take(pair_filter(complete_pairs))


def _choose_grid_shape(group_sizes: DataFrame, num_skipped: int) -> tuple[int, int]:
    """Return block and stripe counts that bound both basket size and the work per tile."""
    top_sizes = [
        row.size for row in group_sizes.orderBy(desc("size")).take(num_skipped + 1)
    ] or [0]
    entries = F.sum(col("size").cast("double") * least("size", lit(top_sizes[-1])))
    num_entries = int(collect_metrics(group_sizes, entries=entries)["entries"] or 0)
    num_stripes = top_sizes[0] // BASKET_SIZE + 1
    return (
        max(
            compute_task_count(group_sizes.sparkSession, num_entries, _ENTRIES_PER_TILE)
            // num_stripes,
            num_stripes,
        ),
        num_stripes,
    )


def _block_id(num_blocks: int) -> Column:
    salt = pmod(xxhash64("group_id"), "slices")
    return pmod(xxhash64("movie_id", salt), num_blocks).alias("block")


def _stripe_id(movie_id: Column | str, num_stripes: int) -> Column:
    return pmod(xxhash64(movie_id), num_stripes)


def _build_baskets(members: DataFrame, part: Column, name: str) -> DataFrame:
    basket = collect_list(struct("movie_id", "weight", "slices"))
    return members.groupBy("group_id", part).agg(basket.alias(name))


def _pack_others() -> Column:
    return pack_basket(arrays_zip("others.movie_id", "others.weight")).alias("others")


def _replicate_groups_to_tiles(
    members: DataFrame, num_blocks: int, num_stripes: int
) -> DataFrame:
    """Return a (block, stripe, own, others) row for each group and tile it has movies in.

    ``own`` and ``others`` hold the group's movies in the block and stripe. Every group must fit in
    one task: a single shuffle collects it into a row, from which both sides are derived.
    """
    num_tasks = compute_task_count(members.sparkSession, members.count(), ROWS_PER_TASK)
    block_baskets = _build_baskets(
        members.repartition(num_tasks, "group_id"), _block_id(num_blocks), "own"
    )
    stripe_ids = array_distinct(
        transform("movies", lambda m: _stripe_id(m.movie_id, num_stripes))
    )
    stripe_movies = F.filter(
        "movies", lambda m: _stripe_id(m.movie_id, num_stripes) == col("stripe")
    )
    return (
        block_baskets.groupBy("group_id")
        .agg(collect_list(struct("block", "own")).alias("baskets"))
        .withColumn("movies", flatten("baskets.own"))
        .filter("size(movies) > 1")
        .withColumn("stripe", explode(stripe_ids))
        .withColumn("others", stripe_movies)
        .select("baskets", "stripe", _pack_others())
        .select(inline("baskets"), "stripe", "others")
    )


def _replicate_large_groups_to_tiles(
    members: DataFrame, num_blocks: int, num_stripes: int
) -> DataFrame:
    """Like :func:`_replicate_groups_to_tiles`, for groups too large for a task to hold or copy."""
    block_baskets = materialize(_build_baskets(members, _block_id(num_blocks), "own"))
    stripe_baskets = _build_baskets(
        members, _stripe_id("movie_id", num_stripes).alias("stripe"), "others"
    )
    stripe_baskets = materialize(stripe_baskets.withColumn("others", _pack_others()))
    # Join the baskets through each group's tile keys, so no task replicates an entire large group.
    tile_keys = block_baskets.drop("own").join(
        stripe_baskets.drop("others"), "group_id"
    )
    joined = tile_keys.join(block_baskets, ["group_id", "block"]).join(
        stripe_baskets, ["group_id", "stripe"]
    )
    return joined.drop("group_id")


def _build_tile_rows(
    members: DataFrame, group_sizes: DataFrame, num_blocks: int, num_stripes: int
) -> DataFrame:
    """Build each tile's input: an (own, others) row per group and a ``movie`` row per block movie.

    ``own`` lists only the block movies that cannot be recovered from ``others``: those in another
    stripe, and sliced movies, whose block depends on the group.
    """
    if num_stripes == 1:
        replicated = _replicate_groups_to_tiles(members, num_blocks, num_stripes)
    else:
        large_groups = materialize(group_sizes.filter(col("size") >= BASKET_SIZE))
        small_group_rows = _replicate_groups_to_tiles(
            members.join(large_groups, "group_id", "anti"), num_blocks, num_stripes
        )
        large_group_rows = _replicate_large_groups_to_tiles(
            members.join(large_groups, "group_id", "semi"), num_blocks, num_stripes
        )
        replicated = small_group_rows.unionByName(large_group_rows)
    explicit_movies = F.filter(
        "own",
        lambda m: (m.slices > 1)
        | (_stripe_id(m.movie_id, num_stripes) != col("stripe")),
    )
    movie_rows = (
        members.select(_block_id(num_blocks), "movie_id", "weight", "slices")
        .distinct()
        .select("block", struct("movie_id", "weight", "slices").alias("movie"))
        .withColumn("stripe", explode(sequence(lit(0), lit(num_stripes - 1))))
    )
    group_rows = replicated.withColumn("own", explicit_movies.movie_id)
    return group_rows.unionByName(movie_rows, allowMissingColumns=True)


def count_co_occurrences(
    members: DataFrame, min_shared: int, pair_filter: PairFilter
) -> DataFrame:
    """Return the :class:`Pairs` of distinct movies that share at least ``min_shared`` groups.

    ``members`` has one row per (group_id, movie_id), with the movie's ``group_count`` and an
    integer ``weight`` for ``pair_filter``. The filter receives a subset of a movie's pairs at a
    time; pairs it rejects may be dropped, but this is not guaranteed.
    """
    slices = ceil(col("group_count") / GROUPS_PER_SLICE).alias("slices")
    members = materialize(members.select("group_id", "movie_id", "weight", slices))
    group_sizes = materialize(members.groupBy("group_id").agg(count("*").alias("size")))
    num_blocks, num_stripes = _choose_grid_shape(group_sizes, min_shared - 1)

    def count_pairs(tile: pa.Table) -> pa.Table:
        empty_columns = np.zeros((len(Pairs._fields), 0), np.int64)
        columns = np.hstack(
            [empty_columns, *_count_tile_pairs(tile, min_shared, pair_filter)]
        )
        return pa.table(list(columns), names=Pairs._fields)

    return (
        _build_tile_rows(members, group_sizes, num_blocks, num_stripes)
        .repartition(num_blocks * num_stripes, "block", "stripe")
        .groupBy("block", "stripe")
        .applyInArrow(
            count_pairs, ", ".join(f"{name} bigint" for name in Pairs._fields)
        )
        .groupBy(*Pairs._fields[:-1])
        .agg(F.sum("together").alias("together"))
        .filter(col("together") >= min_shared)
    )
