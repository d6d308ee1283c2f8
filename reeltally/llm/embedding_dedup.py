"""Near-duplicate vector detection with multiprobe cross-polytope locality-sensitive hashing (LSH).

Each hash applies a pseudo-random rotation (three rounds of sign flips and a fast Hadamard
transform) and returns the nearest signed axis. Several hashes are combined into a vector's bucket
key for one table. Each vector also probes the buckets most likely to hold its near neighbours.
Vectors that share a bucket are candidates, and are linked only after an exact cosine check.

A large cluster of near-duplicates would need an all-pairs comparison. However, vectors within half
the threshold angle of a centroid are guaranteed to be linked, so links within such a *clique* are
just counted, and its members are compared only with non-members.

Andoni et al., "Practical and optimal LSH for angular distance", 2015.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reeltally.llm import kernels
from reeltally.llm.groups import with_component_id
from reeltally.llm.tiles import (
    count_cell_members,
    into_tiles,
    mark_largest_family,
    iter_tile_batches,
    rebatch_by_tile,
)
from reeltally.operators.components import merge_components
from reeltally.operators.skew import salted_left_join
from reeltally.sources.workspace import materialize_and_clean_up, materialize, replace

_VALUES_PER_CHUNK = 1 << 14
_ROUNDING_TOLERANCE = 1e-9
# Buckets with at least this many vectors are searched for a clique.
_HOT_BUCKET_THRESHOLD = 64


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform along axis 0, whose size is a power of two."""
    result, half = columns.copy(), len(columns)
    while half := half // 2:
        upper, lower = result.reshape(len(columns) // half // 2, 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return result


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH index of ``tables`` hash tables, each with ``rotations`` rotations and ``probes`` probes.

    The defaults give about 99.9% recall at a cosine similarity of 0.93 in 64 dimensions, and higher
    recall above that. A table has (2 x dimensions) ** ``rotations`` buckets per label. If a label
    has far more vectors than that, add a rotation, and add tables to maintain recall.
    """

    tables: int = 4
    rotations: int = 3
    probes: int = 8
    seed: int = 0

    def buckets(self, vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return keys indexed by (vector, table, probe), distinct by scope, ascending by table."""
        step = max(1, _VALUES_PER_CHUNK // vectors.shape[1])
        hashes = [
            self._probe(vectors[start : start + step])
            for start in range(0, len(vectors), step)
        ]
        keys = kernels.mix64(
            np.concatenate(hashes) ^ scopes.view(np.uint64)[:, None, None]
        )
        hash_bits = 63 - self.tables.bit_length()
        table_ids = np.arange(self.tables)[:, None]
        return table_ids << hash_bits | (keys >> np.uint64(64 - hash_bits)).view(
            np.int64
        )

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Return rotated coordinates indexed by (rotation, vector, table, axis)."""
        padded_dim = 1 << max(vectors.shape[1] - 1, self.probes).bit_length()
        rng = np.random.default_rng(self.seed)
        flips = rng.choice(
            np.float32([-1, 1]), (3, padded_dim, self.tables, 1, self.rotations)
        )
        rotated = np.zeros((padded_dim, 1, len(vectors), 1), np.float32)
        rotated[: vectors.shape[1], 0, :, 0] = vectors.T
        for signs in flips:
            rotated = hadamard_transform(rotated * signs)
        return rotated.T

    def _probe(self, vectors: np.ndarray) -> np.ndarray:
        """Return the probe sequence: hashes of the lowest-cost combinations of signed axes."""
        hashes = np.zeros((len(vectors), self.tables, 1), np.uint64)
        costs = np.zeros(hashes.shape)
        for coordinates in self._rotated(vectors):
            axes = np.argsort(-np.abs(coordinates), kind="stable")[..., : self.probes]
            nearest = np.take_along_axis(coordinates, axes, -1)
            vertices = (2 * axes + (nearest < 0)).astype(np.uint64)
            axis_costs = (np.abs(nearest[..., :1]) - np.abs(nearest)) ** 2
            shape = (*hashes.shape[:2], -1)
            hashes = kernels.mix64(hashes[..., None] + vertices[..., None, :]).reshape(
                shape
            )
            costs = (costs[..., None] + axis_costs[..., None, :]).reshape(shape)
            best = np.argsort(costs, kind="stable")[..., : self.probes]
            hashes, costs = (
                np.take_along_axis(array, best, -1) for array in (hashes, costs)
            )
        return hashes


def _group_by_dimension(
    rows: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (rows, vectors) per dimension, scaling each vector to a max absolute value near 1."""
    dims = rows["vector"].value_lengths().to_numpy()
    for dim in np.unique(dims):
        group = rows.filter(dims == dim)
        vectors = (
            group["vector"].flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        )
        yield group, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], index: CrossPolytopeLSH
) -> Iterator[pa.RecordBatch]:
    for rows, vectors in itertools.chain.from_iterable(
        map(_group_by_dimension, batches)
    ):
        keys = index.buckets(vectors, rows["scope"].to_numpy())
        nodes = rows["node"].to_numpy().repeat(keys[0].size)
        yield pa.record_batch({"node": nodes, "cell": keys.reshape(-1)})


class _PairDeduplicator:
    """Keeps a pair only in its lowest shared bucket, so that each link is counted once."""

    def __init__(
        self, rows: pa.RecordBatch, vectors: np.ndarray, index: CrossPolytopeLSH
    ):
        self._vectors, self._index = vectors, index
        self._cells = rows["cell"].to_numpy()
        self._scopes = rows["scope"].to_numpy()
        self._keys = np.full((index.tables, index.probes, len(rows)), -1)

    def only(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        needs_keys = np.zeros(len(self._cells), bool)
        needs_keys[a] = needs_keys[b] = True
        if (unhashed := np.flatnonzero(needs_keys & (self._keys[0, 0] < 0))).size:
            keys = self._index.buckets(self._vectors[unhashed], self._scopes[unhashed])
            self._keys[:, :, unhashed] = keys.transpose(1, 2, 0)
        for table in self._keys:
            for left_keys, right_keys in itertools.product(table, repeat=2):
                if not len(a):
                    return a, b
                keep_mask = (left_keys[a] != right_keys[b]) | (
                    left_keys[a] >= self._cells[a]
                )
                a, b = a[keep_mask], b[keep_mask]
        return a, b


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], index: CrossPolytopeLSH, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify pairs by exact cosine and yield each linked node, its local root and link count."""
    rebatched = rebatch_by_tile(batches)
    for rows, vectors in itertools.chain.from_iterable(
        map(_group_by_dimension, rebatched)
    ):
        nodes, copies, cliques = (
            rows[name].to_numpy() for name in ("node", "copies", "clique")
        )
        labels = rows["label"].dictionary_encode().indices.to_numpy()
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        deduplicator = _PairDeduplicator(rows, vectors, index)
        roots = np.arange(len(rows))
        link_counts = np.zeros(len(rows), np.int64)
        for tiles in iter_tile_batches(rows):
            a, b = tiles.pairs(
                unit_vectors[tiles.left] @ unit_vectors[tiles.right].mT >= threshold
            )
            is_eligible = (labels[a] == labels[b]) & (cliques[a] != cliques[b])
            a, b = deduplicator.only(a[is_eligible], b[is_eligible])
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            roots = merge_components(roots, a, b)
        edges = pa.record_batch({"a": nodes, "b": nodes[roots], "links": link_counts})
        yield edges.filter(link_counts > 0)


def _with_content_key(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit ``content`` hash of label and vector, null for rows that cannot be linked."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    content_key = F.array(
        *(xxhash64(lit(seed), "label", "embedding") for seed in (0, 1))
    )
    return embeddings.select(
        col("vec_id").cast("bigint"),
        when(is_valid & col("vec_id").isNotNull(), content_key).alias("content"),
        col("label").cast("string"),
        col("embedding").alias("vector"),
    )


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _find_cliques(
    distinct_vectors: DataFrame, hot_entries: DataFrame, threshold: float
) -> DataFrame:
    """Return (node, clique, links) for vectors near the centroid of their largest hot bucket.

    ``clique`` is the clique's lowest node id, and ``links`` counts the rows of its other nodes.
    """
    largest_buckets = hot_entries.groupBy("node").agg(
        expr("max_by(cell, struct(members, cell)) AS home")
    )
    assigned = materialize(
        distinct_vectors.join(largest_buckets, "node")
        .withColumn("vector", col("vector").cast("array<double>"))
        .select(
            "node",
            "home",
            "copies",
            "vector",
            sqrt(_dot("vector", "vector")).alias("norm"),
        )
    )
    centroids = materialize(
        assigned.select("home", "norm", posexplode("vector"))
        .groupBy("home", "pos")
        .agg(F.sum(try_divide("col", "norm")).alias("total"), count("*").alias("size"))
        .groupBy("home")
        .agg(
            expr("sort_array(collect_list((pos, total))).total AS centre"),
            F.max("size"),
        )
    )
    norm_product = col("norm") * sqrt(_dot("centre", "centre"))
    cosine = try_divide(_dot("vector", "centre"), norm_product)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    near_centroid = materialize(
        salted_left_join(
            assigned, centroids.toDF("home", "centre", "size"), "home", "size", "node"
        )
        .filter(cosine.between(half_angle_cosine, 1 + _ROUNDING_TOLERANCE))
        .select("node", "home", "copies")
    )
    clique_stats = near_centroid.groupBy("home").agg(
        F.min("node").alias("clique"),
        F.sum("copies").alias("rows"),
        count("*").alias("size"),
    )
    members = salted_left_join(
        near_centroid, materialize(clique_stats), "home", "size", "node"
    )
    return members.selectExpr("node", "clique", "rows - copies AS links")


def _build_similarity_edges(
    distinct_vectors: DataFrame,
    threshold: float,
    index: CrossPolytopeLSH,
    slab_rows: int,
) -> DataFrame:
    """Return edges (a, b, links) spanning each component; ``links`` is a partial degree of a."""
    # Bucket on ids only, so vectors are shuffled just to the buckets that need to compare them.
    entries = materialize(
        distinct_vectors.select("node", "scope", "vector").mapInArrow(
            partial(_assign_buckets, index=index), "node bigint, cell bigint"
        )
    )
    bucket_sizes = materialize(count_cell_members(entries, least=2))
    entries_with_size = salted_left_join(
        entries, bucket_sizes, "cell", "members", "node"
    )
    entries = replace(
        entries_with_size.filter("members IS NOT NULL"), entries, bucket_sizes
    )
    hot_entries = entries.filter(col("members") >= _HOT_BUCKET_THRESHOLD)
    cliques = materialize(_find_cliques(distinct_vectors, hot_entries, threshold))
    entries = entries.join(cliques, "node", "left").selectExpr(
        "cell", "node", "coalesce(clique, node) AS clique"
    )
    candidates = (
        mark_largest_family(entries, "node", "clique")
        .join(distinct_vectors, "node")
        .drop("content", "first_id")
    )
    verified = into_tiles(candidates, "node", slab_rows).mapInArrow(
        partial(_verify_candidates, index=index, threshold=threshold),
        "a bigint, b bigint, links bigint",
    )
    return verified.union(cliques)


@materialize_and_clean_up
def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    index: CrossPolytopeLSH = CrossPolytopeLSH(),
    slab_rows: int = 2048,
) -> DataFrame:
    """Cluster embeddings (vec_id, embedding, label), linking pairs with cosine >= ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the lowest id in the connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    Only vectors with the same label and dimension are linked. A row has no links if its id, label
    or vector is null, or if the vector is empty, all zeros or contains a null or non-finite value.
    Exact duplicates, including repeated rows, are searched once and linked to each other. Other
    columns are ignored, and empty input gives an empty result. ``slab_rows`` affects only
    performance.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    keyed = _with_content_key(embeddings)
    valid_rows = keyed.filter("content IS NOT NULL")
    distinct_vectors = materialize(
        valid_rows.groupBy("content", "label", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("scope", xxhash64("label", size("vector")))
        .withColumn("node", monotonically_increasing_id())
    )
    edges = materialize(
        _build_similarity_edges(distinct_vectors, threshold, index, slab_rows)
    )
    degrees = edges.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = (
        with_component_id(distinct_vectors, "node", edges)
        .join(degrees, "node", "left")
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        .select("content", "copies", "n_links", "component_id")
    )
    clustered_rows = salted_left_join(
        valid_rows, materialize(components), "content", "copies", "vec_id"
    )
    invalid_rows = keyed.filter("content IS NULL").selectExpr("vec_id", "0L", "vec_id")
    return (
        clustered_rows.select("vec_id", "n_links", "component_id")
        .union(invalid_rows)
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
