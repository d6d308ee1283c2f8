"""Connected components of a graph of any size and shape."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reeltally.sources.workspace import materialize, replace


def merge_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's lowest connected node after merging the edges (a, b) into ``root``."""
    edge_roots = root[np.stack([a, b])]
    root = root.copy()
    while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
        np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edge_roots = root[edge_roots]
    return root


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_components(
    edges: DataFrame, seed: int, edges_at_once: int
) -> DataFrame:
    """Return (node, root) for the components within each bounded chunk of a partition's edges.

    The root is the node with the lowest hash. A node gets one root per chunk it appears in.
    """

    def find_roots(batches):
        for chunk in _coalesce_batches(batches, edges_at_once):
            a, b, hash_a, hash_b = (column.to_numpy() for column in chunk)
            nodes, first_indices, endpoints = np.unique(
                [a, b], return_index=True, return_inverse=True
            )
            hash_order = np.argsort(np.concatenate([hash_a, hash_b])[first_indices])
            nodes = nodes[hash_order]
            endpoints = np.argsort(hash_order)[endpoints.reshape(2, -1)]
            root = merge_components(np.arange(len(nodes)), *endpoints)
            yield pa.record_batch([nodes, nodes[root]], names=["node", "root"])

    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)"
    )
    return hashed_edges.mapInArrow(find_roots, "node bigint, root bigint")


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter("a <> b").select("a", "b").distinct()


def connected_components(edges: DataFrame, edges_at_once: int = 500_000) -> DataFrame:
    """Return (node, component) for each node with an edge (a, b) to another node; ids are bigint.

    A component's id is its lowest node id. Each iteration contracts every node into the
    lowest-hash node that any task could reach from it. Reseeding the hash per iteration removes a
    constant fraction of the nodes for any graph shape, so even a long chain takes O(log n)
    iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). A
    task holds ``edges_at_once`` edges at a time, and fewer tasks are used as the graph shrinks.
    """
    root_mappings: list[DataFrame] = []
    edges = materialize(_drop_self_loops_and_duplicates(edges))
    while (num_tasks := edges.count() // edges_at_once + 1) > 1:
        node_roots = replace(
            _find_local_components(
                edges.coalesce(num_tasks), len(root_mappings), edges_at_once
            ),
            edges,
        )
        min_hash_root = expr(
            f"min_by(root, xxhash64({len(root_mappings)}, root)) AS root"
        )
        mapping = materialize(node_roots.groupBy("node").agg(min_hash_root))
        root_mappings.append(mapping)
        contracted_edges = node_roots.join(mapping.toDF("node", "a"), "node").join(
            mapping.toDF("root", "b"), "root"
        )
        edges = replace(_drop_self_loops_and_duplicates(contracted_edges), node_roots)
    node_roots = replace(
        _find_local_components(edges.coalesce(1), len(root_mappings), edges_at_once),
        edges,
    )
    for mapping in reversed(root_mappings):
        resolved = mapping.join(node_roots.toDF("root", "final"), "root", "left")
        node_roots = replace(
            resolved.selectExpr("node", "coalesce(final, root) AS root"),
            node_roots,
            mapping,
        )
    component_ids = materialize(
        node_roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return node_roots.join(component_ids, "root").select("node", "component")


def link_by_shared_key(members: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Return edges (a, b) connecting nodes that share a key, one per member instead of per pair."""
    hubs = members.groupBy(key_col).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("last")
    )
    shared_keys = materialize(hubs.filter("a <> last").drop("last"))
    # Force a sort-merge join: members are often exploded rows, whose size Spark underestimates,
    # and must not be broadcast.
    return members.join(shared_keys.hint("merge"), key_col).select(
        "a", col(node_col).alias("b")
    )
