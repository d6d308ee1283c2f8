"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from reeltally.llm.embedding_dedup import (
    hadamard_transform,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import compute_component_ids


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    return df.withColumns(
        {name: lit("extra") for name in ("vector", "node", "cell", "kept")}
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def run_search_and_brute_force(spark, vectors, labels, **options):
    vectors, ids = vectors.astype(np.float32).astype(np.float64), list(
        range(len(vectors))
    )
    rows = list(zip(ids, vectors.tolist(), labels.tolist()))
    actual = sorted(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, rows), **options
        ).collect()
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = np.array(compute_component_ids(ids, adjacency))
    return np.array(actual), np.transpose(
        [ids, adjacency.sum(axis=1) - 1, component_ids, component_ids == ids]
    )


def test_hadamard_transform():
    expected = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    assert (hadamard_transform(np.eye(16)) == expected).all()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(900, 64)))
    perturbed = [
        make_vectors_at_cosine(rng, base_vectors[:600], 0.9301),
        make_vectors_at_cosine(rng, base_vectors[600:], 0.9299),
    ]
    actual, expected = run_search_and_brute_force(
        spark, np.vstack([base_vectors, *perturbed]), np.zeros(1800, int)
    )
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.99 * expected[:, 1].sum() > 0


def test_links_are_counted_once_for_clusters_duplicates_and_chains(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(100, 50)))
    cluster = make_vectors_at_cosine(
        rng, base_vectors[:1].repeat(200, axis=0), rng.uniform(0.975, 0.999, (200, 1))
    )
    chain = [base_vectors[1:2]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.95))
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            cluster[:1].repeat(150, axis=0),
            *chain,
            1e20 * cluster[:5],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    actual, expected = run_search_and_brute_force(spark, vectors, labels, slab_rows=48)
    assert (actual == expected).all()


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(spark):
    embedding_sql = "transform(sequence(1, 16), axis -> float(axis + hash(id, axis) / 3e9)) AS embedding"
    cluster_df = spark.range(30_000).selectExpr(
        "id AS vec_id", embedding_sql, "0 AS label"
    )
    actual = (
        find_near_duplicate_vectors(cluster_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert actual.collect() == [(29_999, 0, 30_000)]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    rows += [(23, [5.0], 0), (24, [1.0] * 3000, 0), (None, [1.0, 2.0], 0)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(31, [1.0, 2.0], 0), (31, [1.0, 2.0], 0), (30, [2.0, 4.1], 0)]
    actual = find_near_duplicate_vectors(make_embeddings_df(spark, rows)).collect()
    assert Counter(actual) == Counter(
        [*singletons, (30, 2, 30, True), *[(31, 2, 30, False)] * 2]
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
