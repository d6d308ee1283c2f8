"""Test SimHash grouping against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from reeltally.llm import queries, simhash
from tests.llm.corpus import (
    make_documents_df,
    compute_component_ids,
    make_edge_case_rows,
    generate_text,
    load_shared_rows,
)
from tests.support import get_shared_data_dir


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(ids, fingerprints, max_distance=4):
    fingerprint_array = np.array(fingerprints, np.uint64)
    return compute_component_ids(
        ids,
        np.bitwise_count(fingerprint_array[:, None] ^ fingerprint_array)
        <= max_distance,
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 2), (4, 2), (3, 8), (4, 32), (7, 4)]
)
def test_at_least_one_grid_mask_excludes_all_changed_segments(distance, segment_bits):
    masks = simhash.build_grid_masks(distance, segment_bits)
    segment_offsets = range(0, 64, segment_bits)
    for changed_offsets in itertools.combinations(
        segment_offsets, min(distance, len(segment_offsets))
    ):
        changed_bits = sum(1 << shift for shift in changed_offsets)
        assert any(mask & changed_bits == 0 for mask in masks)


@pytest.mark.parametrize(
    ("distance", "segment_bits", "slab_rows"), [(4, 2, 16), (6, 8, 2048)]
)
def test_groups_match_brute_force(spark, distance, segment_bits, slab_rows):
    rng = random.Random(5)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(
                rng.choice(fingerprints), rng.randint(distance - 1, distance + 1)
            )
        )
    fingerprints += [
        flip_random_bits(fingerprints[2], rng.randint(0, 6)) for _ in range(300)
    ] + [fingerprints[3]] * 400
    ids = rng.sample(range(10_000), len(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        list(zip(ids, signed)), "doc_id bigint, fingerprint bigint"
    )
    actual = simhash.group_fingerprints(df, distance, segment_bits, slab_rows).collect()
    assert sorted(actual) == sorted(
        zip(ids, signed, brute_force_groups(ids, fingerprints, distance))
    )


def test_second_pass_finds_matches_across_slabs(spark):
    rng = random.Random(6)
    fingerprints = [
        value ^ mask
        for value in rng.sample(range(2**62), 30)
        for mask in (0, 0x55, 0xFF)
    ]
    ids = list(range(len(fingerprints)))
    df = spark.createDataFrame(
        list(zip(ids, fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    actual = simhash.group_fingerprints(df, segment_bits=32, slab_rows=1).collect()
    assert sorted(actual) == sorted(
        zip(ids, fingerprints, brute_force_groups(ids, fingerprints))
    )


def test_near_duplicate_cluster_skips_cross_slab_comparisons(spark, monkeypatch):
    original_into_tiles = simhash.into_tiles
    tiled_row_counts = []

    def spy_into_tiles(*args):
        tiled_df = original_into_tiles(*args)
        tiled_row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(simhash, "into_tiles", spy_into_tiles)
    fingerprint_expr = " ^ ".join(
        f"shiftleft(1L, pmod(hash(id, {salt}), 64))" for salt in range(3)
    )
    cluster_df = spark.range(10_000).selectExpr(
        "id AS doc_id", f"{fingerprint_expr} AS fingerprint"
    )
    component_sizes_df = (
        simhash.group_fingerprints(cluster_df, slab_rows=64)
        .groupBy("component_id")
        .count()
    )
    assert component_sizes_df.collect() == [(0, 10_000)]
    assert tiled_row_counts == [0]


def test_handles_edge_case_documents_and_null_ids(spark):
    ids, texts = zip(*make_edge_case_rows())
    fingerprints = [reference_simhash(text) for text in texts]
    null_id_rows = [(None, "x y"), (None, "all alone")]
    actual = simhash.find_near_duplicates(
        make_documents_df(spark, make_edge_case_rows() + null_id_rows)
    ).collect()
    rows_with_id = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in actual
        if doc_id is not None
    ]
    assert sorted(rows_with_id) == sorted(
        zip(ids, fingerprints, brute_force_groups(ids, fingerprints))
    )
    assert {row.component_id for row in actual if row.doc_id is None} == {50, None}


def test_deduplication_keeps_one_unmodified_document_per_group(spark):
    text = generate_text(7, 3000)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (9, generate_text(8, 50)),
        (None, "no id"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert (
        sorted(simhash.drop_near_duplicates(docs_df).collect())
        == docs_df.collect()[2:4]
    )
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference(spark):
    docs = load_shared_rows("sf0.01", "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        brute_force_groups(ids, fingerprints),
    )
    actual = queries.find_simhash_groups(spark, get_shared_data_dir("sf0.01")).collect()
    assert sorted(actual) == sorted(expected)
