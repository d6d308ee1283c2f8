"""Tests comparing components, neighbours and centrality with brute force on every code path."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reeltally.functions.baskets import pack_basket, unpack_baskets
from reeltally.operators import co_occurrence, similarity
from reeltally.operators.components import connected_components
from reeltally.operators.network import find_movie_components
from reeltally.operators.ratings import get_valid_ratings
from reeltally.plans.network import (
    MOVIE_CENTRALITY_SQL,
    movie_centrality,
    rating_graph_components,
)
from reeltally.sources import workspace
from reeltally.sources.schemas import RATINGS
from tests.support import (
    assert_same_rows,
    query_reference_rows,
    get_executed_plan,
    get_shared_data_dir,
    make_valid_ratings_df,
)


def _reference_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return components


def test_connected_components_with_small_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = random.Random(6)
    chain = rng.sample(range(1_000, 2_000), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(170)),
        *((-(2**63), leaf) for leaf in range(5_000, 5_050)),
        (2**63 - 1, 5_000),
        (9_999, 9_999),
    ]
    rng.shuffle(edges)
    components = _reference_components(edges)
    expected = [
        (node, min(component))
        for component in components
        if len(component) > 1
        for node in component
    ]
    edges_df = spark.createDataFrame([*edges, (None, 1)], "a bigint, b bigint")
    assert_same_rows(connected_components(edges_df, edges_at_once=50), expected)


def _reference_rating_components(pairs):
    movies_by_user = defaultdict(set)
    for user, movie in pairs:
        movies_by_user[user].add(movie)
    for component in _reference_components(movies_by_user.values()):
        user_count = sum(movies <= component for movies in movies_by_user.values())
        yield from (
            (movie, min(component), len(component), user_count) for movie in component
        )


def test_movie_components_match_reference(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(150), rng.randrange(-20, 130)) for _ in range(190)] * 2
    assert_same_rows(
        find_movie_components(make_valid_ratings_df(spark, pairs)),
        list(_reference_rating_components(pairs)),
    )


def test_movie_components_match_reference_on_shared_tables(spark):
    data_dir = get_shared_data_dir("sf0.001")
    actual = rating_graph_components(spark, data_dir)
    column_names = ("movie_id", "component_id", "movie_count", "user_count")
    assert actual.dtypes == [(name, "bigint") for name in column_names]
    pairs = query_reference_rows(
        "SELECT user_id, movie_id FROM valid_ratings", data_dir
    )
    assert_same_rows(actual, list(_reference_rating_components(pairs)))


def _reference_neighbours(likes, length):
    fans_by_movie = defaultdict(set)
    for user, movie in likes:
        fans_by_movie[movie].add(user)
    for movie, fans in fans_by_movie.items():
        overlaps = {
            other: len(fans & other_fans)
            for other, other_fans in fans_by_movie.items()
            if other != movie
        }
        neighbours = sorted(
            (-Fraction(count**2, len(fans_by_movie[other])), other, count)
            for other, count in overlaps.items()
            if count >= 3
        )
        for position, (_, other, count) in enumerate(neighbours[:length], start=1):
            yield movie, position, other, count, count / math.sqrt(
                len(fans) * len(fans_by_movie[other])
            )


@pytest.mark.parametrize(
    ("heavy", "basket_size", "groups_per_slice"),
    [
        ([], 32, 25),
        ([120] * 4, 999, 999),
        ([120, 120, 100, 70, 50, 45], 32, 25),
        ([60] * 70, 32, 40),
    ],
    ids=["none", "twins", "six", "seventy"],
)
def test_neighbours_with_heavy_users(
    spark, monkeypatch, heavy, basket_size, groups_per_slice
):
    monkeypatch.setattr(co_occurrence, "BASKET_SIZE", basket_size)
    monkeypatch.setattr(co_occurrence, "GROUPS_PER_SLICE", groups_per_slice)
    monkeypatch.setattr(co_occurrence, "_ENTRIES_AT_ONCE", 300)
    rng = random.Random(8)
    samples = [rng.sample(range(120), size) for size in heavy]
    likes = [(~user, movie) for user, movies in enumerate(samples) for movie in movies]
    likes += [
        (user, int(80 * rng.random() ** 3)) for user in range(100) for _ in range(5)
    ]
    dislikes = [(user, 119, 3.5) for user in range(100)]
    actual = similarity.find_similar_movies(
        make_valid_ratings_df(spark, likes + dislikes), 4
    )
    assert_same_rows(actual, list(_reference_neighbours(likes, 4)))


def test_neighbours_ignore_duplicate_and_invalid_ratings(spark):
    likes = [
        (user, movie)
        for user in range(5)
        for movie in (-(2**63), 0, user % 2 + 1, 2**63 - 1)
    ]
    ratings = [(str(user), str(movie), "4.0", "1") for user, movie in likes] * 2
    # These invalid rows are synthetic test data.
    ratings += [(None, "2", "5.0", "1"), ("0", None, "5.0", "1"), ("0", "", "5.0", "1")]
    ratings += [("0", "2", None, "1"), ("2", "2", "5.0", None)]
    actual = similarity.find_similar_movies(
        get_valid_ratings(spark.createDataFrame(ratings, RATINGS))
    )
    assert_same_rows(actual, list(_reference_neighbours(likes, 10)))


def _make_likes_with_duplicate_fan_sets():
    """Build likes where one to seven movies share each fan set, producing many similarity ties."""
    rng = random.Random(9)
    fan_sets = [rng.sample(range(7), rng.randint(3, 6)) for _ in range(20)]
    fans_by_movie = [fans for fans in fan_sets for _ in range(rng.choice([1, 1, 2, 7]))]
    rng.shuffle(fans_by_movie)
    return [(user, movie) for movie, fans in enumerate(fans_by_movie) for user in fans]


@pytest.mark.parametrize("length", [1, 4])
def test_neighbours_with_duplicate_fan_sets_and_broadcast_disabled(
    spark, settings, length
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    likes = _make_likes_with_duplicate_fan_sets()
    actual = similarity.find_similar_movies(make_valid_ratings_df(spark, likes), length)
    assert_same_rows(actual, list(_reference_neighbours(likes, length)))


def test_pair_counts_shuffle_once_plus_once_for_duplicate_fan_sets(spark, monkeypatch):
    original_store, plans = workspace.store, []

    def store_spy(df, path, schema=None):
        if "other_movie_id" in df.columns:
            plans.append(get_executed_plan(df))
        return original_store(df, path, schema)

    monkeypatch.setattr(workspace, "store", store_spy)
    likes = _make_likes_with_duplicate_fan_sets()
    actual = similarity.find_similar_movies(make_valid_ratings_df(spark, likes))
    assert_same_rows(actual, list(_reference_neighbours(likes, 10)))
    ranking_plans = "".join(
        plan for plan in plans if "FlatMapGroupsInArrow" not in plan
    )
    assert ranking_plans.count("Exchange hashpartitioning") == 2


def test_basket_packing_round_trips_boundary_ids_and_weights(spark):
    boundary_values = [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(2**bits - offset for bits in (7, 56) for offset in (0, 1)),
    ]
    baskets = [
        [(5, 0)],
        sorted(zip(boundary_values, reversed(boundary_values))),
        [(-(2**63), 1), (2**63 - 1, 2)],
    ]
    baskets_df = spark.createDataFrame(
        zip(baskets), "basket array<struct<id: bigint, weight: bigint>>"
    )
    sizes, ids, weights = unpack_baskets(
        [row[0] for row in baskets_df.select(pack_basket("basket")).collect()]
    )
    assert list(sizes) == [1, 8, 2]
    assert list(zip(ids, weights)) == [entry for basket in baskets for entry in basket]


@pytest.mark.parametrize("stripes", [1, 2])
def test_replicated_groups_use_at_most_four_bytes_per_movie(spark, stripes):
    members = spark.range(600).selectExpr(
        "id % 2 AS group_id", "id * 999 AS movie_id", "id AS weight", "1L AS slices"
    )
    replicas = [
        row.others
        for row in co_occurrence._replicate_groups_to_tiles(
            members, 5, stripes
        ).collect()
    ]
    assert unpack_baskets(replicas)[0].sum() == 5 * 600
    assert sum(map(len, replicas)) <= 5 * 600 * 4


def _make_members_and_sizes(spark, groups):
    rows = [
        (group, movie, 7, 1) for group, movies in enumerate(groups) for movie in movies
    ]
    members = spark.createDataFrame(rows, ["group_id", "movie_id", "weight", "slices"])
    return members, members.groupBy("group_id").agg(F.count("*").alias("size"))


@pytest.mark.parametrize("stripes", [1, 2])
def test_group_replication_uses_one_shuffle(spark, stripes):
    members, _ = _make_members_and_sizes(spark, [range(20)] * 9)
    plan = get_executed_plan(
        co_occurrence._replicate_groups_to_tiles(members, 5, stripes)
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_tile_rows_list_each_assigned_movie_once(spark):
    rows = co_occurrence._build_tile_rows(
        *_make_members_and_sizes(spark, [range(20)] * 9), 5, 1
    ).collect()
    assert sorted(row.movie.movie_id for row in rows if row.movie) == list(range(20))
    assert not any(row.own for row in rows)


def test_only_large_group_baskets_are_materialized(spark, monkeypatch, written):
    monkeypatch.setattr(co_occurrence, "BASKET_SIZE", 30)
    co_occurrence._build_tile_rows(
        *_make_members_and_sizes(spark, [range(40), *[range(9)] * 50]), 5, 2
    ).collect()
    assert max(map(sum, written)) <= 5
