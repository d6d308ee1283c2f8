"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from reeltally.operators.catalogue import join_genres
from reeltally.operators.picks import get_top_unseen
from reeltally.operators.quality import find_duplicate_titles
from reeltally.operators.raters import (
    count_user_genres,
    build_rater_profiles,
    get_active_users,
)
from reeltally.operators.reports import get_best_per_year
from reeltally.operators.silver import build_typed_silver
from reeltally.operators.skew import salted_left_join
from reeltally.plans import charts, insights, quality, reports, updates
from reeltally.sources.tables import RawTables
from reeltally.sources.workspace import materialize
from tests.support import get_executed_plan, make_valid_ratings_df


@pytest.fixture
def nothing_is_small(settings):
    """Disable auto-broadcast and lower AQE thresholds so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.shuffle.partitions": "64",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.best_per_genre,
        reports.view_best_per_year,
        charts.top_ten_per_genre,
        quality.variant_reconciliation,
        updates.winner_changes,
    ],
)
def test_ratings_are_scanned_once_with_column_pruning(spark, awkward_dir, query):
    scans = re.findall(
        r"ReadSchema: (\S+)", get_executed_plan(query(spark, awkward_dir))
    )
    rating_scans = [
        scan for scan in scans if "rating:" in scan and "event_id" not in scan
    ]
    assert rating_scans == ["struct<movieid:string,rating:string>"]


@pytest.mark.parametrize("query", [reports.best_per_genre, reports.view_best_per_genre])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, awkward_dir))
    )


def test_seen_movies_are_limited_before_shuffle(spark):
    requests = spark.range(9).selectExpr(
        "id AS user_id", "'A' AS genre", "3 AS max_seen"
    )
    ranked_movies = spark.range(9).selectExpr(
        "'A' AS genre", "id + 1 AS rank", "id AS movie_id"
    )
    top_unseen = get_top_unseen(
        requests, ranked_movies, make_valid_ratings_df(spark, [(1, 1), (2, 0)]), 3
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(top_unseen))


def test_profiles_scan_ratings_once(spark, awkward_dir):
    plan = get_executed_plan(insights.rater_profiles(spark, awkward_dir))
    assert plan.count("ReadSchema: struct<userid") == 1


def test_listing_avoids_global_sort(spark, awkward_dir):
    plan = get_executed_plan(reports.list_by_year(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_report_filters_are_pushed_down_to_materialized_silver(spark, awkward_dir):
    tables = RawTables(spark, awkward_dir)
    silver = materialize(build_typed_silver(tables.movies, tables.ratings))
    assert "EqualTo(genre,Action)" in get_executed_plan(
        get_best_per_year(silver, "Action")
    )


def test_genre_join_uses_skew_join_for_hot_movie(spark, nothing_is_small):
    df = spark.range(0, 90_000, numPartitions=8)
    movies = df.selectExpr("string(id) AS movieid", "'' AS title", "'A|B' AS genres")
    ratings = df.selectExpr(
        "id AS user_id", "if(xxhash64(id) > 3e18, 1, id) AS movie_id"
    )
    result = join_genres(ratings, movies).groupBy("genre").agg(F.max("user_id"))
    assert "skew=true" in get_executed_plan(result)


def test_duplicate_titles_uses_skew_join_for_hot_title(spark, nothing_is_small):
    movies = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "string(id) AS movieid",
        "string(if(xxhash64(id) > 3e18, 1, id)) AS title",
        "'' AS genres",
    )
    assert "skew=true" in get_executed_plan(
        find_duplicate_titles(movies, make_valid_ratings_df(spark, [(1, 1)]))
    )


def test_hot_users_and_movies_use_skew_join_without_extra_config(
    spark, nothing_is_small
):
    df = spark.range(0, 400_000, numPartitions=8)
    movies = df.selectExpr("string(id) AS movieid", "'' AS title", "'A|B' AS genres")
    valid_df = df.selectExpr(
        "if(xxhash64(id) < -3e18, 1, id) AS user_id",
        "if(xxhash64(id) > 3e18, 1, id) AS movie_id",
        "4D AS rating",
        "id AS rated_ts",
    )
    counts = count_user_genres(
        valid_df, materialize(get_active_users(valid_df, 1)), movies
    )
    assert get_executed_plan(counts.filter("genre_count > 9")).count("skew=true") == 2
    assert "skew=true" in get_executed_plan(
        build_rater_profiles(movies, valid_df).filter("rating_count > 9")
    )


def test_salted_join_distributes_hot_key_without_aqe(spark, nothing_is_small, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(9_000).selectExpr("id", "if(id % 3 = 0, 1, id) AS key")
    lookup_df = materialize(df.groupBy("key").count().filter("key <> 2"))
    joined_df = salted_left_join(df, lookup_df, "key", "count", "id")
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup_df, "key", "left").collect()
    )
    assert (
        max(
            partition[1]
            for partition in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 900
    )
