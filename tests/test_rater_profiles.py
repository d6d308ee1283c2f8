"""Tests for rater profile results and shuffles, covering typical and heavy users."""

import re

import pytest

from reeltally.operators import raters
from reeltally.operators.ratings import get_valid_ratings
from reeltally.sources.schemas import RATINGS
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_movies_df,
    make_valid_ratings_df,
)


def _get_user_shuffle_keys(profiles):
    plan = re.sub(r"#\d+L?", "", get_executed_plan(profiles))
    return re.findall(r"Exchange hashpartitioning\((user_id.*?), \d+\)", plan)


def test_ratings_are_shuffled_by_user_once(spark):
    valid_df = make_valid_ratings_df(
        spark, [(user, movie) for user in range(30) for movie in range(3)]
    )
    profiles = raters.build_rater_profiles(
        make_movies_df(spark, [(1, "", "A|B")]), valid_df
    )
    assert _get_user_shuffle_keys(profiles) == ["user_id"]


def test_heavy_user_uses_salted_aggregation(spark, monkeypatch):
    monkeypatch.setattr(raters, "ROWS_PER_TASK", 40)
    valid_df = make_valid_ratings_df(
        spark, [(1, movie % 70) for movie in range(90)] + [(2, 1)]
    )
    profiles = raters.build_rater_profiles(
        make_movies_df(spark, [(1, "", "A|B")]), valid_df
    )
    assert _get_user_shuffle_keys(profiles) == ["user_id", "user_id, slice"]
    counts = profiles.select("user_id", "rating_count", "movie_count")
    assert_same_rows(counts, [(1, 90, 70), (2, 1, 1)])


@pytest.mark.parametrize("rows_per_task", [4, 9_999], ids=["sliced", "whole"])
def test_profiles_handle_invalid_rows_and_duplicate_catalogue_ids(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(raters, "ROWS_PER_TASK", rows_per_task)
    # The invalid and duplicate rows are synthetic test data.
    movie_genres = [(1, "B|A|B"), (2, "B"), (3, None), (4, ""), (5, "|"), ("x", "A")]
    movie_genres += [(7, "C"), ("07", "C"), ("007", "D")]
    movies = make_movies_df(
        spark, [(movie, "", genres) for movie, genres in movie_genres]
    )
    ratings = [
        *[("1", "1", "4.0", "10")] * 2,
        ("1", "2", "1.0", "30"),
        ("2", "1", "2.5", "20"),
        *(("3", movie, "3.0", movie) for movie in ("3", "4", "99")),
        ("4", "5", "0.5", "40"),
        ("5", "7", "5.0", "50"),
        ("5", "2", "1.0", "60"),
        (None, "1", "4.0", "10"),
        ("6", None, "4.0", "10"),
        ("6", "1", None, "10"),
        ("6", "1", "4.0", None),
    ]
    actual = raters.build_rater_profiles(
        movies, get_valid_ratings(spark.createDataFrame(ratings, RATINGS))
    )
    epoch_columns = {
        name: actual[name].cast("bigint")
        for name in ("first_rated_at", "last_rated_at")
    }
    expected = [
        (1, 3, 2, 3.0, 10, 30, "B"),
        (2, 1, 1, 2.5, 20, 20, "A"),
        (3, 3, 3, 3.0, 3, 99, None),
        (4, 1, 1, 0.5, 40, 40, ""),
        # A rating is counted once per matching catalogue row.
        (5, 4, 4, 4.0, 50, 60, "C"),
    ]
    assert_same_rows(actual.withColumns(epoch_columns), expected)
