"""Tests comparing prior rating counts and means with a brute-force reference."""

import random
import re

import pytest

from reeltally.operators import activity
from reeltally.operators.ratings import get_valid_ratings
from reeltally.sources import workspace
from reeltally.sources.schemas import RATINGS
from tests.support import assert_same_rows, get_executed_plan, make_valid_ratings_df


def _reference_prior_stats(ratings, row, key_index):
    prior_ratings = [
        other[2]
        for other in ratings
        if other[key_index] == row[key_index] and other[3] < row[3]
    ]
    return len(prior_ratings), (
        sum(prior_ratings) / len(prior_ratings) if prior_ratings else None
    )


@pytest.mark.parametrize("per_period", [40, 9_999])
def test_only_ratings_and_result_are_fully_materialized(
    spark, monkeypatch, written, per_period
):
    monkeypatch.setattr(activity, "RATINGS_PER_PERIOD", per_period)
    rng = random.Random(15)

    def sample_skewed(hot_value, upper_bound):
        return rng.choice([hot_value, rng.randrange(1, upper_bound)])

    ratings = [
        (
            sample_skewed(0, 40),
            sample_skewed(0, 40),
            rng.randint(1, 10) / 2,
            sample_skewed(70, 200),
        )
        for _ in range(500)
    ]
    ratings += ratings[:20]
    expected = [
        (
            *row,
            *_reference_prior_stats(ratings, row, 1),
            *_reference_prior_stats(ratings, row, 0),
        )
        for row in ratings
    ]
    actual = activity.with_prior_means(make_valid_ratings_df(spark, ratings))
    assert_same_rows(
        actual.withColumn("rated_at", actual.rated_at.cast("bigint")), expected
    )
    assert [row_count for row_count in map(sum, written) if row_count > 30] == [
        len(ratings)
    ] * 2


def _assert_prior_stats(actual, ratings):
    expected = [
        (
            *row,
            *_reference_prior_stats(ratings, row, 1),
            *_reference_prior_stats(ratings, row, 0),
        )
        for row in ratings
    ]
    assert_same_rows(
        actual.withColumn("rated_at", actual.rated_at.cast("bigint")), expected
    )


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the executed plan for every subsequent `store`, `first` and `count` call."""
    dataframe_cls = type(spark.range(0))
    captured_plans = []

    def spy_on(target, name):
        original = getattr(target, name)

        def spy(df, *args):
            captured_plans.append(get_executed_plan(df))
            return original(df, *args)

        monkeypatch.setattr(target, name, spy)

    spy_on(workspace, "store")
    spy_on(dataframe_cls, "first")
    spy_on(dataframe_cls, "count")
    return captured_plans


@pytest.mark.parametrize(("per_period", "scans"), [(20, 4), (9_999, 2)])
def test_user_and_movie_stats_share_scans(spark, monkeypatch, plans, per_period, scans):
    monkeypatch.setattr(activity, "RATINGS_PER_PERIOD", per_period)
    ratings = [(second % 2, second % 3, 4.0, second + 1) for second in range(90)]
    _assert_prior_stats(
        activity.with_prior_means(make_valid_ratings_df(spark, ratings)), ratings
    )
    rating_scan_pattern = (
        r"ReadSchema: struct<(?:(?:user_id|movie_id|rating|rated_ts):\w+,?)+>"
    )
    assert len(re.findall(rating_scan_pattern, "".join(plans))) == scans


@pytest.mark.parametrize("busy_side", ["user", "movie"])
def test_hot_user_or_movie_with_duplicate_and_invalid_rows(
    spark, monkeypatch, busy_side
):
    monkeypatch.setattr(activity, "RATINGS_PER_PERIOD", 10)
    pairs = [(1, other) if busy_side == "user" else (other, 1) for other in range(15)]
    ratings = [(*pair, sum(pair) % 5 + 0.5, sum(pair) % 7 + 1) for pair in pairs] * 2
    # These invalid rows are synthetic test data.
    invalid_rows = [(None, "1", "4", "1"), ("1", "", "4", "1"), ("1", "1", None, "1")]
    invalid_rows += [("1", "1", "4.2", "1"), ("1", "1", "4", None)]
    raw_df = spark.createDataFrame(
        [tuple(map(str, row)) for row in ratings] + invalid_rows, RATINGS
    )
    _assert_prior_stats(activity.with_prior_means(get_valid_ratings(raw_df)), ratings)


def test_statically_empty_input_returns_no_rows(spark):
    assert (
        activity.with_prior_means(
            make_valid_ratings_df(spark, [(1, 1)]).limit(0)
        ).collect()
        == []
    )
