"""Test that approximate queries stay within their documented error bounds."""

import random
from itertools import combinations

import pytest

from reeltally.operators import audiences
from reeltally.operators.sketches import estimate_audience_between
from reeltally.plans import estimates
from reeltally.plans.definitions import to_timestamp_sql
from tests.support import (
    query_reference_rows,
    collect_rows,
    get_shared_data_dir,
    make_valid_ratings_df,
)

RATED_YEAR = f"year({to_timestamp_sql('ts')})"


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward_dir):
    return (
        awkward_dir
        if request.param == "awkward"
        else get_shared_data_dir(request.param)
    )


def test_approx_audience_size_is_within_tolerance(spark, data_dir, tmp_path):
    ratings_sql = f"(SELECT *, {RATED_YEAR} AS y FROM valid_ratings JOIN movie_genres USING (movie_id))"
    counts_sql = "count(*), count(DISTINCT user_id)"
    yearly_df = estimates.approx_audience_size(spark, data_dir, str(tmp_path))
    year_range_df = estimate_audience_between(
        spark.read.parquet(str(tmp_path / "sketches")), 2018, 2020
    )
    for df, query in (
        (
            yearly_df,
            f"SELECT genre, y, {counts_sql} FROM {ratings_sql} GROUP BY genre, ROLLUP (y)",
        ),
        (
            year_range_df,
            f"SELECT genre, {counts_sql} FROM {ratings_sql} WHERE y BETWEEN 2018 AND 2020 GROUP BY genre",
        ),
    ):
        exact = {row[:-1]: row[-1] for row in query_reference_rows(query, data_dir)}
        assert {row[:-1]: row[-1] for row in collect_rows(df)} == pytest.approx(
            exact, rel=0.04
        )


def test_approx_mean_quantiles_are_within_tolerance(spark, data_dir):
    query = """
        SELECT genre, list(mean) FROM movie_genres
        JOIN (SELECT movie_id, avg(stars) AS mean FROM valid_ratings GROUP BY 1) USING (movie_id)
        GROUP BY genre"""
    means_by_genre = dict(query_reference_rows(query, data_dir))
    rows = collect_rows(estimates.approx_mean_quantiles(spark, data_dir))
    assert len(rows) == 6 * len(means_by_genre)
    for genre, pct, count, estimate in rows:
        assert count == len(means_by_genre[genre]) and estimate in means_by_genre[genre]
        assert (
            100 * sum(mean <= estimate for mean in means_by_genre[genre])
            >= (pct - 1) * count
        )
        assert (
            100 * sum(mean < estimate for mean in means_by_genre[genre])
            <= (pct + 1) * count
        )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_approx_most_rated_is_within_tolerance(spark, size):
    query = f"""
        SELECT {RATED_YEAR} AS y, movie_id, count(*), sum(count(*)) OVER (PARTITION BY y)
        FROM valid_ratings GROUP BY y, movie_id"""
    rows = collect_rows(estimates.approx_most_rated(spark, get_shared_data_dir(size)))
    heavy_hitters = {row[:2]: row[2:] for row in rows}
    for year, movie_id, count, total in query_reference_rows(
        query, get_shared_data_dir(size)
    ):
        if (year, movie_id) in heavy_hitters:
            estimate, year_total = heavy_hitters.pop((year, movie_id))
            assert year_total == total
            assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total
        else:
            assert count < 0.005 * total
    assert not heavy_hitters


def test_audience_overlaps_are_exact_with_high_recall(spark, monkeypatch):
    monkeypatch.setattr(audiences, "_USERS_PER_SLICE", 7)
    rng = random.Random(9)
    users_by_movie = {}
    for movie_id in range(0, 400, 2):
        chunk_size = rng.randint(3, 9)
        user_pool = [-1, *rng.sample(range(5_000), 4 * chunk_size - 1)]
        users_by_movie[movie_id] = set(user_pool[: 3 * chunk_size])
        users_by_movie[movie_id + 1] = set(
            user_pool[: 2 * chunk_size - rng.choice([0, 0, 1])]
            + user_pool[3 * chunk_size :]
        )
    exact = {
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(users_by_movie.items(), 2)
        if min(len(left), len(right)) >= 10
        and 2 * len(left & right) >= len(left | right)
    }
    pairs = [(user, movie) for movie, users in users_by_movie.items() for user in users]
    actual = collect_rows(
        audiences.find_audience_overlaps(make_valid_ratings_df(spark, pairs * 2))
    )
    assert len(exact) > 80
    assert set(actual) <= exact and len(actual) == len(set(actual))
    assert len(actual) >= 0.9 * len(exact)


def test_audience_overlap_precision_and_recall_on_shared_dataset(spark):
    query = """
        WITH pairs AS (
            SELECT *, count(*) OVER (PARTITION BY movie_id) AS n
            FROM (SELECT DISTINCT user_id, movie_id FROM valid_ratings) QUALIFY n >= 10)
        SELECT a.movie_id, b.movie_id, count(*), count(*) / (a.n + b.n - count(*)) AS share
        FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
        GROUP BY a.movie_id, b.movie_id, a.n, b.n HAVING share >= 0.5"""
    exact = set(query_reference_rows(query, get_shared_data_dir("sf0.1")))
    result_df = estimates.approx_shared_audiences(spark, get_shared_data_dir("sf0.1"))
    assert result_df.schema.simpleString() == (
        "struct<movie_a:bigint,movie_b:bigint,shared_users:bigint,overlap:double>"
    )
    actual = collect_rows(result_df)
    assert len(actual) == len(exact.intersection(actual)) >= 0.9 * len(exact) > 100
