"""Test per-year win probability estimates against hand-calculated values."""

import pytest

from reeltally.operators import chances
from tests.support import make_movies_df, make_valid_ratings_df


def test_higher_rating_count_breaks_ties_and_exact_ties_split_probability(
    spark, monkeypatch
):
    monkeypatch.setattr(chances, "_MOVIES_AT_ONCE", 2)
    all_five_stars_prob = (11 / 12) ** 12
    cases = [
        ("Twin (2000)", [5.0] * 10, (1 - all_five_stars_prob) / 2),
        ("Other Twin (2000)", [5.0] * 10, (1 - all_five_stars_prob) / 2),
        ("One Slip (2000)", [5.0] * 11 + [1.0], all_five_stars_prob),
        ("Hopeless (2000)", [4.5] * 500, 0),
        ("Alone (2001)", [0.5, 3.0] * 5, 1),
        ("Too Few (2001)", [5.0] * 9, None),
        ("No Year", [5.0] * 10, None),
    ]
    indexed_cases = list(enumerate(cases, start=-3))
    movies_df = make_movies_df(
        spark, [(movie_id, title, None) for movie_id, (title, _, _) in indexed_cases]
    )
    ratings_df = make_valid_ratings_df(
        spark,
        [
            (1, movie_id, rating)
            for movie_id, (_, ratings, _) in indexed_cases
            for rating in ratings
        ],
    )
    result_df = chances.estimate_win_probabilities(movies_df, ratings_df)
    assert result_df.columns == [
        "movie_id",
        "year",
        "rating_count",
        "rating_avg",
        "win_chance",
    ]
    actual = {row.movie_id: row.win_chance for row in result_df.collect()}
    expected = {
        movie_id: prob for movie_id, (_, _, prob) in indexed_cases if prob is not None
    }
    assert actual == pytest.approx(expected, abs=0.03)
    assert sum(actual.values()) == pytest.approx(2)
