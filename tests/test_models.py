"""Tests for the models using reference implementations and unseen data."""

import random
from collections import Counter
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from reeltally.models.content_score import ContentScoreModel
from reeltally.models.genre_suggestion import GenreSuggester
from reeltally.models.rating_model import RatingModel
from reeltally.models.recommendation import recommend
from reeltally.models.segments import segment_users_by_genre
from tests.support import (
    assert_same_rows,
    make_movies_df,
    collect_rows,
    make_valid_ratings_df,
)

CATALOGUE_SCHEMA = "movie_id bigint, title string, genres string"


def _read_evaluation(output_dir):
    return pd.read_parquet(output_dir / "evaluation")


def _rmse(y_true, y_pred):
    return ((y_true - y_pred) ** 2).mean() ** 0.5


def test_rating_model_handles_unseen_users_and_movies(spark):
    movies = make_movies_df(
        spark, [(1, "a", "Good"), (2, "b", "Bad"), (3, "c", "Good")]
    )
    ratings = [
        (user, movie, rating)
        for user in range(20)
        for movie, rating in ((1, 5.0), (2, 1.0))
    ]
    model = RatingModel.fit(movies, make_valid_ratings_df(spark, ratings))
    test_df = make_valid_ratings_df(spark, [(99, movie) for movie in (1, 2, 3, 4)])
    predictions = dict(
        collect_rows(model.predict(test_df).select("movie_id", "prediction"))
    )
    assert (
        predictions[2] < predictions[4] == 3.0 < predictions[3] == predictions[1] <= 5.0
    )


def test_rare_title_word_affects_prediction(spark):
    common_title = " ".join(f"w{chr(0x4E00 + i)}" for i in range(600))
    movies = [(movie, common_title, None) for movie in range(5)] + [
        (5, "Gem", None),
        (6, "Dud", None),
    ]
    ratings = [(1, movie, {5: 5.0, 6: 1.0}.get(movie, 3.0)) for movie in range(7)]
    model = ContentScoreModel.fit(
        make_movies_df(spark, movies), make_valid_ratings_df(spark, ratings * 9)
    )
    test_df = spark.createDataFrame(
        [(7, "Gem", None), (8, "Dud", None)], CATALOGUE_SCHEMA
    )
    predictions = dict(collect_rows(model.predict(test_df)))
    assert predictions[7] > 3.1 > 2.9 > predictions[8]


@pytest.mark.parametrize("stars", [(4.0, 4.0), (3.0, 5.0)])
def test_content_score_falls_back_to_mean_without_features(spark, stars):
    movies = make_movies_df(spark, [(0, None, None), (1, None, None)])
    ratings = make_valid_ratings_df(spark, [(1, *pair) for pair in enumerate(stars)])
    model = ContentScoreModel.fit(movies, ratings)
    test_df = spark.createDataFrame(
        [(7, None, None), (8, "New (2025)", "Drama")], CATALOGUE_SCHEMA
    )
    assert_same_rows(model.predict(test_df), [(7, 4.0), (8, 4.0)])


def test_genre_suggestion_uses_most_predictive_word(spark):
    train_rows = [("The Ghoul", "Horror")] * 20 + [("The Kiss", "Romance|")] * 30
    train_rows += [("Ghoul", "(unclassified)")] * 90 + [("Zed", "Western")]
    suggester = GenreSuggester.fit(
        make_movies_df(spark, [(n, *row) for n, row in enumerate(train_rows)])
    )
    expected = [("GHOUL, The (1999)", "Horror"), ("Zed", "Romance"), (None, "Romance")]
    test_rows = [(n, title, "Western") for n, (title, _) in enumerate(expected)]
    suggestions = suggester.suggest(spark.createDataFrame(test_rows, CATALOGUE_SCHEMA))
    assert_same_rows(suggestions.select("title", "suggested_genre"), expected)


def test_recommendation_lists_are_filled_with_available_unseen_movies(spark):
    rng = random.Random(11)
    catalogue = [
        (movie, None, rng.choice(["A", "B", "A|B|A", "C|", None]))
        for movie in range(60)
    ]
    sizes = [9, 10, 25, 40, 52, 57, 58, *(rng.randint(5, 30) for _ in range(30))]
    seen_by_user = {
        user: set(rng.sample(range(2, 60), size)) for user, size in enumerate(sizes)
    }
    seen_by_user |= {98: set(range(100, 110)), 99: set(range(1, 60))}
    pairs = [(user, movie) for user, seen in seen_by_user.items() for movie in seen]
    recommendations = recommend(
        make_movies_df(spark, catalogue), make_valid_ratings_df(spark, pairs * 2)
    )
    by_popularity = sorted(
        range(60),
        key=lambda movie: -sum(movie in seen for seen in seen_by_user.values()),
    )
    baseline = [
        (user, position, movie)
        for user, seen in seen_by_user.items()
        if len(seen) >= 10
        for position, movie in enumerate(
            [m for m in by_popularity if m not in seen][:10], start=1
        )
    ]
    assert_same_rows(recommendations.baseline, baseline)
    personal = collect_rows(recommendations.personal)
    assert sorted(row[:2] for row in personal) == sorted(row[:2] for row in baseline)
    assert len({(user, movie) for user, _, movie in personal}) == len(personal)
    assert all(
        movie < 60 and movie not in seen_by_user[user] for user, _, movie in personal
    )


def test_recommendations_cover_preferred_genres_and_score_all_movie_genres(spark):
    catalogue = [(movie, None, "ABCDE"[movie // 10]) for movie in range(50)]
    catalogue += [(movie, None, "Z") for movie in range(100, 130)]
    catalogue += [(200, None, "A|Z"), (201, None, "A|B")]
    background_ratings = [
        (user, movie) for user in range(1, 4) for movie in range(100, 130)
    ]
    target_user_ratings = [(0, movie) for movie in range(50) if movie % 10 < 8]
    one_off_ratings = [
        (1_000 + movie, movie) for movie in (9, 19, 29, 39, 49, 200, 201)
    ]
    valid_df = make_valid_ratings_df(
        spark, background_ratings + target_user_ratings + one_off_ratings
    )
    personal = recommend(
        make_movies_df(spark, catalogue), valid_df, length=6
    ).personal.where("user_id = 0")
    assert {row.movie_id for row in personal.collect()} == {9, 19, 29, 39, 49, 201}


def _brute_force_recommendations(catalogue, seen_by_user, taste_weight):
    movie_genres = {
        movie: set(genres.split("|")) if genres else set()
        for movie, _, genres in catalogue
    }
    rater_counts = Counter(movie for seen in seen_by_user.values() for movie in seen)
    active_users = {
        user: seen for user, seen in seen_by_user.items() if len(seen) >= 10
    }
    global_counts = Counter(
        genre
        for seen in active_users.values()
        for movie in seen
        for genre in movie_genres[movie]
    )
    total = sum(map(len, active_users.values()))
    recommendations = []
    for user, seen in active_users.items():
        user_counts = Counter(genre for movie in seen for genre in movie_genres[movie])
        scores = []
        for movie in movie_genres.keys() - seen:
            lifts = [
                (user_counts[g] + 1) / (len(seen) * global_counts[g] / total + 1)
                for g in movie_genres[movie]
            ]
            scores.append(
                (
                    -round(
                        rater_counts[movie] * np.mean(lifts or 1) ** taste_weight, 6
                    ),
                    movie,
                )
            )
        recommendations += [
            (user, position, movie)
            for position, (_, movie) in enumerate(sorted(scores)[:10], 1)
        ]
    return recommendations


def test_only_top_candidates_per_user_are_materialized(spark, written):
    rng = random.Random(13)
    catalogue = [(movie, None, "ABCDEFGH"[movie % 8]) for movie in range(160)]
    seen_by_user = {user: set(rng.sample(range(160), 10)) for user in range(60)}
    valid_df = make_valid_ratings_df(
        spark, [(user, movie) for user, seen in seen_by_user.items() for movie in seen]
    )
    personal = recommend(make_movies_df(spark, catalogue), valid_df).personal
    assert_same_rows(
        personal, _brute_force_recommendations(catalogue, seen_by_user, 2.0)
    )
    assert max(map(sum, written)) == 10 * len(seen_by_user)


def test_recommendations_span_all_stripes_and_lower_ranked_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr("reeltally.models.shelves.SHELVES_PER_STRIPE", 12)
    rng = random.Random(14)
    catalogue = [(movie, None, "A" if movie < 90 else None) for movie in range(150)]
    catalogue += [
        (movie, None, "|".join(rng.sample("ABCDEFG", 3))) for movie in range(150, 300)
    ]
    seen_by_user = {
        user: set(rng.sample(range(300), rng.randint(8, 40))) for user in range(30)
    }
    seen_by_user |= {
        100 + size: set(range(size)) for size in (30, 31, 35, 40, 60, 85, 145, 296)
    }
    valid_df = make_valid_ratings_df(
        spark, [(user, movie) for user, seen in seen_by_user.items() for movie in seen]
    )
    personal = recommend(make_movies_df(spark, catalogue), valid_df).personal
    assert_same_rows(
        personal, _brute_force_recommendations(catalogue, seen_by_user, 2.0)
    )


def test_top_recommendation_can_have_low_popularity_rank(spark):
    catalogue = [(movie, None, "A|Z" if movie < 200 else "A") for movie in range(211)]
    seen_by_user = {
        0: set(range(201, 211)),
        1: set(range(201)),
        2: set(range(200)),
        3: set(range(200)),
    }
    catalogue += [(movie, None, "Z") for movie in range(300, 600)]
    seen_by_user[4] = set(range(300, 600))
    valid_df = make_valid_ratings_df(
        spark, [(user, movie) for user, seen in seen_by_user.items() for movie in seen]
    )
    personal = recommend(make_movies_df(spark, catalogue), valid_df).personal
    assert (0, 1, 200) in collect_rows(personal)
    assert_same_rows(
        personal, _brute_force_recommendations(catalogue, seen_by_user, 2.0)
    )


@pytest.mark.parametrize("taste_weight", [2.0, -1.0])
def test_recommendations_match_brute_force(spark, taste_weight):
    rng = random.Random(5)
    genre_lists = (
        "|".join(rng.choices("ABCDEF", k=rng.randint(0, 4))) or None for _ in range(300)
    )
    catalogue = [(movie, None, genres) for movie, genres in enumerate(genre_lists)]
    seen_by_user = {98: set(range(45, 300)), 99: set(range(5, 300))}
    for user in range(40):
        preferred_genre = rng.choice("ABCDEF")
        weights = [
            8 if preferred_genre in (genres or "") else 1
            for _, _, genres in catalogue[40:]
        ]
        seen_by_user[user] = set(
            rng.choices(range(40, 300), weights, k=rng.randint(5, 80))
        )
    valid_df = make_valid_ratings_df(
        spark, [(user, movie) for user, seen in seen_by_user.items() for movie in seen]
    )
    recommendations = recommend(
        make_movies_df(spark, catalogue), valid_df, taste_weight=taste_weight
    )
    assert_same_rows(
        recommendations.personal,
        _brute_force_recommendations(catalogue, seen_by_user, taste_weight),
    )


def test_segmentation_separates_users_differing_only_in_rare_genres(spark):
    common_genres = "|".join(f"G{i}" for i in range(40))
    catalogue = [
        (movie, None, f"{common_genres}|Rare{movie // 10}") for movie in range(20)
    ]
    pairs = [
        (user, 10 * (user % 2) + movie) for user in range(4) for movie in range(10)
    ]
    result = segment_users_by_genre(
        make_movies_df(spark, catalogue),
        make_valid_ratings_df(spark, pairs),
        segments=2,
    )
    segment_by_user = dict(collect_rows(result.members.drop("movie_count")))
    assert (
        segment_by_user[0]
        == segment_by_user[2]
        != segment_by_user[1]
        == segment_by_user[3]
    )


@pytest.mark.parametrize(
    "catalogue", [[], [(movie, None, "A|B") for movie in range(10)]]
)
def test_fewer_profiles_than_segments(spark, catalogue):
    pairs = [(user, movie) for user in (1, 2) for movie in range(10)]
    result = segment_users_by_genre(
        make_movies_df(spark, catalogue), make_valid_ratings_df(spark, pairs)
    )
    assert_same_rows(result.members, [(1, 10, 0), (2, 10, 0)])
