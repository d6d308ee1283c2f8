"""Personalized recommendations of the movies an active user is likely to rate next."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reeltally.functions.genres import split_distinct_genres
from reeltally.models.shelves import SCORE_DIGITS, score_top_candidates
from reeltally.operators.catalogue import parse_catalogue
from reeltally.operators.picks import get_top_unseen
from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.raters import count_user_genres, get_active_users
from reeltally.operators.ratings import get_rated_pairs
from reeltally.operators.running import with_row_number
from reeltally.session import run_concurrently
from reeltally.sources.workspace import materialize

# Key of the overall ranking. Genre group keys start with their genre count, so they cannot collide.
_OVERALL_KEY = "|"
# Number of candidates per genre group, as a multiple of the recommendation list length.
_CANDIDATE_MULTIPLIER = 4


@dataclass(frozen=True)
class Recommendations:
    """Personalized recommendations and a popularity baseline, as (user_id, position, movie_id)."""

    personal: DataFrame
    baseline: DataFrame

    def evaluate(self, events: DataFrame) -> DataFrame:
        """Count each method's hits against later valid events, and its distinct movies."""
        recommended = self.personal.withColumn("method", lit("personal")).unionByName(
            self.baseline.withColumn("method", lit("baseline"))
        )
        holdout_pairs = get_rated_pairs(events).withColumn("hit", lit(True))
        return (
            recommended.join(holdout_pairs, ["user_id", "movie_id"], "left")
            .groupBy("method")
            .agg(
                count("hit").alias("hits"),
                count_distinct("movie_id").alias("distinct_movies"),
            )
        )


def _rank_by_popularity(movies: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rank all catalogue movies by rater count, overall and within each genre group."""
    genres = sort_array(
        array_distinct(flatten(collect_list(split_distinct_genres("genres"))))
    )
    group_key = concat_ws("|", size("labels"), "labels")
    rater_counts = materialize(
        parse_catalogue(movies)
        .filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(genres.alias("labels"))
        .join(pairs.groupBy("movie_id").count(), "movie_id", "left")
        .select(
            explode(array(group_key, lit(_OVERALL_KEY))).alias("genre"),
            "movie_id",
            zeroifnull("count").alias("raters"),
            "labels",
        )
    )
    return with_row_number(
        rater_counts, "rank", ["genre"], [desc("raters"), "movie_id"]
    )


class _GenreAffinities:
    """Genre *lift*: how often each active user rates a genre relative to its baseline rate."""

    def __init__(self, movies: DataFrame, pairs: DataFrame, min_movies: int):
        self._users = materialize(get_active_users(pairs, min_movies))
        self._counts = materialize(count_user_genres(pairs, self._users, movies))
        total_movie_count = self._users.select(F.sum("movie_count")).scalar()
        totals = self._counts.groupBy("genre").agg(F.sum("genre_count").alias("usual"))
        self._usual = materialize(
            totals.withColumn("usual", col("usual") / total_movie_count)
        )

    def requests(self, user_genres: DataFrame | None = None) -> DataFrame:
        """Build a :func:`get_top_unseen` request for each (user_id, genre) in ``user_genres``.

        By default, request the overall ranking for every user.
        """
        users = self._users.withColumn("max_seen", col("movie_count"))
        if user_genres is None:
            return users.withColumn("genre", lit(_OVERALL_KEY))
        return materialize(
            user_genres.select("user_id", "genre").join(users, "user_id")
        )

    def facts(self) -> DataFrame:
        """Return one ``movie_count`` row per user and one ``genre_count`` row per user and genre."""
        return self._users.unionByName(
            self._counts.drop("movie_count"), allowMissingColumns=True
        )

    def fronts(self, group_rankings: DataFrame, depth: int) -> DataFrame:
        """Collect each genre group's top ``depth`` movies for :func:`score_top_candidates`."""
        candidate = when(col("rank") <= depth, struct("rank", "movie_id", "raters"))
        candidates = (
            group_rankings.filter(col("rank") <= depth + 1)
            .groupBy(col("genre").alias("shelf"))
            .agg(
                sort_array(collect_list(candidate)).alias("front"),
                (F.max("rank") > depth).alias("goes_on"),
            )
        )
        # A group without genres gets a placeholder genre that nobody has rated, so its lift is 1.
        label = expr(
            "struct(coalesce(genre, '|') AS genre, zeroifnull(usual) AS usual)"
        )
        labels = (
            group_rankings.filter("rank = 1")
            .selectExpr("genre AS shelf", "explode_outer(labels) AS genre")
            .join(self._usual, "genre", "left")
            .groupBy("shelf")
            .agg(sort_array(collect_list(label)).alias("labels"))
        )
        return materialize(candidates.join(labels, "shelf").drop("shelf"))

    def with_mean_lift(self, candidates: DataFrame) -> DataFrame:
        """Return one row per (user_id, movie_id, raters) with the ``mean_lift`` over its genres."""
        return (
            candidates.withColumn("genre", explode_outer("labels"))
            .join(self._usual, "genre", "left")
            .join(self._counts.drop("movie_count"), ["user_id", "genre"], "left")
            .groupBy("user_id", "movie_id", "raters")
            .agg(avg(self._lift()).alias("mean_lift"))
        )

    @staticmethod
    def _lift() -> Column:
        # Add-one smoothing keeps a single movie in a rare genre from inflating the lift.
        return expr(
            "(zeroifnull(genre_count) + 1) / (movie_count * zeroifnull(usual) + 1)"
        )


def _get_top_unseen_movies(
    rankings: DataFrame,
    seen: DataFrame,
    affinities: _GenreAffinities,
    length: int,
    taste_weight: float,
) -> DataFrame:
    """Return each user's ``length`` highest-scoring unseen movies.

    The top candidates of each genre group suffice for nearly every user. If a user has seen most
    of a relevant group's candidates, its next unseen movies are also scored, whatever their rank.
    """
    depth = _CANDIDATE_MULTIPLIER * length
    candidates = affinities.fronts(rankings, depth)
    results = materialize(
        score_top_candidates(affinities.facts(), candidates, seen, length, taste_weight)
    )
    scores = results.filter("score IS NOT NULL")
    exhausted_groups = results.filter("score IS NULL")
    if not exhausted_groups.isEmpty():
        requests = affinities.requests(exhausted_groups.join(rankings, "movie_id"))
        unseen = get_top_unseen(
            requests, rankings, seen.join(requests, "user_id", "semi"), length
        )
        fallback_candidates = affinities.with_mean_lift(
            unseen.filter(col("rank") > depth)
        )
        score = col("raters") * F.pow("mean_lift", taste_weight)
        scores = scores.union(fallback_candidates.select("user_id", "movie_id", score))
    rounded = scores.withColumn("score", F.round("score", SCORE_DIGITS))
    return top_n_per_group(rounded, ["user_id"], [desc("score"), "movie_id"], length)


def recommend(
    movies: DataFrame,
    valid: DataFrame,
    length: int = 10,
    min_movies: int = 10,
    taste_weight: float = 2.0,
) -> Recommendations:
    """Recommend unrated catalogue movies to each user who rated at least ``min_movies`` movies.

    Each list holds the user's highest-scoring unrated movies, with ties broken by lowest movie id.
    A movie's score is ``raters * mean_lift ** taste_weight``, where ``mean_lift`` is the user's
    mean lift over its genres. A list is shorter than ``length`` only if no unrated movies remain.
    """
    pairs = materialize(get_rated_pairs(valid))
    rankings, affinities = run_concurrently(
        valid.sparkSession,
        lambda: materialize(_rank_by_popularity(movies, pairs)),
        lambda: _GenreAffinities(movies, pairs, min_movies),
    )
    by_group, overall = (
        rankings.filter(f"genre {op} '{_OVERALL_KEY}'") for op in ("<>", "=")
    )

    def materialize_lists(df: DataFrame) -> DataFrame:
        return materialize(df.select("user_id", "position", "movie_id"))

    personal, baseline = run_concurrently(
        valid.sparkSession,
        lambda: materialize_lists(
            _get_top_unseen_movies(by_group, pairs, affinities, length, taste_weight)
        ),
        lambda: materialize_lists(
            get_top_unseen(affinities.requests(), overall, pairs, length)
        ),
    )
    return Recommendations(personal, baseline)
