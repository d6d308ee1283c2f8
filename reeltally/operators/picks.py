"""Recommend the top-ranked movies that a user has not rated yet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lead, least, lit

from reeltally.operators.catalogue import join_genres
from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.raters import get_favourite_genres
from reeltally.operators.ratings import compute_rating_totals, with_rating_avg
from reeltally.operators.reports import MEAN_THEN_COUNT
from reeltally.operators.running import with_row_number
from reeltally.session import run_concurrently
from reeltally.sources.workspace import materialize_and_clean_up, materialize


def get_top_unseen(
    requests: DataFrame, charts: DataFrame, seen: DataFrame, length: int
) -> DataFrame:
    """Return the top ``length`` movies the user has not seen from each request's genre chart.

    ``charts`` holds (genre, rank, movie_id, ...) with consecutive ranks from 1, and ``seen`` holds
    (user_id, movie_id). ``requests`` holds (user_id, genre, max_seen, ...), where ``max_seen`` is
    an upper bound on how many of the chart's movies the user has seen. The result has the columns
    of ``requests`` and ``charts``, plus a ``position``.

    A gaps-and-islands approach avoids joining users to entire charts: find the ranks where each
    run of seen movies starts or ends, then take the first gaps between those runs. The cost is
    linear in ``seen``, and the result is exact even for a user who has seen nearly everything.
    """
    request_cols = requests.columns
    # Prune ranks that no request can reach; the rest is usually small enough to broadcast.
    max_rank = requests.select(F.max("max_seen") + length).scalar()
    charts = materialize(charts.filter(col("rank") <= max_rank))
    seen_ranks = (
        seen.select("user_id", "movie_id")
        .join(charts.select("genre", "rank", "movie_id"), "movie_id")
        .join(requests, ["user_id", "genre"])
        .filter(f"rank < max_seen + {length:d}")
        .select(*request_cols, "rank")
    )
    # Mark a sentinel rank 0 as seen for every request, so every gap follows a run.
    run_boundaries = (
        seen_ranks.unionByName(requests.withColumn("rank", lit(0)))
        .selectExpr(
            *request_cols, "stack(2, rank, true, rank + 1, false) AS (rank, itself)"
        )
        .groupBy(*request_cols, "rank")
        .agg(
            expr("bool_or(itself) AS is_seen"),
            expr("bool_or(NOT itself) AS follows_seen"),
        )
        .filter("is_seen <> follows_seen")
    )
    rank_window = Window.partitionBy(*request_cols).orderBy("rank")
    gaps = (
        top_n_per_group(run_boundaries, request_cols, ["rank"], 2 * length + 1)
        .withColumn(
            "size", least(lead("rank").over(rank_window) - col("rank"), lit(length))
        )
        .filter("NOT is_seen")
        .withColumn("earlier", F.sum("size").over(rank_window) - col("size"))
        .filter(f"earlier < {length:d}")
    )
    positions = f"sequence(int(earlier + 1), int(least(earlier + size, {length:d})))"
    return (
        gaps.withColumn("position", explode(expr(positions)))
        .selectExpr(*request_cols, "position", "rank + position - earlier - 1 AS rank")
        .join(charts, ["genre", "rank"])
    )


@materialize_and_clean_up
def recommend_from_favourite_genre(
    movies: DataFrame, valid: DataFrame, length: int = 3, min_ratings: int = 10
) -> DataFrame:
    """Recommend the top movies in each user's favourite genre that they have not rated."""
    valid = materialize(valid.select("user_id", "movie_id", "rating"))
    stats = with_rating_avg(compute_rating_totals(valid, "movie_id"))
    candidates = join_genres(stats.filter(col("rating_count") >= min_ratings), movies)
    favourite_genres = get_favourite_genres(valid, movies).withColumnRenamed(
        "rating_count", "max_seen"
    )
    requests, charts = run_concurrently(
        valid.sparkSession,
        lambda: materialize(favourite_genres),
        lambda: with_row_number(candidates, "rank", ["genre"], MEAN_THEN_COUNT.order()),
    )
    return get_top_unseen(requests, charts, valid, length).select(
        "user_id", "position", "genre", "movie_id", "rating_avg"
    )
