"""Per-user aggregates over the valid ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from reeltally.functions.genres import split_distinct_genres
from reeltally.functions.times import to_utc_year
from reeltally.operators.catalogue import join_genres, parse_catalogue
from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.ratings import (
    compute_rating_totals,
    sum_rating_totals,
    with_rating_avg,
)
from reeltally.session import ROWS_PER_TASK, compute_task_count

# Count by user hash bucket so that the collected counts stay small for any number of users.
_USER_BUCKETS = 1 << 14


def get_active_users(pairs: DataFrame, min_movies: int) -> DataFrame:
    """Return (user_id, movie_count) for users who rated at least ``min_movies`` movies."""
    users = pairs.groupBy("user_id").agg(F.count("*").alias("movie_count"))
    return users.filter(col("movie_count") >= min_movies)


def count_user_genres(
    pairs: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count rated movies as ``genre_count`` for each row of ``users`` and each ``genre``."""
    return (
        join_genres(pairs.join(users, "user_id"), movies)
        .groupBy(*users.columns, "genre")
        .agg(F.count("*").alias("genre_count"))
    )


def get_favourite_genres(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's most rated ``genre`` and its ``rating_count``, breaking ties by name."""
    counts = (
        join_genres(valid, movies)
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("rating_count"))
    )
    return top_n_per_group(counts, ["user_id"], [desc("rating_count"), "genre"]).drop(
        "position"
    )


def _join_genre_lists(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join each rating to every catalogue row of its movie; ``genres`` is null if unmatched.

    ``listing`` distinguishes duplicate catalogue rows with the same id and genres.
    """
    # Partition by a struct of both columns, so that the join gets its own shuffle and can split
    # a skewed movie id.
    duplicate_window = Window.partitionBy(struct("movie_id", "genres")).orderBy(
        "movie_id"
    )
    listing = row_number().over(duplicate_window).alias("listing")
    genre_lists = parse_catalogue(movies).select("movie_id", listing, "genres")
    ratings = valid.select("user_id", "movie_id", "rating", "rated_ts")
    # A shuffle hash join builds on a catalogue partition and streams the ratings without a sort.
    return ratings.join(genre_lists.hint("shuffle_hash"), "movie_id", "left")


def _profile_aggregates() -> list[Column]:
    period = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    return [*sum_rating_totals(), *period]


def _aggregate_by_genre(
    ratings_with_genres: DataFrame, num_tasks: int, *keys: str
) -> DataFrame:
    """Compute ``rating_count`` per key and ``genre`` in a single shuffle.

    Each rating is also counted under a null genre. Only that row holds the key's other totals.
    """
    movie_window = Window.partitionBy(*keys).orderBy("movie_id", "listing", "genres")
    labels = array_append(coalesce(split_distinct_genres("genres"), array()), lit(None))
    return (
        ratings_with_genres.repartition(num_tasks, *keys)
        .withColumn("movie_no", dense_rank().over(movie_window).cast("bigint"))
        .withColumn("genre", explode(labels))
        .selectExpr(
            *keys,
            "genre",
            "1 AS rating_count",
            "if(genre IS NULL, movie_no, NULL) AS movie_no",
            "if(genre IS NULL, rating, NULL) AS rating_sum",
            "if(genre IS NULL, rated_ts, NULL) AS first_ts",
            "if(genre IS NULL, rated_ts, NULL) AS last_ts",
        )
        .groupBy(*keys, "genre")
        .agg(F.max("movie_no").alias("movie_count"), *_profile_aggregates())
    )


def build_rater_profiles(movies: DataFrame, valid: DataFrame) -> DataFrame:
    """Compute each user's activity, mean rating, active period and favourite genre.

    Ratings are shuffled twice: by movie to join genres, then by user. An initial pass counts the
    ratings to size the tasks and detect skewed users who would fill a task alone. Their ratings
    are salted by movie id and the partial aggregates are then merged.
    """
    # A task holds its sorted ratings and their aggregates at the same time.
    rows_per_task = ROWS_PER_TASK // 2
    bucket = pmod(xxhash64("user_id"), _USER_BUCKETS)
    counts = dict(valid.groupBy(bucket).count().collect())
    total_rows = sum(counts.values())
    num_tasks = compute_task_count(valid.sparkSession, total_rows, rows_per_task)
    # A bucket's rows in excess of the average may all belong to one user.
    hot_buckets = [
        bucket_id
        for bucket_id, count in counts.items()
        if count - total_rows / _USER_BUCKETS > rows_per_task
    ]

    ratings_with_genres = _join_genre_lists(valid, movies)
    if hot_buckets:
        salt = when(bucket.isin(hot_buckets), pmod(xxhash64("movie_id"), num_tasks))
        totals = (
            _aggregate_by_genre(
                ratings_with_genres.withColumn("slice", salt),
                num_tasks,
                "user_id",
                "slice",
            )
            .repartition(num_tasks, "user_id")
            .groupBy("user_id", "genre")
            .agg(F.sum("movie_count").alias("movie_count"), *_profile_aggregates())
        )
    else:
        totals = _aggregate_by_genre(ratings_with_genres, num_tasks, "user_id")
    return totals.groupBy("user_id").agg(
        expr("max(rating_count) AS rating_count"),
        expr("max(movie_count) AS movie_count"),
        expr("max(rating_sum) / max(rating_count) AS rating_avg"),
        expr("timestamp_seconds(min(first_ts)) AS first_rated_at"),
        expr("timestamp_seconds(max(last_ts)) AS last_rated_at"),
        expr(
            "min_by(genre, struct(-rating_count, genre)) FILTER (WHERE genre IS NOT NULL)"
        ).alias("favourite_genre"),
    )


def compute_cohort_retention(valid: DataFrame) -> DataFrame:
    """Compute yearly retention and rating stats per cohort (UTC year of a user's first rating)."""
    yearly = compute_rating_totals(
        valid, "user_id", to_utc_year("rated_ts").alias("rated_year")
    )
    # In both windows, a partition holds only one row per calendar year.
    cohorts = (
        yearly.withColumn(
            "cohort_year", F.min("rated_year").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_year", "rated_year")
        .agg(F.count("*").alias("user_count"), *sum_rating_totals())
    )
    cohort_size = F.max("user_count").over(Window.partitionBy("cohort_year"))
    return with_rating_avg(cohorts).withColumn(
        "retained_share", col("user_count") / cohort_size
    )
