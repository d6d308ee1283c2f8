"""Aggregations by genre. A movie is counted once per distinct genre label."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    expr,
    grouping,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    trunc,
    when,
    zeroifnull,
)

from reeltally.functions.genres import split_distinct_genres
from reeltally.functions.times import to_utc_date
from reeltally.operators.catalogue import join_genres, parse_catalogue
from reeltally.operators.ratings import (
    compute_rating_totals,
    sum_rating_totals,
    with_rating_avg,
)
from reeltally.operators.silver import join_rating_stats
from reeltally.sources.workspace import materialize


def compute_genre_decade_totals(movies: DataFrame, valid: DataFrame) -> DataFrame:
    """Aggregate movies and ratings by genre and release decade, by genre, by decade and overall.

    Each movie gets one extra row with a null genre. Subtotals across genres use only that row,
    which avoids double-counting movies with several genres.
    """
    movie_genres = join_rating_stats(
        parse_catalogue(movies), compute_rating_totals(valid, "movie_id")
    ).select(
        explode(array_append(split_distinct_genres("genres"), lit(None))).alias(
            "genre"
        ),
        expr("CAST(year div 10 * 10 AS INT) AS decade"),
        "rating_count",
        "rating_sum",
    )
    totals = movie_genres.groupingSets(
        [["genre", "decade"], ["genre"]], "genre", "decade"
    ).agg(
        (grouping("decade") == 0).alias("by_decade"),
        count("*").alias("movie_count"),
        *sum_rating_totals(),
    )
    by_genre = isnotnull("genre")
    by_decade = col("by_decade")
    level = (
        when(by_genre & by_decade, "genre_decade")
        .when(by_genre, "genre")
        .when(by_decade, "decade")
        .otherwise("all")
    )
    return with_rating_avg(totals).select(level.alias("level"), "*").drop("by_decade")


def compute_genre_pair_stats(movies: DataFrame, valid: DataFrame) -> DataFrame:
    """Compute the movie count, lift and rating stats for each pair of co-occurring genres.

    Movies are pre-aggregated by genre set, so pairs are generated once per distinct set.
    """
    genre_sets = materialize(
        parse_catalogue(movies)
        .filter("genres IS NOT NULL")
        .join(compute_rating_totals(valid, "movie_id"), "movie_id", "left")
        .groupBy(sort_array(split_distinct_genres("genres")).alias("labels"))
        .agg(count("*").alias("movie_count"), *sum_rating_totals())
    )
    total_movies = genre_sets.select(F.sum("movie_count").cast("double")).scalar()
    exploded_sets = genre_sets.select(
        "*", posexplode("labels").alias("index", "genre_a")
    )
    genre_sizes = exploded_sets.groupBy("genre_a").agg(
        F.sum("movie_count").cast("double")
    )
    pairs = (
        exploded_sets.withColumn(
            "genre_b", expr("explode(slice(labels, index + 2, size(labels)))")
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("movie_count").alias("movie_count"), *sum_rating_totals())
    )
    return (
        with_rating_avg(pairs)
        .join(genre_sizes.toDF("genre_a", "size_a"), "genre_a")
        .join(genre_sizes.toDF("genre_b", "size_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "movie_count",
            (col("movie_count") * total_movies / expr("size_a * size_b")).alias("lift"),
            zeroifnull("rating_count").alias("rating_count"),
            "rating_avg",
        )
    )


def compute_monthly_genre_trend(
    movies: DataFrame, valid: DataFrame, months: int = 12
) -> DataFrame:
    """Aggregate each genre's ratings per UTC month and over ``months`` trailing calendar months."""
    month_start = trunc(to_utc_date("rated_ts"), "month").alias("month_start")
    monthly_totals = (
        join_genres(compute_rating_totals(valid, "movie_id", month_start), movies)
        .groupBy("genre", "month_start")
        .agg(*sum_rating_totals())
    )
    # Window partitions stay small: each genre has one row per month, regardless of rating volume.
    trailing_window = (
        Window.partitionBy("genre")
        .orderBy(expr("12 * year(month_start) + month(month_start)"))
        .rangeBetween(1 - months, 0)
    )
    trailing_count = F.sum("rating_count").over(trailing_window)
    trailing_avg = F.sum("rating_sum").over(trailing_window) / trailing_count
    return with_rating_avg(
        monthly_totals.withColumns(
            {"trailing_count": trailing_count, "trailing_avg": trailing_avg}
        )
    )
