"""Silver layer: one row per rated movie and listed genre, with its year, rating count and mean.

The typed form joins on numeric ids and counts parseable ratings. The text form joins on raw id
strings, keeps the year as a string and counts every non-empty rating.

Ratings are aggregated to one row per movie before the join and genres are exploded after it, so
both sides of the join have one row per movie and there is no hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from reeltally.functions.cells import read_text
from reeltally.functions.genres import split_genres, split_distinct_genres
from reeltally.functions.titles import extract_release_year, extract_year_text
from reeltally.operators.catalogue import parse_catalogue
from reeltally.operators.ratings import compute_rating_stats, compute_text_rating_stats


def join_rating_stats(catalogue: DataFrame, stats: DataFrame) -> DataFrame:
    """Inner-join typed catalogue rows that have genres to ``stats``, appending its columns."""
    return (
        catalogue.filter("genres IS NOT NULL")
        .join(stats, "movie_id")
        .select(
            "movie_id",
            col("title").alias("movie_name"),
            extract_release_year("title").alias("year"),
            "genres",
            *(column for column in stats.columns if column != "movie_id"),
        )
    )


def explode_genre_list(rated_movies: DataFrame, distinct: bool = False) -> DataFrame:
    """Explode ``genres`` into one row per ``genre``; ``distinct`` deduplicates the labels."""
    labels = split_distinct_genres("genres") if distinct else split_genres("genres")
    return rated_movies.withColumn("genres", explode(labels)).withColumnRenamed(
        "genres", "genre"
    )


def build_rated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build the typed silver movies from the raw inputs, without exploding their genres."""
    return join_rating_stats(parse_catalogue(movies), compute_rating_stats(ratings))


def build_typed_silver(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build the typed silver table from the raw inputs."""
    return explode_genre_list(build_rated_movies(movies, ratings))


def text_silver(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build the text silver table from the raw inputs; ``year`` is '' if the title has none."""
    rated_movies = movies.join(compute_text_rating_stats(ratings), "movieid").select(
        col("movieid").alias("movie_id"),
        read_text("title").alias("movie_name"),
        extract_year_text("title").alias("year"),
        "genres",
        "rating_count",
        "rating_avg",
    )
    return explode_genre_list(rated_movies)
