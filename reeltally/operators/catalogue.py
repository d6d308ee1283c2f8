"""Parse the movie catalogue and its change log into typed DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    explode,
    struct,
    unix_micros,
)

from reeltally.functions.cells import parse_id, read_text
from reeltally.functions.genres import split_genres, split_distinct_genres
from reeltally.functions.titles import extract_release_year, extract_year_text
from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.running import with_preceding_max


def parse_catalogue(movies: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse rows into (movie_id, title, genres) plus ``extra_cols``, with empty cells as null."""
    return movies.select(
        parse_id("movieid").alias("movie_id"),
        read_text("title").alias("title"),
        read_text("genres").alias("genres"),
        *extra_cols,
    )


def get_release_years(movies: DataFrame) -> DataFrame:
    """Return each movie's release year, as text and as a number."""
    return movies.select(
        parse_id("movieid").alias("movie_id"),
        extract_year_text("title").alias("year_text"),
        extract_release_year("title").alias("year"),
    )


def listed_genres(movies: DataFrame) -> DataFrame:
    """Explode each movie's genre list into one row per entry, keeping duplicates."""
    return parse_catalogue(movies).select(
        "movie_id",
        "title",
        extract_release_year("title").alias("year"),
        explode(split_genres("genres")).alias("genre"),
    )


def join_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each row once per distinct genre of its ``movie_id``, dropping rows with no genre.

    Genre arrays are exploded after the join, so each row is shuffled only once.
    """
    movie_genres = parse_catalogue(movies).select(
        "movie_id", split_distinct_genres("genres").alias("genre")
    )
    return df.join(movie_genres, "movie_id").withColumn("genre", explode("genre"))


def export_to_versions(movies: DataFrame) -> DataFrame:
    """Convert the catalogue export to initial versions that precede every change."""
    valid_movies = parse_catalogue(movies).filter("movie_id IS NOT NULL")
    return valid_movies.selectExpr(
        "*",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "true AS listed",
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert each change with a parseable movie id to the version it produces."""
    return (
        parse_catalogue(changes, "changed_at", "change_id", "change_type")
        .withColumn("listed", col("change_type") != "delete")
        .drop("change_type")
        .filter("movie_id IS NOT NULL")
    )


def _latest_first_order() -> list[Column]:
    return [desc_nulls_last("changed_at"), desc("change_id")]


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each movie, breaking ties by highest ``change_id``."""
    return top_n_per_group(versions, ["movie_id"], _latest_first_order()).drop(
        "position"
    )


def find_new_movies(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the first logged (movie_id, title, genres) of movies found only in the change log."""
    upserts = changes_to_versions(changes).filter("listed")
    first_versions = top_n_per_group(upserts, ["movie_id"], ["change_id"])
    new_movies = first_versions.join(parse_catalogue(movies), "movie_id", "left_anti")
    return new_movies.select("movie_id", "title", "genres")


def _union_versions(movies: DataFrame, changes: DataFrame) -> DataFrame:
    return export_to_versions(movies).unionByName(
        changes_to_versions(changes).distinct()
    )


def build_catalogue_history(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of movie versions, with ``valid_from`` and ``valid_to``.

    ``valid_from`` is null for exported versions and ``valid_to`` is null for current ones. A delete
    only closes the previous version, and versions superseded at the same timestamp are dropped.
    """
    # In latest-first order, the next change is the minimum preceding timestamp. Negate the
    # timestamps to find it with a running maximum.
    with_next_change = with_preceding_max(
        _union_versions(movies, changes),
        "next_change",
        -unix_micros("changed_at"),
        ["movie_id"],
        _latest_first_order(),
    )
    intervals = with_next_change.filter("listed").selectExpr(
        "movie_id",
        "change_id",
        "title",
        "genres",
        "changed_at AS valid_from",
        "timestamp_micros(-next_change) AS valid_to",
    )
    return intervals.filter("(valid_from = valid_to) IS NOT TRUE")


def join_catalogue_as_of(
    feed: DataFrame, movies: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each event to its movie's title and genres as of ``received_at``.

    Versions and events are unioned into one timeline per movie, and the latest version is
    forward-filled. This avoids a many-to-many join, so a movie may have any number of both.
    """
    version_rows = _union_versions(movies, changes).select(
        "movie_id",
        unix_micros("changed_at").alias("moment"),
        struct("changed_at", "change_id", "listed", "title", "genres").alias("version"),
    )
    event_rows = feed.select(
        parse_id("movieid").alias("movie_id"),
        unix_micros("received_at").alias("moment"),
        "event_id",
    ).distinct()
    timeline = version_rows.unionByName(event_rows, allowMissingColumns=True)
    # Nulls sort first: the export precedes everything, and a change precedes events with the same
    # timestamp.
    filled = with_preceding_max(
        timeline, "seen", "version", ["movie_id"], ["moment", "event_id"]
    )
    return filled.filter("event_id IS NOT NULL").selectExpr(
        "event_id",
        "movie_id",
        "coalesce(seen.listed, false) AS listed",
        "if(seen.listed, seen.title, NULL) AS title",
        "if(seen.listed, seen.genres, NULL) AS genres",
    )
