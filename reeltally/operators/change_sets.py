"""Change data capture for the silver table, so downstream copies can avoid a full reload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_union, coalesce, col, explode, expr, when

from reeltally.functions.genres import split_genres
from reeltally.functions.titles import extract_release_year
from reeltally.operators.catalogue import (
    changes_to_versions,
    get_latest_versions,
    export_to_versions,
)
from reeltally.operators.ratings import cast_events, cast_ratings


def _compute_stats_before_and_after(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    export_ratings = cast_ratings(ratings).selectExpr(
        "NULL AS event_id", "movie_id", "rating"
    )
    return (
        export_ratings.union(cast_events(feed).distinct())
        .groupBy("movie_id")
        .agg(
            expr("bool_or(event_id IS NULL) AS was_rated"),
            expr("count(rating) FILTER (WHERE event_id IS NULL) AS old_count"),
            expr("count(rating) AS rating_count"),
            expr("avg(rating) AS rating_avg"),
        )
    )


def _silver_genres(in_silver_col: str, genres_col: str) -> Column:
    return coalesce(when(col(in_silver_col), split_genres(genres_col)), array())


def compute_silver_changes(
    movies: DataFrame, ratings: DataFrame, feed: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return an insert, update or delete for each (movie_id, genre) whose silver rows change.

    To refresh the silver table built from the export, replace each key's ``old_copies`` rows with
    ``new_copies`` rows of the given values. The diff is computed per movie, without building
    either version of the table.
    """
    export_versions = export_to_versions(movies)
    old_movies = export_versions.selectExpr(
        "movie_id", "title AS old_title", "genres AS old_genres"
    )
    changed_pairs = (
        get_latest_versions(export_versions.unionByName(changes_to_versions(changes)))
        .join(old_movies, "movie_id", "left")
        .join(_compute_stats_before_and_after(ratings, feed), "movie_id")
        .withColumn("old", _silver_genres("was_rated", "old_genres"))
        .withColumn("new", _silver_genres("listed", "genres"))
        .withColumn("genre", explode(array_union("old", "new")))
        .withColumn(
            "old_copies", expr("bigint(size(old) - size(array_remove(old, genre)))")
        )
        .withColumn(
            "new_copies", expr("bigint(size(new) - size(array_remove(new, genre)))")
        )
        .filter(
            "old_copies <> new_copies OR old_count <> rating_count OR NOT old_title <=> title"
        )
    )
    new_values = {
        "movie_name": col("title"),
        "year": extract_release_year("title"),
        "rating_count": col("rating_count"),
        "rating_avg": col("rating_avg"),
    }
    return changed_pairs.select(
        "movie_id",
        "genre",
        expr(
            "if(old_copies = 0, 'insert', if(new_copies = 0, 'delete', 'update')) AS action"
        ),
        "old_copies",
        "new_copies",
        *(
            when(col("new_copies") > 0, value).alias(name)
            for name, value in new_values.items()
        ),
    )
