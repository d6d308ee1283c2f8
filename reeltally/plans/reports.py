"""Queries for best-movie reports and sorted listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.views import LIVE_SILVER, register_silver, build_report_query
from reeltally.operators import reports
from reeltally.operators.reports import FEATURED_GENRES, MEAN_ONLY
from reeltally.operators.silver import (
    build_rated_movies,
    text_silver,
    build_typed_silver,
)
from reeltally.plans.definitions import RANKING_ORDER, with_ctes
from reeltally.sources.tables import RawTables


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = RawTables(spark, data_dir)
    return tables.movies, tables.ratings


def best_movies_sql(
    silver: str, group_keys: str, predicate: str = "true", order: str = RANKING_ORDER
) -> str:
    """Return DuckDB SQL for the best movie per group among ``silver`` rows matching ``predicate``."""
    return with_ctes(
        f"""
        SELECT {group_keys}, movie_name, rating_avg, rating_count FROM {silver} WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY {order}, movie_id::BIGINT) = 1"""
    )


def best_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best movie per release year, ranked by mean rating, then rating count."""
    # No need to explode genres: a movie's values in this report are the same for every genre.
    return reports.get_best_per_year(build_rated_movies(*_load_inputs(spark, data_dir)))


def best_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best movie per genre, ranked by mean rating, then rating count."""
    return reports.get_best_per_genre(
        build_typed_silver(*_load_inputs(spark, data_dir))
    )


def best_action_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best Action movie per release year."""
    return reports.get_best_per_year(
        build_typed_silver(*_load_inputs(spark, data_dir)), genre="Action"
    )


def best_romance_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best Romance movie per release year."""
    return reports.get_best_per_year(
        build_typed_silver(*_load_inputs(spark, data_dir)), genre="Romance"
    )


def best_per_genre_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best movie per genre and release year."""
    return reports.get_best_per_genre_and_year(
        build_typed_silver(*_load_inputs(spark, data_dir))
    )


_KNOWN_YEAR_FILTER = "year IS NOT NULL"
_ACTION_FILTER = "genre = 'Action'"
_ROMANCE_FILTER = "genre = 'Romance'"
BEST_PER_YEAR_SQL = best_movies_sql("typed_silver", "year", _KNOWN_YEAR_FILTER)
BEST_PER_GENRE_SQL = best_movies_sql("typed_silver", "genre")
BEST_ACTION_SQL = best_movies_sql(
    "typed_silver", "year", f"{_KNOWN_YEAR_FILTER} AND {_ACTION_FILTER}"
)
BEST_ROMANCE_SQL = best_movies_sql(
    "typed_silver", "year", f"{_KNOWN_YEAR_FILTER} AND {_ROMANCE_FILTER}"
)
BEST_PER_GENRE_AND_YEAR_SQL = best_movies_sql(
    "typed_silver", "genre, year", _KNOWN_YEAR_FILTER
)


def _query_silver_view(
    spark: SparkSession, data_dir: str, key: str, genre: str | None = None
) -> DataFrame:
    register_silver(*_load_inputs(spark, data_dir))
    return spark.sql(build_report_query(LIVE_SILVER, key, genre))


def view_best_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the silver view with Spark SQL for the best movie per release year."""
    return _query_silver_view(spark, data_dir, "year")


def view_best_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the silver view with Spark SQL for the best movie per genre."""
    return _query_silver_view(spark, data_dir, "genre")


def view_best_action_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the silver view with Spark SQL for the best Action movie per release year."""
    return _query_silver_view(spark, data_dir, "year", "Action")


def view_best_romance_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the silver view with Spark SQL for the best Romance movie per release year."""
    return _query_silver_view(spark, data_dir, "year", "Romance")


VIEW_BEST_PER_YEAR_SQL = best_movies_sql("view_silver", "year", _KNOWN_YEAR_FILTER)
VIEW_BEST_PER_GENRE_SQL = best_movies_sql("view_silver", "genre")
VIEW_BEST_ACTION_SQL = best_movies_sql(
    "view_silver", "year", f"{_KNOWN_YEAR_FILTER} AND {_ACTION_FILTER}"
)
VIEW_BEST_ROMANCE_SQL = best_movies_sql(
    "view_silver", "year", f"{_KNOWN_YEAR_FILTER} AND {_ROMANCE_FILTER}"
)


def text_best_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best movie per year in text silver by mean rating, including the unknown year."""
    return reports.get_best_per_year(
        text_silver(*_load_inputs(spark, data_dir)), ranking=MEAN_ONLY
    )


def text_best_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best movie per genre in text silver by mean rating."""
    return reports.get_best_per_genre(
        text_silver(*_load_inputs(spark, data_dir)), MEAN_ONLY
    )


def text_best_action_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best Action movie per year in text silver by mean rating."""
    return reports.get_best_per_year(
        text_silver(*_load_inputs(spark, data_dir)), "Action", MEAN_ONLY
    )


def text_best_romance_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best Romance movie per year in text silver by mean rating."""
    return reports.get_best_per_year(
        text_silver(*_load_inputs(spark, data_dir)), "Romance", MEAN_ONLY
    )


_MEAN_ORDER = "rating_avg DESC NULLS LAST"
TEXT_BEST_PER_YEAR_SQL = best_movies_sql("text_silver", "year", order=_MEAN_ORDER)
TEXT_BEST_PER_GENRE_SQL = best_movies_sql("text_silver", "genre", order=_MEAN_ORDER)
TEXT_BEST_ACTION_SQL = best_movies_sql(
    "text_silver", "year", _ACTION_FILTER, _MEAN_ORDER
)
TEXT_BEST_ROMANCE_SQL = best_movies_sql(
    "text_silver", "year", _ROMANCE_FILTER, _MEAN_ORDER
)


def list_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten text silver rows ordered by year, then descending mean rating."""
    return reports.build_listing(text_silver(*_load_inputs(spark, data_dir)), "year")


def list_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten text silver rows ordered by genre, then descending mean rating."""
    return reports.build_listing(text_silver(*_load_inputs(spark, data_dir)), "genre")


def list_genre_by_year(
    spark: SparkSession, data_dir: str, genres: Sequence[str] = FEATURED_GENRES
) -> DataFrame:
    """Return each given genre's first ten text silver rows by year, then descending mean rating."""
    return reports.build_genre_listings(
        text_silver(*_load_inputs(spark, data_dir)), genres
    )


def _listing_sql(key: str) -> str:
    return with_ctes(f"""
        SELECT (row_number() OVER (ORDER BY {key} NULLS FIRST, {_MEAN_ORDER}, movie_id::BIGINT))::INT
                   AS position, {key}, movie_name, rating_avg
        FROM text_silver QUALIFY position <= 10""")


LIST_BY_YEAR_SQL = _listing_sql("year")
LIST_BY_GENRE_SQL = _listing_sql("genre")
LIST_GENRE_BY_YEAR_SQL = with_ctes(
    f"""
    SELECT genre, (row_number() OVER (
               PARTITION BY genre ORDER BY year NULLS FIRST, {_MEAN_ORDER}, movie_id::BIGINT
           ))::INT AS position, year, movie_name, rating_avg
    FROM text_silver WHERE {_ACTION_FILTER} OR {_ROMANCE_FILTER} QUALIFY position <= 10"""
)
