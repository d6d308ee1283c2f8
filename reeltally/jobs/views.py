"""Register the silver layer and its reports as temporary views for SQL users. No data is written."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.cells import id_sql, rating_sql, text_sql
from reeltally.functions.genres import split_genres_sql
from reeltally.functions.sql_text import quote_identifier, quote_literal
from reeltally.functions.titles import extract_release_year_sql
from reeltally.operators.inspection import describe
from reeltally.operators.reports import (
    FEATURED_GENRES,
    MEAN_THEN_COUNT,
    RankingRule,
    build_report_names,
    sanitize_view_name,
)
from reeltally.sources.csv_files import read_export_csv

RAW_MOVIES = "raw_movies"
RAW_RATINGS = "raw_ratings"
RATING_STATS = "raw_rating_stats"
LIVE_SILVER = "live_silver"

_RATING_STATS_SQL = f"""
SELECT {text_sql("movieid")} AS movieid,
       count({text_sql("rating")}) AS rating_count,
       avg({rating_sql("rating")}) AS rating_avg
FROM {RAW_RATINGS}
GROUP BY ALL
"""

_LIVE_SILVER_SQL = f"""
SELECT {id_sql("movieid")} AS movie_id,
       {text_sql("title")} AS movie_name,
       {extract_release_year_sql("title")} AS year,
       explode({split_genres_sql("genres")}) AS genre,
       int(rating_count) AS rating_count,
       rating_avg
FROM {RAW_MOVIES} JOIN {RATING_STATS} USING (movieid)
"""


@dataclass(frozen=True)
class ViewsResult:
    """Output of the views job: column metadata for the views and sorted reports keyed by name."""

    columns: DataFrame
    reports: dict[str, DataFrame]


def _create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(name)} AS {query}")
    return spark.table(quote_identifier(name))


def build_report_query(
    silver_view: str,
    key: str,
    genre: str | None = None,
    ranking: RankingRule = MEAN_THEN_COUNT,
) -> str:
    """Build SQL for the top movie per ``key`` ('year' or 'genre'), within ``genre`` if given."""
    output_order = {"year": "year DESC", "genre": "genre"}[key]
    conditions = []
    if genre is not None:
        conditions.append(f"genre = {quote_literal(genre)}")
    if key == "year" and not ranking.ranks_unknown_year:
        conditions.append("year IS NOT NULL")
    rank_order = ", ".join(f"{metric} DESC" for metric in ranking.merits)
    return f"""
        WITH contest AS (
            SELECT *, row_number() OVER best_first AS position
            FROM {quote_identifier(silver_view)}
            WHERE {" AND ".join(conditions) or "true"}
            WINDOW best_first AS (
                PARTITION BY {key} ORDER BY {rank_order}, try_cast(movie_id AS BIGINT)
            )
        )
        SELECT {key}, movie_name, rating_avg, rating_count
        FROM contest
        WHERE position = 1
        ORDER BY {output_order}
    """


def register_reports(
    spark: SparkSession,
    silver_view: str,
    ranking: RankingRule = MEAN_THEN_COUNT,
    genres: Sequence[str] = FEATURED_GENRES,
) -> dict[str, DataFrame]:
    """Register each report as the view ``<silver_view>_best_<report>`` and return them by name."""
    queries = {
        key: build_report_query(silver_view, key, None, ranking)
        for key in ("year", "genre")
    }
    for name, genre in build_report_names(genres).items():
        queries[name] = build_report_query(silver_view, "year", genre, ranking)
    return {
        name: _create_view(
            spark, sanitize_view_name(f"{silver_view}_best_{name}"), query
        )
        for name, query in queries.items()
    }


def register_silver(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Register the raw, rating statistics and silver views, and return the silver DataFrame.

    As in text silver, ids are joined as strings and every non-empty rating is counted, but the
    output columns are typed.
    """
    movies.createOrReplaceTempView(RAW_MOVIES)
    ratings.createOrReplaceTempView(RAW_RATINGS)
    _create_view(movies.sparkSession, RATING_STATS, _RATING_STATS_SQL)
    return _create_view(movies.sparkSession, LIVE_SILVER, _LIVE_SILVER_SQL)


def run_views_job(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    genres: Sequence[str] = FEATURED_GENRES,
    **csv_options,
) -> ViewsResult:
    """Read both CSV inputs and register raw, statistics, silver and report views in the session."""
    for name in (LIVE_SILVER, RATING_STATS, RAW_RATINGS, RAW_MOVIES):
        spark.catalog.dropTempView(name)
    register_silver(*read_export_csv(spark, movies_path, ratings_path, **csv_options))
    columns = describe(
        {name: spark.table(name) for name in (RAW_MOVIES, RAW_RATINGS, LIVE_SILVER)}
    )
    return ViewsResult(columns, register_reports(spark, LIVE_SILVER, genres=genres))
