"""Queries for the individual cleaning steps that convert raw text to typed rows."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.deliveries import RatingFileLoader
from reeltally.operators import catalogue, ratings
from reeltally.operators.csv_lines import parse_lines
from reeltally.plans.definitions import (
    YEAR,
    YEAR_TEXT,
    parse_integer_sql,
    to_timestamp_sql,
    number,
    parse_seconds_sql,
    with_ctes,
)
from reeltally.sources.schemas import MOVIE_HEADER
from reeltally.sources.tables import RawTables
from reeltally.sources.workspace import new_scratch_path


def typed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each row's movie id and rating to numeric types; unparseable values become null."""
    return ratings.cast_ratings(RawTables(spark, data_dir).ratings)


TYPED_RATINGS_SQL = with_ctes("""
    SELECT nullif(userid, '') AS userid, movie_id, stars32 AS rating,
           nullif(rated_ts, '') AS rated_ts
    FROM rating_values""")


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the release year from each title as both a string and an integer."""
    return catalogue.get_release_years(RawTables(spark, data_dir).movies)


EXTRACT_YEAR_SQL = with_ctes(
    f"SELECT movie_id, {YEAR_TEXT} AS year_text, {YEAR} AS year FROM catalogue"
)


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalogue into one row per movie and listed genre."""
    return catalogue.listed_genres(RawTables(spark, data_dir).movies)


EXPLODE_GENRES_SQL = with_ctes(f"""
    SELECT movie_id, title, {YEAR} AS year, unnest(string_split(genres, '|')) AS genre
    FROM catalogue""")


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of parseable ratings per numeric movie id."""
    return ratings.compute_rating_stats(RawTables(spark, data_dir).ratings)


RATING_STATS_SQL = with_ctes("""
    SELECT movie_id, count(stars32) AS rating_count, avg(stars32) AS rating_avg
    FROM rating_values GROUP BY movie_id""")


def rating_stats_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean per raw movie id string, matching the text job."""
    return ratings.compute_text_rating_stats(RawTables(spark, data_dir).ratings)


RATING_STATS_TEXT_SQL = with_ctes(
    "SELECT movieid, rating_count, rating_avg FROM text_stats"
)


def _split_lines_sql(table: str, num_columns: int) -> str:
    field_pattern = '("(?:[^"]|"")*"|[^",]*)'
    return f"""
        SELECT line_id,
               if(regexp_full_match(line_text || ',', '({field_pattern},)+'),
                  regexp_extract_all(line_text || ',', '{field_pattern},', 1), NULL) AS fields,
               [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN fields]
                   AS cells,
               CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN len(fields) < {num_columns} THEN 'short'
                    WHEN len(fields) > {num_columns} THEN 'long' ELSE 'ok' END AS status
        FROM {table} WHERE line_no <> 1 AND line_text <> ''"""


def movies_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw catalogue CSV lines into string columns and flag malformed lines."""
    records = parse_lines(RawTables(spark, data_dir).movie_csv_lines, MOVIE_HEADER)
    return records.select("line_id", "status", *MOVIE_HEADER)


MOVIES_CSV_SCAN_SQL = f"""
    SELECT line_id, status, cells[1] AS movieid, cells[2] AS title, cells[3] AS genres
    FROM ({_split_lines_sql("movie_csv_lines", 3)})"""


def ratings_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw ratings CSV lines into a typed table, loading each file only once."""
    loader = RatingFileLoader(spark, output or new_scratch_path(spark))
    loader.load(RawTables(spark, data_dir).rating_csv_lines)
    return loader.ratings().drop("file_name", "line_no")


RATINGS_CSV_INGEST_SQL = f"""
    SELECT line_id, status, {parse_integer_sql("cells[1]")} AS user_id, {parse_integer_sql("cells[2]")} AS movie_id,
           {number("cells[3]", "FLOAT")} AS rating, {to_timestamp_sql(parse_seconds_sql("cells[4]"))} AS rated_at
    FROM ({_split_lines_sql("rating_csv_lines", 4)})"""
