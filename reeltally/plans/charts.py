"""Queries for tied winners, top-N lists, and current and historical rankings."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import chances, charts
from reeltally.operators.activity import compute_yearly_totals
from reeltally.operators.ratings import get_valid_ratings
from reeltally.operators.silver import build_rated_movies
from reeltally.plans.definitions import RANKING_ORDER, to_timestamp_sql, with_ctes
from reeltally.sources.tables import RawTables


def tied_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked movies for each release year, including ties."""
    tables = RawTables(spark, data_dir)
    return charts.find_tied_winners(build_rated_movies(tables.movies, tables.ratings))


TIED_WINNERS_SQL = with_ctes(f"""
    SELECT *, count(*) OVER (PARTITION BY year) AS winner_count
    FROM (
        SELECT DISTINCT year, movie_id, movie_name, rating_avg, rating_count
        FROM typed_silver WHERE year IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY year ORDER BY {RANKING_ORDER}) = 1
    )""")


def top_ten_per_genre(
    spark: SparkSession, data_dir: str, length: int = 10, min_ratings: int = 10
) -> DataFrame:
    """Return a deterministic top-N list per genre of movies with at least ``min_ratings`` ratings."""
    tables = RawTables(spark, data_dir)
    return charts.get_top_movies_per_genre(
        build_rated_movies(tables.movies, tables.ratings), length, min_ratings
    )


TOP_TEN_PER_GENRE_SQL = with_ctes(
    f"""
    SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY {RANKING_ORDER}, movie_id))::INT
               AS position, movie_id, movie_name, rating_avg, rating_count
    FROM (SELECT DISTINCT * FROM typed_silver) WHERE rating_count >= 10 QUALIFY position <= 10"""
)


def weighted_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top 250 by Bayesian average, which adjusts for low rating counts."""
    tables = RawTables(spark, data_dir)
    return charts.rank_by_weighted_score(
        tables.movies, get_valid_ratings(tables.ratings)
    )


WEIGHTED_CHART_SQL = with_ctes("""
    SELECT (row_number() OVER (ORDER BY score DESC, movie_id))::INT AS position, *
    FROM (
        SELECT movie_id, title AS movie_name, avg(stars) AS rating_avg, count(*) AS rating_count,
               (sum(stars) + 25 * (SELECT avg(stars) FROM valid_ratings)) / (count(*) + 25) AS score
        FROM catalogue JOIN valid_ratings USING (movie_id) GROUP BY movie_id, title
    ) QUALIFY position <= 250""")


def year_end_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked movie per genre as of the end of each calendar year."""
    tables = RawTables(spark, data_dir)
    return charts.find_year_end_leaders(
        tables.movies, compute_yearly_totals(get_valid_ratings(tables.ratings))
    )


YEAR_END_LEADERS_SQL = with_ctes(f"""
    WITH dated AS (SELECT *, year({to_timestamp_sql("ts")})::INT AS rated_year FROM valid_ratings)
    SELECT as_of_year, genre, movie_id, rating_avg, rating_count
    FROM movie_genres JOIN (
        SELECT as_of_year, movie_id, avg(stars) AS rating_avg, count(*) AS rating_count
        FROM dated JOIN (SELECT DISTINCT rated_year AS as_of_year FROM dated)
            ON rated_year <= as_of_year
        GROUP BY ALL
    ) USING (movie_id)
    WHERE rating_count >= 10
    QUALIFY row_number() OVER (
        PARTITION BY as_of_year, genre ORDER BY {RANKING_ORDER}, movie_id) = 1""")


def movie_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every movie within each of its genres, both overall and by release year."""
    tables = RawTables(spark, data_dir)
    return charts.rank_movies_within_genres(
        build_rated_movies(tables.movies, tables.ratings)
    )


MOVIE_STANDINGS_SQL = with_ctes(f"""
    SELECT movie_id, genre, year,
           rank() OVER (PARTITION BY genre ORDER BY {RANKING_ORDER}) AS genre_place,
           count(*) OVER (PARTITION BY genre) AS genre_size,
           if(year IS NULL, NULL, rank() OVER (PARTITION BY genre, year ORDER BY {RANKING_ORDER}))
               AS year_place
    FROM (SELECT DISTINCT * FROM typed_silver)""")


def winner_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's probability of being the best of its release year, given sampling noise."""
    tables = RawTables(spark, data_dir)
    return chances.estimate_win_probabilities(
        tables.movies, get_valid_ratings(tables.ratings)
    )
