"""Analytical queries on genres, movies and users, based on valid ratings."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import activity, genres, picks, raters
from reeltally.operators.ratings import get_valid_ratings
from reeltally.plans.definitions import YEAR, to_timestamp_sql, with_ctes
from reeltally.session import limit_task_size
from reeltally.sources.tables import RawTables


def genre_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and release decade, with subtotals that count each movie once."""
    tables = RawTables(spark, data_dir)
    return genres.compute_genre_decade_totals(
        tables.movies, get_valid_ratings(tables.ratings)
    )


GENRE_DECADE_TOTALS_SQL = with_ctes(f"""
    WITH rated AS (
        SELECT movie_id, {YEAR} // 10 * 10 AS decade, stars
        FROM catalogue JOIN valid_ratings USING (movie_id) WHERE genres IS NOT NULL
    )
    SELECT if(grouping(decade) = 0, 'genre_decade', 'genre') AS level, genre, decade,
           count(DISTINCT movie_id) AS movie_count, count(*) AS rating_count,
           avg(stars) AS rating_avg
    FROM rated JOIN movie_genres USING (movie_id) GROUP BY genre, ROLLUP (decade)
    UNION ALL
    SELECT if(grouping(decade) = 0, 'decade', 'all'), NULL, decade,
           count(DISTINCT movie_id), count(*), avg(stars)
    FROM rated GROUP BY ROLLUP (decade) HAVING count(*) > 0""")


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and rating statistics for genre pairs."""
    tables = RawTables(spark, data_dir)
    return genres.compute_genre_pair_stats(
        tables.movies, get_valid_ratings(tables.ratings)
    )


GENRE_PAIRS_SQL = with_ctes("""
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM movie_genres)
    SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT movie_id) AS movie_count,
           movie_count * (SELECT count(genres) FROM catalogue) / (a.size * b.size) AS lift,
           count(stars) AS rating_count, avg(stars) AS rating_avg
    FROM sized a JOIN sized b USING (movie_id) LEFT JOIN valid_ratings USING (movie_id)
    WHERE a.genre < b.genre GROUP BY a.genre, b.genre, a.size, b.size""")


def monthly_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rating count and mean per genre, with a trailing 12-month mean."""
    tables = RawTables(spark, data_dir)
    return genres.compute_monthly_genre_trend(
        tables.movies, get_valid_ratings(tables.ratings)
    )


MONTHLY_GENRE_TREND_SQL = with_ctes(f"""
    WITH monthly AS (
        SELECT genre, date_trunc('month', {to_timestamp_sql("ts")})::DATE AS month_start,
               count(*) AS n, sum(stars) AS total
        FROM valid_ratings JOIN movie_genres USING (movie_id) GROUP BY ALL
    )
    SELECT a.genre, a.month_start, a.n AS rating_count, a.total / a.n AS rating_avg,
           sum(b.n)::BIGINT AS trailing_count, sum(b.total) / sum(b.n) AS trailing_avg
    FROM monthly a JOIN monthly b
        ON a.genre = b.genre AND date_diff('month', b.month_start, a.month_start) BETWEEN 0 AND 11
    GROUP BY ALL""")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating histogram, exact median and standard deviation."""
    return activity.compute_rating_distribution(
        get_valid_ratings(RawTables(spark, data_dir).ratings)
    )


RATING_DISTRIBUTION_SQL = with_ctes(f"""
    SELECT movie_id, count(*) AS rating_count,
           [{", ".join(f"count(*) FILTER (stars * 2 = {half_stars})" for half_stars in range(1, 11))}]
               AS histogram,
           median(stars) AS rating_median, stddev_pop(stars) AS rating_stddev
    FROM valid_ratings GROUP BY movie_id""")


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a movie's rating volume spikes above its recent baseline."""
    return activity.detect_rating_bursts(
        get_valid_ratings(RawTables(spark, data_dir).ratings)
    )


RATING_BURSTS_SQL = with_ctes(f"""
    WITH dated AS (SELECT movie_id, {to_timestamp_sql("ts")}::DATE AS rated_on, stars FROM valid_ratings)
    SELECT d.*, count(p.stars) AS prior_count, avg(p.stars) AS prior_avg
    FROM (
        SELECT movie_id, rated_on, count(*) AS day_count, avg(stars) AS day_avg
        FROM dated GROUP BY ALL HAVING day_count >= 10
    ) d LEFT JOIN dated p
        ON p.movie_id = d.movie_id AND p.rated_on BETWEEN d.rated_on - 30 AND d.rated_on - 1
    GROUP BY ALL HAVING 3 * day_count >= prior_count""")


_FAVOURITE_GENRES_SQL = """
    SELECT user_id, genre FROM valid_ratings JOIN movie_genres USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1"""


def rater_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, mean rating, active period and favourite genre."""
    tables = RawTables(spark, data_dir)
    ratings = tables.ratings
    return raters.build_rater_profiles(tables.movies, get_valid_ratings(ratings))


RATER_PROFILES_SQL = with_ctes(
    f"""
    SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
           avg(stars) AS rating_avg, {to_timestamp_sql("min(ts)")} AS first_rated_at,
           {to_timestamp_sql("max(ts)")} AS last_rated_at, genre AS favourite_genre
    FROM valid_ratings LEFT JOIN ({_FAVOURITE_GENRES_SQL}) USING (user_id) GROUP BY user_id, genre"""
)


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention and rating statistics per user cohort (year of first rating)."""
    return raters.compute_cohort_retention(
        get_valid_ratings(RawTables(spark, data_dir).ratings)
    )


RATER_RETENTION_SQL = with_ctes(f"""
    WITH dated AS (SELECT *, year({to_timestamp_sql("ts")})::INT AS rated_year FROM valid_ratings)
    SELECT cohort_year, rated_year, count(DISTINCT user_id) AS user_count,
           count(*) AS rating_count, avg(stars) AS rating_avg, user_count / size AS retained_share
    FROM dated JOIN (
        SELECT *, count(*) OVER (PARTITION BY cohort_year) AS size
        FROM (SELECT user_id, min(rated_year) AS cohort_year FROM dated GROUP BY user_id)
    ) USING (user_id)
    GROUP BY cohort_year, rated_year, size""")


def unseen_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three movies each user has not rated in their favourite genre."""
    tables = RawTables(spark, data_dir)
    with limit_task_size(spark, tables.ratings.count()):
        return picks.recommend_from_favourite_genre(
            tables.movies, get_valid_ratings(tables.ratings)
        )


UNSEEN_PICKS_SQL = with_ctes(f"""
    SELECT user_id, (row_number() OVER (
               PARTITION BY user_id ORDER BY rating_avg DESC, n DESC, movie_id))::INT AS position,
           genre, movie_id, rating_avg
    FROM (
        SELECT movie_id, avg(stars) AS rating_avg, count(*) AS n
        FROM valid_ratings GROUP BY movie_id HAVING n >= 10
    )
    JOIN movie_genres USING (movie_id)
    JOIN ({_FAVOURITE_GENRES_SQL}) USING (genre)
    ANTI JOIN valid_ratings USING (user_id, movie_id)
    QUALIFY position <= 3""")


def ratings_with_prior_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add point-in-time movie and user means to each rating, using only earlier ratings."""
    return activity.with_prior_means(
        get_valid_ratings(RawTables(spark, data_dir).ratings)
    )


_PRIOR_WINDOW_SQL = "ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
PRIOR_MEANS_SQL = with_ctes(f"""
    SELECT user_id, movie_id, stars AS rating, {to_timestamp_sql("ts")} AS rated_at,
           count(*) OVER of_movie AS movie_prior_count, avg(stars) OVER of_movie AS movie_prior_avg,
           count(*) OVER of_user AS user_prior_count, avg(stars) OVER of_user AS user_prior_avg
    FROM valid_ratings
    WINDOW of_movie AS (PARTITION BY movie_id {_PRIOR_WINDOW_SQL}),
           of_user AS (PARTITION BY user_id {_PRIOR_WINDOW_SQL})""")
