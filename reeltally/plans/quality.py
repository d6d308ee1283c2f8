"""Queries that detect data quality issues in the raw data and measure their impact on results."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.quarantine import validate_ratings
from reeltally.operators import quality
from reeltally.operators.campaigns import (
    detect_campaign_accounts,
    rank_excluding_accounts,
)
from reeltally.operators.genre_repair import repair_genres
from reeltally.operators.ratings import get_valid_ratings
from reeltally.operators.title_variants import find_title_variants
from reeltally.plans.definitions import with_ctes
from reeltally.sources.tables import RawTables, store
from reeltally.sources.workspace import (
    materialize_and_clean_up,
    materialize,
    new_scratch_path,
)


def silver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each movie id is included in the silver table, or why it was dropped."""
    tables = RawTables(spark, data_dir)
    return quality.compute_silver_coverage(tables.movies, tables.ratings)


SILVER_COVERAGE_SQL = with_ctes(
    """
    SELECT movie_id,
           CASE WHEN movie_id IS NULL THEN 'bad_id' WHEN movieid IS NULL THEN 'unknown_movie'
                WHEN n IS NULL THEN 'unrated' WHEN genres IS NULL THEN 'no_genres'
                ELSE 'kept' END AS status,
           coalesce(n, 0) AS rating_rows,
           if(status = 'kept', len(string_split(genres, '|')), 0) AS silver_rows
    FROM catalogue
    FULL JOIN (SELECT movie_id, count(*) AS n FROM rating_values GROUP BY 1) USING (movie_id)"""
)


def ratings_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid ratings to a typed table; quarantine and return rejected rows with a reason."""
    tables = RawTables(spark, data_dir)
    return validate_ratings(
        tables.movies, tables.ratings, output or new_scratch_path(spark)
    ).rejected


REJECTED_RATINGS_SQL = with_ctes("""
    SELECT nullif(userid, '') AS userid, nullif(movieid, '') AS movieid,
           nullif(rating, '') AS rating, nullif(rated_ts, '') AS rated_ts, reason
    FROM (
        SELECT *, CASE WHEN user_id IS NULL THEN 'bad_user' WHEN movie_id IS NULL THEN 'bad_movie'
                       WHEN nullif(rating, '') IS NULL THEN 'missing_rating'
                       WHEN stars IS NULL THEN 'unreadable_rating'
                       WHEN NOT on_scale THEN 'off_scale' WHEN ts IS NULL THEN 'bad_time'
                       WHEN movie_id NOT IN (SELECT movie_id FROM catalogue) THEN 'unknown_movie'
                  END AS reason
        FROM rating_values
    ) WHERE reason IS NOT NULL""")


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue entries whose title or genre list would distort the rankings."""
    return quality.find_catalogue_issues(RawTables(spark, data_dir).movies)


CATALOGUE_AUDIT_SQL = with_ctes(r"""
    WITH parts AS (
        SELECT *, len(regexp_extract_all(title, '\([0-9]{4}\)')) AS years,
               string_split(genres, '|') AS pieces
        FROM catalogue
    )
    SELECT movie_id, 'no_title' AS finding FROM parts WHERE title IS NULL
    UNION ALL SELECT movie_id, 'no_year' FROM parts WHERE years = 0
    UNION ALL SELECT movie_id, 'several_years' FROM parts WHERE years > 1
    UNION ALL SELECT movie_id, 'no_genres' FROM parts WHERE genres IS NULL
    UNION ALL SELECT movie_id, 'unclassified' FROM parts
              WHERE list_contains(pieces, '(unclassified)')
    UNION ALL SELECT movie_id, 'empty_genre' FROM parts WHERE list_contains(pieces, '')
    UNION ALL SELECT movie_id, 'repeated_genre' FROM parts WHERE list_unique(pieces) < len(pieces)
    UNION ALL SELECT movie_id, 'padded_genre' FROM parts
              WHERE regexp_matches(genres, '(^|\|) | (\||$)')
    UNION ALL SELECT movie_id, 'lower_case_genre' FROM parts
              WHERE regexp_matches(genres, '(^|\|)[a-z]')""")


def repair_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized genre lists for movies with inconsistent, duplicate or placeholder labels."""
    return repair_genres(RawTables(spark, data_dir).movies)


REPAIRED_GENRES_SQL = with_ctes("""
    WITH usual AS (
        SELECT lower(trim(genre, ' ')) AS plain, trim(genre, ' ') AS spelling
        FROM movie_genres WHERE plain NOT IN ('', '(unclassified)') GROUP BY genre
        QUALIFY row_number() OVER (PARTITION BY plain ORDER BY count(*) DESC, genre) = 1
    ), pieces AS (
        SELECT movie_id, lower(trim(unnest(string_split(genres, '|')), ' ')) AS plain,
               generate_subscripts(string_split(genres, '|'), 1) AS place
        FROM catalogue
    )
    SELECT movie_id, genres, string_agg(spelling, '|' ORDER BY place) AS repaired
    FROM catalogue LEFT JOIN (
        SELECT movie_id, spelling, min(place) AS place FROM pieces JOIN usual USING (plain)
        GROUP BY movie_id, spelling
    ) USING (movie_id)
    GROUP BY movie_id, genres HAVING repaired IS DISTINCT FROM genres""")


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid, future-dated and late-arriving feed events per day."""
    return quality.summarize_feed_health(RawTables(spark, data_dir).rating_feed)


FEED_HEALTH_SQL = with_ctes("""
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, count(*) AS event_count,
           sum(copies - 1)::BIGINT AS repeat_count, count(*) FILTER (NOT is_valid) AS invalid_count,
           count(*) FILTER (delay < 0) AS ahead_count,
           count(*) FILTER (delay > 86400) AS late_count,
           max(delay) AS longest_delay_seconds
    FROM (SELECT *, if(is_valid, floor(epoch(received_at))::BIGINT - ts, NULL) AS delay
          FROM event_values)
    JOIN (SELECT event_id, count(*) AS copies FROM rating_feed GROUP BY 1) USING (event_id)
    GROUP BY received_on""")


def variant_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies that differ between the typed and text silver tables."""
    tables = RawTables(spark, data_dir)
    return quality.reconcile_silver_forms(tables.movies, tables.ratings)


SILVER_DIFFERENCES_SQL = with_ctes("""
    SELECT DISTINCT a.movie_id,
           CASE WHEN b.movie_id IS NULL THEN 'typed_only'
                WHEN a.rating_count <> b.rating_count THEN 'count'
                WHEN a.rating_avg IS DISTINCT FROM b.rating_avg
                     AND coalesce(abs(a.rating_avg - b.rating_avg) > 1e-6, true) THEN 'mean'
           END AS difference,
           a.rating_count AS typed_count, b.rating_count AS text_count,
           a.rating_avg AS typed_avg, b.rating_avg AS text_avg
    FROM typed_silver a LEFT JOIN text_silver b ON a.movie_id = b.movie_id::BIGINT
    WHERE difference IS NOT NULL""")


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles listed under multiple movie ids and compute their pooled rating statistics."""
    tables = RawTables(spark, data_dir)
    return quality.find_duplicate_titles(
        tables.movies, get_valid_ratings(tables.ratings)
    )


DUPLICATE_TITLES_SQL = with_ctes("""
    WITH named AS (
        SELECT movie_id, trim(regexp_replace(
                   translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   ' +', ' ', 'g'), ' ') AS name
        FROM catalogue
    )
    SELECT movie_id, first_movie_id, group_size, pooled_count, pooled_avg
    FROM named JOIN (
        SELECT name, min(movie_id) AS first_movie_id, count(DISTINCT movie_id) AS group_size,
               count(stars) AS pooled_count, avg(stars) AS pooled_avg
        FROM named LEFT JOIN valid_ratings USING (movie_id) GROUP BY name
    ) USING (name)
    WHERE name <> '' AND group_size > 1""")


def match_variant_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of the same movie title to a canonical catalogue entry."""
    tables = RawTables(spark, data_dir)
    return find_title_variants(tables.movies, get_valid_ratings(tables.ratings))


@materialize_and_clean_up
def detect_rating_campaigns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the accounts in coordinated rating campaigns and rank movies with and without them."""
    tables = RawTables(spark, data_dir)
    valid_ratings = materialize(get_valid_ratings(tables.ratings))
    campaign_accounts = store(
        detect_campaign_accounts(valid_ratings),
        f"{output or new_scratch_path(spark)}/accounts",
    )
    return rank_excluding_accounts(tables.movies, valid_ratings, campaign_accounts)
