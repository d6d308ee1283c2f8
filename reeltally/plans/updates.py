"""Queries that apply the rating feed and the catalogue change log to the export."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.archive import RatingArchive
from reeltally.jobs.incremental import (
    CurrentRatings,
    IncrementalSilver,
    StoredCatalogue,
)
from reeltally.operators import catalogue, charts
from reeltally.operators.change_sets import compute_silver_changes
from reeltally.plans.definitions import (
    RANKING_ORDER,
    to_timestamp_sql,
    silver,
    with_ctes,
)
from reeltally.sources.batches import split_into_batches
from reeltally.sources.tables import RawTables, store
from reeltally.sources.workspace import new_scratch_path


def catalogue_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge all inserts, updates and deletes into the stored catalogue and return it."""
    tables = RawTables(spark, data_dir)
    stored_catalogue = StoredCatalogue(
        spark, f"{output or new_scratch_path(spark)}/catalogue"
    )
    stored_catalogue.load(tables.movies)
    for batch_name, changes_df in split_into_batches(
        tables.movie_changes, "change_id", batches
    ):
        stored_catalogue.apply(batch_name, changes_df)
    return stored_catalogue.read()


_CURRENT_CATALOGUE_QUERY = """
    SELECT movie_id, title, genres, change_id FROM versions WHERE movie_id IS NOT NULL
    QUALIFY listed AND row_number() OVER (
        PARTITION BY movie_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1"""
CURRENT_CATALOGUE_SQL = with_ctes(_CURRENT_CATALOGUE_QUERY)


def ratings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the feed into the exported ratings and return the latest rating per user and movie."""
    tables = RawTables(spark, data_dir)
    current_ratings = CurrentRatings(
        spark, f"{output or new_scratch_path(spark)}/current_ratings"
    )
    current_ratings.load(tables.ratings)
    for batch_name, feed_df in split_into_batches(
        tables.rating_feed, "event_id", batches
    ):
        current_ratings.apply(batch_name, feed_df)
    return current_ratings.read()


CURRENT_RATINGS_SQL = with_ctes(f"""
    SELECT user_id, movie_id, stars AS rating, {to_timestamp_sql("ts")} AS rated_at, event_id
    FROM (SELECT * FROM valid_ratings UNION ALL BY NAME SELECT * FROM valid_events)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC NULLS LAST, stars DESC
    ) = 1""")


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally apply the feed and catalogue changes to the silver table and return it."""
    tables = RawTables(spark, data_dir)
    silver_table = IncrementalSilver(spark, output or new_scratch_path(spark))
    silver_table.load(tables.movies, tables.ratings)
    batch_pairs = zip(
        split_into_batches(tables.rating_feed, "event_id", batches),
        split_into_batches(tables.movie_changes, "change_id", batches),
    )
    for (feed_batch_name, feed_df), (changes_batch_name, changes_df) in batch_pairs:
        silver_table.refresh(
            f"{feed_batch_name}_{changes_batch_name}", feed_df, changes_df
        )
    return silver_table.read()


_REFRESHED_SILVER_QUERY = silver(f"({_CURRENT_CATALOGUE_QUERY})", "all_values")
REFRESHED_SILVER_SQL = with_ctes(_REFRESHED_SILVER_QUERY)


def silver_change_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the inserts, updates and deletes that the refresh applies to silver."""
    tables = RawTables(spark, data_dir)
    changes_df = compute_silver_changes(
        tables.movies, tables.ratings, tables.rating_feed, tables.movie_changes
    )
    return store(changes_df, f"{output or new_scratch_path(spark)}/change_set")


SILVER_CHANGES_SQL = with_ctes(f"""
    SELECT movie_id, genre,
           if(was.n IS NULL, 'insert', if(now.n IS NULL, 'delete', 'update')) AS action,
           coalesce(was.n, 0) AS old_copies, coalesce(now.n, 0) AS new_copies,
           now.movie_name, now.year, now.rating_count, now.rating_avg
    FROM (SELECT *, count(*) AS n FROM typed_silver GROUP BY ALL) was
    FULL JOIN (SELECT *, count(*) AS n FROM ({_REFRESHED_SILVER_QUERY}) GROUP BY ALL) now
        USING (movie_id, genre)
    WHERE (was.movie_name, was.rating_count, was.n)
        IS DISTINCT FROM (now.movie_name, now.rating_count, now.n)""")


def ratings_archive(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Append the feed to the ratings archive, compact its files and return a monthly summary."""
    tables = RawTables(spark, data_dir)
    archive = RatingArchive(spark, f"{output or new_scratch_path(spark)}/archive")
    archive.load(tables.ratings)
    for batch_name, feed_df in split_into_batches(
        tables.rating_feed, "event_id", batches
    ):
        archive.add(batch_name, feed_df)
    archive.merge_files()
    return archive.monthly_report()


ARCHIVED_MONTHS_SQL = with_ctes(
    f"""
    SELECT date_trunc('month', {to_timestamp_sql("ts")})::DATE AS month_start,
           count(*) - count(event_id) AS export_rows, count(event_id) AS feed_rows,
           count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
           count(stars32) AS rating_count, avg(stars32) AS rating_avg
    FROM (SELECT * FROM rating_values UNION ALL BY NAME SELECT * FROM event_values) GROUP BY 1"""
)


def winner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (genre, year) pairs whose top-ranked movie changes when the feed is included."""
    tables = RawTables(spark, data_dir)
    return charts.find_winner_changes(tables.movies, tables.ratings, tables.rating_feed)


def _best_per_genre_and_year_sql(ratings: str) -> str:
    return f"""
        SELECT * FROM ({silver("catalogue", ratings)}) WHERE year IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY genre, year ORDER BY {RANKING_ORDER}, movie_id) = 1"""


WINNER_CHANGES_SQL = with_ctes(f"""
    SELECT genre, year, was.movie_id AS old_movie_id, now.movie_id AS new_movie_id,
           was.rating_avg AS old_avg, now.rating_avg AS new_avg
    FROM ({_best_per_genre_and_year_sql("all_values")}) now
    LEFT JOIN ({_best_per_genre_and_year_sql("rating_values")}) was USING (genre, year)
    WHERE was.movie_id IS DISTINCT FROM now.movie_id""")


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each movie with its validity interval (SCD Type 2)."""
    tables = RawTables(spark, data_dir)
    return catalogue.build_catalogue_history(tables.movies, tables.movie_changes)


CATALOGUE_HISTORY_SQL = with_ctes("""
    SELECT movie_id, change_id, title, genres, valid_from,
           lead(valid_from) OVER (
               PARTITION BY movie_id ORDER BY changed_at NULLS FIRST, change_id) AS valid_to
    FROM (SELECT DISTINCT *, make_timestamp(epoch_us(changed_at)) AS valid_from FROM versions)
    WHERE movie_id IS NOT NULL
    QUALIFY listed AND coalesce(valid_from < valid_to, true)""")


def feed_catalogue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed event to its movie's title and genres as of the time it was received."""
    tables = RawTables(spark, data_dir)
    return catalogue.join_catalogue_as_of(
        tables.rating_feed, tables.movies, tables.movie_changes
    )


FEED_CATALOGUE_AS_OF_SQL = with_ctes(
    """
    SELECT event_id, e.movie_id, coalesce(v.listed, false) AS listed,
           if(v.listed, v.title, NULL) AS title, if(v.listed, v.genres, NULL) AS genres
    FROM event_values e LEFT JOIN versions v
        ON e.movie_id = v.movie_id AND coalesce(changed_at, '-infinity') <= received_at
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1"""
)
