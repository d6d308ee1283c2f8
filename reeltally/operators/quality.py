"""Data quality checks on the raw inputs and their impact on the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    avg,
    col,
    count,
    date_from_unix_date,
    exists,
    explode,
    expr,
    floor,
    isnull,
    lit,
    struct,
    trim,
    unix_seconds,
    when,
)

from reeltally.functions.cells import is_half_star, parse_id, parse_rating, read_text
from reeltally.functions.genres import UNCLASSIFIED, split_genres
from reeltally.functions.times import SECONDS_PER_DAY
from reeltally.functions.titles import normalize_title, count_title_years
from reeltally.operators.catalogue import parse_catalogue
from reeltally.operators.ratings import (
    delay_seconds,
    event_status,
    parse_ratings,
    compute_rating_totals,
)
from reeltally.sources.schemas import RATING_HEADER
from reeltally.sources.workspace import materialize


def compute_silver_coverage(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the silver inclusion status and row counts for each movie id in either input.

    ``rating_rows`` sums to the row count of ``ratings``, ``silver_rows`` to that of typed silver.
    """
    rating_counts = ratings.groupBy(parse_id("movieid").alias("movie_id")).agg(
        count("*").alias("rows")
    )
    catalogue = parse_catalogue(movies).select(
        "movie_id",
        lit(True).alias("listed"),
        array_size(split_genres("genres")).alias("pieces"),
    )
    status = (
        when(isnull("movie_id"), "bad_id")
        .when(isnull("listed"), "unknown_movie")
        .when(isnull("rows"), "unrated")
        .when(isnull("pieces"), "no_genres")
        .otherwise("kept")
    )
    return (
        catalogue.filter("movie_id IS NOT NULL")
        .join(rating_counts, "movie_id", "full")
        .withColumn("status", status)
        .selectExpr(
            "movie_id",
            "status",
            "coalesce(rows, 0) AS rating_rows",
            "if(status = 'kept', pieces, 0L) AS silver_rows",
        )
    )


def with_rejection_reason(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Parse each ratings row, adding its ``raw`` values and rejection ``reason``, if any."""
    # Far fewer ids are missing from the catalogue than present in it. Joining on the missing ids
    # usually lets Spark broadcast them, which avoids shuffling the ratings.
    rated_ids = ratings.select(parse_id("movieid").alias("movie_id")).distinct()
    unknown_ids = materialize(
        rated_ids.join(parse_catalogue(movies), "movie_id", "left_anti")
    )
    raw_values = struct(*(read_text(column).alias(column) for column in RATING_HEADER))
    reason = (
        when(isnull("user_id"), "bad_user")
        .when(isnull("movie_id"), "bad_movie")
        .when(isnull("raw.rating"), "missing_rating")
        .when(isnull("rating"), "unreadable_rating")
        .when(~is_half_star("rating"), "off_scale")
        .when(isnull("rated_ts"), "bad_time")
        .when(col("is_unknown"), "unknown_movie")
    )
    return (
        parse_ratings(ratings, raw_values.alias("raw"))
        .join(unknown_ids.withColumn("is_unknown", lit(True)), "movie_id", "left")
        .select(
            "user_id", "movie_id", "rating", "rated_ts", "raw", reason.alias("reason")
        )
    )


def find_catalogue_issues(movies: DataFrame) -> DataFrame:
    """Return one row per movie and issue found in its title or genre list."""
    year_count = count_title_years("title")
    genres = split_genres("genres")
    checks = {
        "no_title": isnull("title"),
        "no_year": year_count == 0,
        "several_years": year_count > 1,
        "no_genres": isnull("genres"),
        "unclassified": array_contains(genres, UNCLASSIFIED),
        "empty_genre": array_contains(genres, ""),
        "repeated_genre": array_size(array_distinct(genres)) < array_size(genres),
        "padded_genre": exists(genres, lambda genre: genre != trim(genre)),
        "lower_case_genre": exists(
            genres, lambda genre: genre.substr(1, 1).between("a", "z")
        ),
    }
    findings = array(*(when(condition, name) for name, condition in checks.items()))
    issues = parse_catalogue(movies).select(
        "movie_id", explode(findings).alias("finding")
    )
    return issues.filter("finding IS NOT NULL")


def reconcile_silver_forms(
    movies: DataFrame, ratings: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return the movies whose rating count or mean differs between typed and text silver.

    Both forms are computed in one pass over the ratings: typed silver aggregates all raw ids that
    parse to the same number, while text silver requires an exact match on the catalogue's raw id.
    """
    raw_id_stats = ratings.groupBy(col("movieid").alias("spelling")).agg(
        count(parse_rating("rating")).alias("readable"),
        F.sum(parse_rating("rating")).alias("float_sum"),
        count(read_text("rating")).alias("filled"),
        avg(parse_rating("rating", "double")).alias("double_avg"),
    )
    comparison = (
        parse_catalogue(movies, "movieid")
        .filter("genres IS NOT NULL")
        .join(raw_id_stats.withColumn("movie_id", parse_id("spelling")), "movie_id")
        .groupBy("movie_id")
        .agg(
            expr("sum(readable) AS typed_count"),
            expr("max(filled) FILTER (WHERE spelling = movieid) AS text_count"),
            expr("try_divide(sum(float_sum), sum(readable)) AS typed_avg"),
            expr("max(double_avg) FILTER (WHERE spelling = movieid) AS text_avg"),
        )
    )
    typed_avg = col("typed_avg")
    text_avg = col("text_avg")
    difference = (
        when(isnull("text_count"), "typed_only")
        .when(col("typed_count") != col("text_count"), "count")
        .when(
            typed_avg.eqNullSafe(text_avg) | (F.abs(typed_avg - text_avg) <= tolerance),
            None,
        )
        .otherwise("mean")
    )
    return comparison.select(
        "movie_id", difference.alias("difference"), *comparison.columns[1:]
    ).filter("difference IS NOT NULL")


def find_duplicate_titles(movies: DataFrame, valid: DataFrame) -> DataFrame:
    """Return movies with duplicate titles, ignoring case and whitespace, with pooled ratings."""
    normalized_titles = materialize(
        parse_catalogue(movies).select(
            "movie_id", normalize_title("title").alias("name")
        )
    )
    duplicate_groups = (
        normalized_titles.filter("name IS NOT NULL")
        .join(compute_rating_totals(valid, "movie_id"), "movie_id", "left")
        .groupBy("name")
        .agg(
            expr("min(movie_id) AS first_movie_id"),
            expr("count(*) AS group_size"),
            expr("coalesce(sum(rating_count), 0) AS pooled_count"),
            expr("sum(rating_sum) / sum(rating_count) AS pooled_avg"),
        )
        .filter("group_size > 1")
    )
    return normalized_titles.join(materialize(duplicate_groups), "name").drop("name")


def summarize_feed_health(
    feed: DataFrame, max_delay: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count the feed's events, duplicate deliveries and events by status per UTC day received."""
    events = feed.groupBy(*feed.columns).agg(count("*").alias("deliveries"))
    classified = parse_ratings(events, "received_at", "deliveries").select(
        date_from_unix_date(floor(unix_seconds("received_at") / SECONDS_PER_DAY)).alias(
            "received_on"
        ),
        "deliveries",
        event_status(max_delay).alias("status"),
        delay_seconds().alias("delay"),
    )
    return classified.groupBy("received_on").agg(
        expr("count(*) AS event_count"),
        expr("sum(deliveries - 1) AS repeat_count"),
        expr("count_if(status = 'invalid') AS invalid_count"),
        expr("count_if(status = 'ahead') AS ahead_count"),
        expr("count_if(status = 'late') AS late_count"),
        expr("max(delay) FILTER (WHERE status <> 'invalid') AS longest_delay_seconds"),
    )
