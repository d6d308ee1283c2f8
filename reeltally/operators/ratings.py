"""Parsing, validation and per-movie aggregation of the ratings log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, unix_seconds, when

from reeltally.functions.cells import (
    is_half_star,
    parse_id,
    parse_rating,
    parse_epoch_seconds,
    read_text,
)

# Minimum rating that counts as a like.
LIKE_THRESHOLD = 4.0


def cast_ratings(raw: DataFrame) -> DataFrame:
    """Cast movie ids to numbers and ratings to 32-bit floats; user and timestamp stay strings."""
    return raw.select(
        read_text("userid").alias("userid"),
        parse_id("movieid").alias("movie_id"),
        parse_rating("rating").alias("rating"),
        read_text("rated_ts").alias("rated_ts"),
    )


def parse_ratings(raw: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Parse each row into (user_id, movie_id, rating, rated_ts), keeping ``extra_cols``.

    Unparseable values become null. ``rating`` is a double and ``rated_ts`` is in epoch seconds.
    """
    parsed = raw.select(
        *extra_cols,
        parse_id("userid").alias("user_id"),
        parse_id("movieid").alias("movie_id"),
        parse_rating("rating", "double").alias("rating"),
        parse_epoch_seconds("rated_ts").alias("rated_ts"),
    )
    # Predicate pushdown would inline the parsers into later filters and parse each value several
    # times. Spark cannot push a filter past a generator, so add one that yields the row unchanged.
    return parsed.selectExpr("inline(array(struct(*)))")


def is_valid() -> Column:
    """Return whether a parsed row has both ids, a timestamp and a valid half-star rating."""
    is_complete = expr(
        "user_id IS NOT NULL AND movie_id IS NOT NULL"
        " AND rating IS NOT NULL AND rated_ts IS NOT NULL"
    )
    return is_complete & is_half_star("rating")


def delay_seconds() -> Column:
    """Return whole seconds from parsed event time to receipt; clock skew can make it negative."""
    return unix_seconds("received_at") - col("rated_ts")


def event_status(max_delay: int) -> Column:
    """Classify a parsed event as 'invalid', 'ahead', 'late' or 'on_time'.

    An event is late if its delay exceeds ``max_delay`` seconds.
    """
    return (
        when(~is_valid(), "invalid")
        .when(delay_seconds() < 0, "ahead")
        .when(delay_seconds() > max_delay, "late")
        .otherwise("on_time")
    )


def get_valid_ratings(raw: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return the valid rows of :func:`parse_ratings`, including duplicates."""
    return parse_ratings(raw, *extra_cols).filter(is_valid())


def get_valid_events(feed: DataFrame) -> DataFrame:
    """Return the feed's deduplicated valid ratings with their ``event_id``."""
    return get_valid_ratings(feed, "event_id").distinct()


def cast_events(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select (event_id, movie_id, rating), typed like the export, plus ``extra_cols``."""
    typed_cols = parse_id("movieid").alias("movie_id"), parse_rating("rating").alias(
        "rating"
    )
    return feed.select("event_id", *typed_cols, *extra_cols)


def get_rated_pairs(valid: DataFrame) -> DataFrame:
    """Return the distinct (user_id, movie_id) pairs."""
    return valid.select("user_id", "movie_id").distinct()


def get_liked_pairs(valid: DataFrame) -> DataFrame:
    """Return the distinct (user_id, movie_id) pairs rated four stars or more."""
    return get_rated_pairs(valid.filter(col("rating") >= LIKE_THRESHOLD))


def compute_rating_totals(ratings: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``rating_count`` and ``rating_sum`` of the non-null ratings per key.

    Unlike means, totals can be re-aggregated. Each task partially aggregates its rows before the
    shuffle, so a hot key costs no more than any other.
    """
    return ratings.groupBy(*keys).agg(
        expr("count(rating) AS rating_count"), expr("sum(rating) AS rating_sum")
    )


def sum_rating_totals() -> list[Column]:
    """Return aggregate expressions that roll up the output of :func:`compute_rating_totals`."""
    return [
        expr("sum(rating_count) AS rating_count"),
        expr("sum(rating_sum) AS rating_sum"),
    ]


def with_rating_avg(totals: DataFrame) -> DataFrame:
    """Replace ``rating_sum`` with ``rating_avg``, which is null if there are no ratings."""
    means = totals.withColumn(
        "rating_sum", expr("try_divide(rating_sum, rating_count)")
    )
    return means.withColumnRenamed("rating_sum", "rating_avg")


def compute_rating_stats(raw: DataFrame) -> DataFrame:
    """Count and average parseable ratings per numeric movie id; invalid ids group under null."""
    return with_rating_avg(compute_rating_totals(cast_ratings(raw), "movie_id"))


def compute_text_rating_stats(raw: DataFrame) -> DataFrame:
    """Count non-empty ratings and average the parseable ones per raw movie id string."""
    return raw.groupBy(read_text("movieid").alias("movieid")).agg(
        count(read_text("rating")).alias("rating_count"),
        avg(parse_rating("rating", "double")).alias("rating_avg"),
    )
