"""Approximate aggregates from fixed-size sketches, built per task and merged by Spark."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from reeltally.functions.times import to_utc_year
from reeltally.operators.catalogue import join_genres
from reeltally.operators.ratings import compute_rating_totals, with_rating_avg


def build_audience_sketches(
    movies: DataFrame, valid: DataFrame, precision: int = 14
) -> DataFrame:
    """Compute the exact ``rating_count`` and a HyperLogLog user sketch per genre and UTC year.

    The standard error is about ``1.04 / sqrt(2 ** precision)``, or 0.8% by default.
    """
    return (
        join_genres(valid, movies)
        .groupBy("genre", to_utc_year("rated_ts").alias("rated_year"))
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_agg("user_id", precision).alias("users"),
        )
    )


def _merge_audience_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("rating_count").alias("rating_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
    )


def estimate_audience_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Merge the sketches in a year range into rating and estimated user counts per genre."""
    in_range = sketches.filter(col("rated_year").between(first_year, last_year))
    return _merge_audience_sketches(in_range, "genre")


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users per genre and year; a null year means all years."""
    with_rollup = sketches.withColumn(
        "rated_year", expr("explode(array(rated_year, NULL))")
    )
    return _merge_audience_sketches(with_rollup, "genre", "rated_year")


def estimate_mean_quantiles(
    movies: DataFrame,
    valid: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles of movie means per genre, with rank error at most ``1 / accuracy``."""
    means = join_genres(
        with_rating_avg(compute_rating_totals(valid, "movie_id")), movies
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = means.groupBy("genre").agg(
        count("*").alias("movie_count"),
        percentile_approx("rating_avg", probabilities, accuracy).alias("estimates"),
    )
    percentile_rows = inline(arrays_zip(lit(list(percentiles)), "estimates"))
    return summaries.select("*", percentile_rows.alias("pct", "mean_estimate")).select(
        "genre", "pct", "movie_count", "mean_estimate"
    )


def find_most_rated(
    valid: DataFrame, share: float = 0.005, slack: float = 0.001
) -> DataFrame:
    """Return movies with at least ``share`` of a year's ratings, and none below ``share - slack``.

    A frequent-items sketch tracking m movies has a count error below 3.5 / m of the total. It is
    sized for an error of ``slack / 2``, and results are filtered at ``share - slack / 2``.
    """
    if not 0 < slack < share:
        raise ValueError("slack must lie between 0 and share")
    top_k = math.ceil(1 / (share - slack))
    max_items_tracked = max(top_k, math.ceil(3.5 / (slack / 2)))
    sketches = valid.groupBy(to_utc_year("rated_ts").alias("rated_year")).agg(
        expr(f"approx_top_k(movie_id, {top_k}, {max_items_tracked}) AS leaders"),
        count("*").alias("year_total"),
    )
    top_movies = sketches.select(
        "rated_year",
        inline("leaders").alias("movie_id", "count_estimate"),
        "year_total",
    )
    return top_movies.filter(
        col("count_estimate") >= col("year_total") * (share - slack / 2)
    )
