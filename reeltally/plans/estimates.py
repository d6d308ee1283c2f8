"""Approximate queries that trade a specified amount of accuracy for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import sketches
from reeltally.operators.audiences import find_audience_overlaps
from reeltally.operators.ratings import get_valid_ratings
from reeltally.sources.tables import RawTables, store
from reeltally.sources.workspace import new_scratch_path


def approx_audience_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users per genre, by year and overall, from persisted sketches."""
    tables = RawTables(spark, data_dir)
    audience_sketches = sketches.build_audience_sketches(
        tables.movies, get_valid_ratings(tables.ratings)
    )
    return sketches.estimate_audience_sizes(
        store(audience_sketches, f"{output or new_scratch_path(spark)}/sketches")
    )


def approx_mean_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of per-movie mean ratings within each genre."""
    tables = RawTables(spark, data_dir)
    return sketches.estimate_mean_quantiles(
        tables.movies, get_valid_ratings(tables.ratings)
    )


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that account for at least 0.5% of a calendar year's ratings."""
    return sketches.find_most_rated(
        get_valid_ratings(RawTables(spark, data_dir).ratings)
    )


def approx_shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with high audience overlap; a few qualifying pairs may be missed."""
    return find_audience_overlaps(get_valid_ratings(RawTables(spark, data_dir).ratings))
