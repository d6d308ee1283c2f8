"""End-to-end ETL jobs that build a silver table and its reports from two CSV inputs.

The silver table is computed once and written to ``<output>/silver``; every report reads that copy.
A rerun overwrites it, even after an interrupted run. ``csv_options`` are passed to the CSV reader.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from reeltally.functions.cells import parse_id, parse_rating, read_text
from reeltally.jobs.views import register_reports
from reeltally.operators.inspection import describe_with_samples
from reeltally.operators.reports import (
    FEATURED_GENRES,
    MEAN_ONLY,
    MEAN_THEN_COUNT,
    build_best_movie_reports,
    build_genre_listings,
    build_listing,
    build_report_names,
)
from reeltally.operators.silver import text_silver, build_typed_silver
from reeltally.sources.csv_files import read_export_csv
from reeltally.sources.tables import store

TYPED_VIEW = "silver"
TEXT_VIEW = "text_silver"

_PREVIEW_ROW_LIMITS = {"movies": 5, "ratings": 5, "silver": 10}


@dataclass(frozen=True)
class EtlResult:
    """An ETL job's parsed inputs, persisted silver table, and sorted reports and listings."""

    movies: DataFrame
    ratings: DataFrame
    silver: DataFrame
    reports: dict[str, DataFrame]
    listings: dict[str, DataFrame] = field(default_factory=dict)

    def inspect(self) -> DataFrame:
        """Return column names, types and sample values for the inputs and the silver table."""
        return describe_with_samples(
            {name: getattr(self, name) for name in _PREVIEW_ROW_LIMITS},
            _PREVIEW_ROW_LIMITS,
        )


def _parse_columns(table: DataFrame, **readers: Callable[[str], Column]) -> DataFrame:
    return table.select(
        *(readers.get(name, read_text)(name).alias(name) for name in table.columns)
    )


def build_silver(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    transform: Callable[[DataFrame, DataFrame], DataFrame] = build_typed_silver,
    **csv_options,
) -> DataFrame:
    """Build the silver table with ``transform``, write it and return the persisted rows."""
    movies, ratings = read_export_csv(spark, movies_path, ratings_path, **csv_options)
    return store(transform(movies, ratings), f"{output}/silver")


def run_typed_job(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    genres: Sequence[str] = FEATURED_GENRES,
    **csv_options,
) -> EtlResult:
    """Write the typed silver table and rank its movies by average rating, then rating count.

    Registers the table as the view ``silver`` and each report as ``silver_best_<report>``.
    """
    inputs = read_export_csv(spark, movies_path, ratings_path, **csv_options)
    silver = store(build_typed_silver(*inputs), f"{output}/silver")
    silver.createOrReplaceTempView(TYPED_VIEW)
    register_reports(spark, TYPED_VIEW, MEAN_THEN_COUNT, genres)
    typed_inputs = (
        _parse_columns(df, movieid=parse_id, rating=parse_rating) for df in inputs
    )
    return EtlResult(
        *typed_inputs, silver, build_best_movie_reports(silver, MEAN_THEN_COUNT, genres)
    )


def run_text_job(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    genres: Sequence[str] = FEATURED_GENRES,
    **csv_options,
) -> EtlResult:
    """Write the text silver table, rank its movies by average rating only, and build listings.

    Registers the table as the view ``text_silver``.
    """
    inputs = read_export_csv(spark, movies_path, ratings_path, **csv_options)
    silver = store(text_silver(*inputs), f"{output}/silver")
    silver.createOrReplaceTempView(TEXT_VIEW)
    listings = {key: build_listing(silver, key) for key in ("year", "genre")}
    for name, genre in build_report_names(genres).items():
        listings[name] = build_genre_listings(silver, [genre]).drop("genre")
    reports = register_reports(spark, TEXT_VIEW, MEAN_ONLY, genres)
    return EtlResult(*map(_parse_columns, inputs), silver, reports, listings)
