"""Validate the ratings log and split it into a typed table and a quarantine table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reeltally.operators.quality import with_rejection_reason
from reeltally.session import run_concurrently
from reeltally.sources.tables import store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Both persisted tables, with row counts keyed by 'accepted' or by rejection reason."""

    accepted: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def validate_ratings(
    movies: DataFrame, ratings: DataFrame, output: str
) -> ValidationResult:
    """Write valid rows to ``<output>/accepted`` and invalid rows to ``<output>/quarantine``.

    ``<output>/counts`` holds the number of accepted rows and the number rejected for each reason.
    A rerun overwrites all three tables.
    """
    flagged_ratings = with_rejection_reason(movies, ratings)
    valid_ratings = flagged_ratings.filter("reason IS NULL").selectExpr(
        "user_id",
        "movie_id",
        "float(rating) AS rating",
        "timestamp_seconds(rated_ts) AS rated_at",
    )
    invalid_ratings = flagged_ratings.filter("reason IS NOT NULL").select(
        "raw.*", "reason"
    )
    accepted, rejected = run_concurrently(
        ratings.sparkSession,
        lambda: store(valid_ratings, f"{output}/accepted"),
        lambda: store(invalid_ratings, f"{output}/quarantine"),
    )
    outcomes = accepted.selectExpr("'accepted' AS reason").unionByName(
        rejected.select("reason")
    )
    counts = dict(
        store(outcomes.groupBy("reason").count(), f"{output}/counts").collect()
    )
    log.info("ratings by outcome: %s", counts)
    return ValidationResult(accepted, rejected, counts)
