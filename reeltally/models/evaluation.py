"""Utilities for evaluating predictions against observed outcomes."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, sqrt

from reeltally.functions.cells import HALF_STAR_RATINGS
from reeltally.sources.tables import store

log = logging.getLogger(__name__)


def clip_to_rating_scale(rating: Column) -> Column:
    """Clip a predicted rating to the valid rating range."""
    return least(
        greatest(rating, lit(HALF_STAR_RATINGS[0])), lit(HALF_STAR_RATINGS[-1])
    )


def compute_rmse_with_baseline(
    df: DataFrame, label_col: str, prediction_col: str, baseline: float
) -> DataFrame:
    """Return one row with the row count, the model RMSE and the RMSE of a constant ``baseline``."""

    def rmse(prediction: Column | float) -> Column:
        return sqrt(avg(F.pow(col(label_col) - prediction, 2)))

    return df.agg(
        count("*").alias("judged"),
        rmse(col(prediction_col)).alias("rmse"),
        rmse(baseline).alias("constant_rmse"),
    )


def publish_evaluation(metrics: DataFrame, output_path: str) -> None:
    """Write a small table of evaluation metrics to ``<output_path>/evaluation`` and log it."""
    stored = store(metrics, f"{output_path}/evaluation")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "evaluation of %s: %s",
            output_path,
            [row.asDict() for row in stored.collect()],
        )
