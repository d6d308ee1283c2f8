"""Tests for ratings validation and quarantine."""

from reeltally.jobs.quarantine import validate_ratings
from reeltally.sources.schemas import RATINGS
from tests.support import assert_same_rows, make_movies_df

# Synthetic test data. Each row fails the check named by its key and all subsequent checks.
REJECTED_ROWS_BY_REASON = {
    "bad_user": ("x", "y", "z", "0"),
    "bad_movie": ("1", "y", None, "0"),
    "missing_rating": ("1", "9", None, "0"),
    "unreadable_rating": ("1", "9", "3,5", "0"),
    "off_scale": ("1", "9", "NaN", "0"),
    "bad_time": ("1", "9", "4", "0"),
    "unknown_movie": ("1", "9", "4", "5"),
}


def test_each_row_is_accepted_or_rejected_and_rerun_overwrites_outputs(spark, tmp_path):
    movies = make_movies_df(spark, [(7, None, None)])
    ratings = spark.createDataFrame(
        [*REJECTED_ROWS_BY_REASON.values(), *[(" 1", "07", "4e0", "5")] * 2], RATINGS
    )
    validate_ratings(movies, ratings, str(tmp_path))
    result = validate_ratings(movies, ratings, str(tmp_path))
    assert result.counts == {"accepted": 2, **dict.fromkeys(REJECTED_ROWS_BY_REASON, 1)}
    assert_same_rows(
        result.rejected,
        [(*row, reason) for reason, row in REJECTED_ROWS_BY_REASON.items()],
    )
    accepted = result.accepted.selectExpr(
        "user_id", "movie_id", "rating", "unix_seconds(rated_at)"
    )
    assert_same_rows(accepted, [(1, 7, 4.0, 5)] * 2)
