"""Find movie pairs with overlapping audiences using MinHash locality-sensitive hashing (LSH)."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, expr, lit, pmod, xxhash64

from reeltally.operators.co_occurrence import Pairs, count_co_occurrences
from reeltally.operators.ratings import get_rated_pairs
from reeltally.sources.workspace import materialize_and_clean_up, materialize

_MIN_MATCHING_BANDS = 2
_USERS_PER_BAND = 3
_USERS_PER_SLICE = 50_000


def _band_key_sql(band: int) -> str:
    # Hash users into three bins and take the minimum hash of each. A band match then needs three
    # distinct users, so a single user who rates everything cannot make movies collide.
    user_hash = f"xxhash64({band}, user_id)"
    min_hashes = (
        f"min(if(pmod({user_hash}, {_USERS_PER_BAND}) = {bin_index}, {user_hash}, NULL))"
        for bin_index in range(_USERS_PER_BAND)
    )
    return f"xxhash64({band}, {', '.join(min_hashes)})"


def _compute_signatures(audience: DataFrame, sizes: DataFrame, bands: int) -> DataFrame:
    """Compute the LSH ``buckets`` of each movie in ``sizes``, one per band."""
    # A signature is far larger than an input row, so shuffle the rows before aggregating. Large
    # audiences are salted across partitions, and their partial signatures are then merged.
    salt = pmod(xxhash64("user_id"), ceil(col("size") / _USERS_PER_SLICE))
    return (
        audience.join(sizes, "movie_id")
        .repartition("movie_id", salt)
        .groupBy("movie_id", "size")
        .agg(expr(f"array({', '.join(map(_band_key_sql, range(bands)))}) AS buckets"))
    )


def _passes_size_filter(
    pairs: Pairs | DataFrame, min_overlap: float
) -> np.ndarray | Column:
    """Check that the first audience is the smaller one but can still reach ``min_overlap``."""
    size = pairs.weight
    other_size = pairs.other_weight
    is_smaller = (size < other_size) | (
        (size == other_size) & (pairs.movie_id < pairs.other_movie_id)
    )
    return is_smaller & (size >= other_size * min_overlap)


def _find_candidate_pairs(
    signatures: DataFrame, bands: int, min_overlap: float
) -> DataFrame:
    """Find size-compatible pairs that share several buckets, pruning the rest within each task."""
    entries = signatures.selectExpr(
        "explode(buckets) AS group_id", "movie_id", "size AS weight"
    )
    shared_buckets = materialize(
        entries.groupBy("group_id").count().filter("count > 1")
    )
    members = entries.join(shared_buckets, "group_id").withColumn(
        "group_count", lit(bands)
    )
    size_filter = partial(_passes_size_filter, min_overlap=min_overlap)
    pairs = count_co_occurrences(members, _MIN_MATCHING_BANDS, size_filter)
    return pairs.filter(size_filter(pairs)).drop("together")


@materialize_and_clean_up
def find_audience_overlaps(
    valid: DataFrame, min_overlap: float = 0.5, min_users: int = 10, bands: int = 48
) -> DataFrame:
    """Find movie pairs whose audiences have a Jaccard similarity of at least ``min_overlap``.

    MinHash LSH generates candidates and an exact count verifies them, so there are no false
    positives. At similarity j a band matches with a probability of about ``j**3``, and two bands
    must match. With the defaults, recall is 96 to 99% at 0.5 and over 99.8% at 0.6 or above.
    Increase ``bands`` for a lower threshold.
    """
    audience = materialize(get_rated_pairs(valid))
    sizes = audience.groupBy("movie_id").agg(count("*").alias("size"))
    sizes = materialize(sizes.filter(col("size") >= min_users))
    signatures = materialize(_compute_signatures(audience, sizes, bands))
    candidates = materialize(_find_candidate_pairs(signatures, bands, min_overlap))
    # Expand each pair by its smaller audience only, then look those users up in the larger one.
    return (
        candidates.join(audience, "movie_id")
        .join(audience.toDF("user_id", "other_movie_id"), ["user_id", "other_movie_id"])
        .groupBy(candidates.columns)
        .agg(count("*").alias("shared_users"))
        .selectExpr(
            "least(movie_id, other_movie_id) AS movie_a",
            "greatest(movie_id, other_movie_id) AS movie_b",
            "shared_users",
            "shared_users / (weight + other_weight - shared_users) AS overlap",
        )
        .filter(col("overlap") >= min_overlap)
    )
