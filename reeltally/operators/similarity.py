"""Exact nearest neighbours of each movie by shared fans, without sampling users.

Movies with identical fan sets are treated as *duplicates*, and only the lowest id is searched as
their representative. This reduces the long tail liked by just a few heavy users to a few movies.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    xxhash64,
)

from reeltally.operators.co_occurrence import Pairs, count_co_occurrences
from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.ratings import get_liked_pairs
from reeltally.operators.skew import salted_left_join
from reeltally.sources.workspace import materialize_and_clean_up, materialize


def _top_k_indices(pairs: Pairs, length: int) -> np.ndarray:
    order = np.lexsort((-(pairs.together**2.0) / pairs.other_weight, pairs.movie_id))
    return order[
        np.arange(len(order)) - pairs.movie_id.searchsorted(pairs.movie_id) < length
    ]


def _expand_duplicate_neighbours(
    neighbours: DataFrame, duplicate_groups: DataFrame, length: int
) -> DataFrame:
    """Expand each ranked neighbour to include duplicates that could rank in the top ``length``."""
    eligible_ids = F.slice("twins", 1, length + 1 - col("position"))
    duplicates = duplicate_groups.selectExpr("movie_id AS other_movie_id", "twins")
    return (
        neighbours.join(duplicates, "other_movie_id", "left")
        .withColumn(
            "other_movie_id", explode(coalesce(eligible_ids, array("other_movie_id")))
        )
        .drop("twins", "position")
    )


@materialize_and_clean_up
def find_similar_movies(
    valid: DataFrame, length: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each movie's ``length`` nearest neighbours by cosine similarity of their fan sets.

    A pair needs at least ``min_shared`` shared fans. Ties are broken by the lowest movie id.
    """
    likes = materialize(get_liked_pairs(valid))
    # A 128-bit digest of the set of fans.
    fan_set_hash = array(*(bit_xor(xxhash64(lit(seed), "user_id")) for seed in (0, 1)))
    movies = materialize(
        likes.groupBy("movie_id")
        .agg(count("*").alias("fans"), fan_set_hash.alias("fan_set"))
        .filter(col("fans") >= min_shared)
    )
    # Duplicates with higher ids lose every tie. Keep one extra, as self-matches are dropped later.
    eligible = top_n_per_group(movies, ["fan_set"], ["movie_id"], length + 1)
    representatives = materialize(
        eligible.groupBy("fan_set", "fans")
        .agg(sort_array(collect_list("movie_id")).alias("twins"))
        .withColumn("movie_id", array_min("twins"))
    )
    duplicate_groups = materialize(representatives.filter("size(twins) > 1"))
    members = (
        salted_left_join(
            likes,
            representatives.select("movie_id", "fans"),
            "movie_id",
            "fans",
            "user_id",
        )
        .filter("fans IS NOT NULL")
        .selectExpr(
            "user_id AS group_id", "movie_id", "fans AS group_count", "fans AS weight"
        )
    )
    pairs = materialize(
        count_co_occurrences(
            members, min_shared, partial(_top_k_indices, length=length)
        )
    )

    # For a given movie, this sorts in the same order as cosine similarity. It is a single division
    # of whole numbers, so mathematically equal similarities compare exactly equal.
    similarity_order = [
        expr("pow(together, 2) / other_weight").desc(),
        col("other_movie_id"),
    ]
    self_pairs = duplicate_groups.select("movie_id", "movie_id", "fans", "fans", "fans")
    neighbours = top_n_per_group(
        pairs.union(self_pairs), ["movie_id"], similarity_order, length + 1
    )
    candidates = _expand_duplicate_neighbours(neighbours, duplicate_groups, length + 1)
    ranked = top_n_per_group(candidates, ["movie_id"], similarity_order, length + 1)
    ranked = materialize(
        ranked.join(duplicate_groups.select("movie_id", "fan_set"), "movie_id", "left")
    )
    # Rankings of movies without duplicates are final. Duplicates share one, minus self-matches.
    unique_results = ranked.filter(isnull("fan_set") & (col("position") <= length))
    duplicate_pairs = movies.drop("fans").join(ranked.drop("movie_id"), "fan_set")
    non_self_pairs = duplicate_pairs.filter("movie_id <> other_movie_id")
    duplicate_results = top_n_per_group(
        non_self_pairs, ["movie_id"], similarity_order, length
    )
    return unique_results.unionByName(duplicate_results).selectExpr(
        "movie_id",
        "position",
        "other_movie_id",
        "together AS shared_fans",
        "together / sqrt(double(weight) * other_weight) AS similarity",
    )
