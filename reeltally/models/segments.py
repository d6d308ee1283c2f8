"""Audience segmentation: cluster active users by the mix of genres they rate."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr, lit, sort_array
from pyspark.sql.types import StructField, StructType

from reeltally.operators.raters import count_user_genres, get_active_users
from reeltally.operators.ratings import get_rated_pairs
from reeltally.operators.running import with_row_number
from reeltally.sources.workspace import materialize


@dataclass(frozen=True)
class Segmentation:
    """Segment assignments and per-segment genre profiles.

    ``members`` is (user_id, movie_count, segment). ``profiles`` is (segment, user_count,
    genre, mean_share): each segment's size, and the mean share of its users' movies per genre.
    """

    members: DataFrame
    profiles: DataFrame


def _build_profile_vectors(users: DataFrame, genre_counts: DataFrame) -> DataFrame:
    """Add ``features`` to each user: a sparse vector of genre shares, one dimension per genre."""
    genres = genre_counts.select("genre").distinct()
    genre_index = materialize(with_row_number(genres, "axis", [], ["genre"]))
    coordinate = expr(
        "struct(int(axis - 1) AS index, genre_count / movie_count AS value)"
    )
    sparse_vector_sql = f"""named_struct(
        'type', 0Y, 'size', {max(genre_index.count(), 1)}, 'indices', filled.index, 'values', filled.value
    )"""
    profiles = (
        genre_counts.join(genre_index, "genre")
        .withColumn("coordinate", coordinate)
        .unionByName(users, allowMissingColumns=True)
        .groupBy(users.columns)
        .agg(sort_array(collect_list("coordinate")).alias("filled"))
        .selectExpr(*users.columns, f"{sparse_vector_sql} AS features")
    )
    # Spark SQL cannot build a sparse vector, so write its struct form and read it as VectorUDT.
    schema = StructType([*users.schema, StructField("features", VectorUDT())])
    return materialize(profiles, schema)


def segment_users_by_genre(
    movies: DataFrame,
    valid: DataFrame,
    segments: int = 8,
    min_movies: int = 10,
    seed: int = 7,
) -> Segmentation:
    """Cluster users with at least ``min_movies`` movies using k-means on their genre shares."""
    pairs = materialize(get_rated_pairs(valid))
    users = materialize(get_active_users(pairs, min_movies))
    genre_counts = materialize(count_user_genres(pairs, users, movies))
    features = _build_profile_vectors(users, genre_counts)
    if users.isEmpty():
        members = users.withColumn("segment", lit(0))
    else:
        # The default block solver fails when there are fewer distinct profiles than segments.
        k_means = KMeans(
            k=segments, seed=seed, tol=1e-3, solver="row", predictionCol="segment"
        )
        predictions = k_means.fit(features).transform(features)
        members = materialize(predictions.select(*users.columns, "segment"))
    segment_sizes = members.groupBy("segment").agg(count("*").alias("user_count"))
    share_totals = (
        genre_counts.join(members.drop("movie_count"), "user_id")
        .groupBy("segment", "genre")
        .agg(expr("sum(genre_count / movie_count) AS shares"))
    )
    profiles = segment_sizes.join(share_totals, "segment", "left").selectExpr(
        "segment", "user_count", "genre", "shares / user_count AS mean_share"
    )
    return Segmentation(members, profiles)
