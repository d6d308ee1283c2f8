"""Graph analytics on the bipartite user-movie rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from reeltally.operators.bipartite import RatingGraph
from reeltally.operators.components import connected_components
from reeltally.operators.ratings import get_liked_pairs
from reeltally.sources.workspace import materialize_and_clean_up, materialize, replace

# Iterations between checkpoints: lower values add writes, higher values slow plan optimization.
_CHECKPOINT_INTERVAL = 2


def compute_movie_pagerank(
    valid: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for liked movies using a movie-user-movie random walk over likes."""
    likes = materialize(get_liked_pairs(valid)).withColumn("weight", lit(1))
    movies = likes.groupBy("movie_id").agg(count("*").alias("degree"))
    movie_count = movies.count()
    uniform_score = 1 / max(movie_count, 1)
    scores = movies.withColumn("score", lit(uniform_score))
    old_checkpoints = []
    with RatingGraph(likes, movie_count) as graph:
        for iteration in range(1, iterations + 1):
            propagated = graph.echo(
                scores, expr("score / degree"), expr("received / degree")
            )
            scores = propagated.select(
                "movie_id",
                "degree",
                (col("received") * damping + (1 - damping) * uniform_score).alias(
                    "score"
                ),
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = replace(scores, *old_checkpoints)
                old_checkpoints = [scores]
    return scores.withColumnRenamed("degree", "fan_count")


@materialize_and_clean_up
def find_movie_components(valid: DataFrame) -> DataFrame:
    """Return each rated movie's connected component and its size, linking movies by shared raters.

    Each user's movies are linked to an anchor, the lowest movie id they rated. This gives the same
    components as linking every pair, with only one edge per rating.
    """
    user_movies = materialize(valid.select("user_id", "movie_id"))
    anchors = materialize(
        user_movies.groupBy("user_id").agg(F.min("movie_id").alias("anchor"))
    )
    edges = user_movies.join(anchors, "user_id").selectExpr(
        "anchor AS a", "movie_id AS b"
    )
    components = connected_components(edges).toDF("movie_id", "component")
    users_per_anchor = anchors.groupBy(col("anchor").alias("movie_id")).agg(
        count("*").alias("users")
    )
    members = materialize(
        user_movies.select("movie_id")
        .distinct()
        .join(components, "movie_id", "left")
        .join(users_per_anchor, "movie_id", "left")
        .selectExpr(
            "movie_id", "coalesce(component, movie_id) AS component_id", "users"
        )
    )
    component_sizes = members.groupBy("component_id").agg(
        count("*").alias("movie_count"), F.sum("users").alias("user_count")
    )
    return members.join(materialize(component_sizes), "component_id").select(
        "movie_id", "component_id", "movie_count", "user_count"
    )
