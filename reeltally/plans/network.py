"""Queries over the bipartite user-movie rating graph."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import network, similarity
from reeltally.operators.ratings import get_valid_ratings
from reeltally.plans.definitions import with_ctes
from reeltally.session import limit_task_size
from reeltally.sources.tables import RawTables

_LIKES_CTE = """
    likes AS (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans,
               count(*) OVER (PARTITION BY user_id) AS liked
        FROM (SELECT DISTINCT user_id, movie_id FROM valid_ratings WHERE stars >= 4)
    )"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by cosine similarity of user likes."""
    ratings = RawTables(spark, data_dir).ratings
    with limit_task_size(spark, ratings.count()):
        return similarity.find_similar_movies(get_valid_ratings(ratings))


SIMILAR_MOVIES_SQL = with_ctes(f"""
    WITH {_LIKES_CTE}
    SELECT a.movie_id, (row_number() OVER (
               PARTITION BY a.movie_id ORDER BY count(*) * count(*) / b.fans DESC, b.movie_id
           ))::INT AS position,
           b.movie_id AS other_movie_id, count(*) AS shared_fans,
           count(*) / sqrt(a.fans * b.fans) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.fans, b.fans HAVING count(*) >= 3
    QUALIFY position <= 10""")


def movie_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each movie in the graph of user likes."""
    return network.compute_movie_pagerank(
        get_valid_ratings(RawTables(spark, data_dir).ratings)
    )


def _centrality_iteration_sql(iteration: int) -> str:
    return f"""
        scores_{iteration} AS (
            SELECT movie_id, fans AS fan_count,
                   0.15 / (SELECT n FROM size) + 0.85 * sum(got / liked) AS score
            FROM likes JOIN (
                SELECT user_id, sum(score / fans) AS got
                FROM likes JOIN scores_{iteration - 1} USING (movie_id) GROUP BY user_id
            ) USING (user_id)
            GROUP BY movie_id, fans
        )"""


MOVIE_CENTRALITY_SQL = with_ctes(f"""
    WITH {_LIKES_CTE},
    size AS (SELECT count(DISTINCT movie_id) AS n FROM likes),
    scores_0 AS (SELECT DISTINCT movie_id, 1 / (SELECT n FROM size) AS score FROM likes),
    {",".join(_centrality_iteration_sql(iteration) for iteration in range(1, 11))}
    SELECT * FROM scores_10""")


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of movies linked by shared raters."""
    return network.find_movie_components(
        get_valid_ratings(RawTables(spark, data_dir).ratings)
    )
