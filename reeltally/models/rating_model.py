"""Rating prediction for user-movie pairs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, zeroifnull

from reeltally.models.evaluation import clip_to_rating_scale
from reeltally.models.offsets import fit_offsets
from reeltally.operators.catalogue import join_genres, parse_catalogue
from reeltally.session import run_concurrently
from reeltally.sources.tables import store
from reeltally.sources.workspace import materialize


@dataclass(frozen=True)
class RatingModel:
    """A bias model: the global mean plus user and movie offsets, which are 0 for unknown ids."""

    mean: float
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls, movies: DataFrame, ratings: DataFrame, penalty: float = 3.0
    ) -> "RatingModel":
        """Fit on valid ratings, imputing the offsets of unrated movies from genre averages."""
        # A tolerance of 0.05 stars is far below the noise of a single rating.
        offsets = fit_offsets(ratings, penalty, tolerance=0.05)
        rated = offsets.movies.select("movie_id", "offset")
        genre_offsets = (
            join_genres(rated, movies)
            .groupBy("genre")
            .agg(avg("offset").alias("offset"))
        )
        unrated = (
            parse_catalogue(movies)
            .select("movie_id")
            .join(rated, "movie_id", "left_anti")
        )
        imputed = (
            join_genres(unrated, movies)
            .join(materialize(genre_offsets), "genre")
            .groupBy("movie_id")
            .agg(avg("offset").alias("offset"))
        )
        return cls(offsets.mean, offsets.users, rated.unionByName(imputed))

    def save(self, path: str) -> None:
        """Save the model as three Parquet tables, overwriting any existing model."""
        spark = self.users.sparkSession
        run_concurrently(
            spark,
            lambda: store(
                spark.sql("SELECT ? AS mean", args=[self.mean]), f"{path}/mean"
            ),
            lambda: store(self.users, f"{path}/users"),
            lambda: store(self.movies, f"{path}/movies"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load a model written by :meth:`save`."""
        return cls(
            spark.read.schema("mean double").parquet(f"{path}/mean").first().mean,
            spark.read.schema("user_id bigint, offset double").parquet(f"{path}/users"),
            spark.read.schema("movie_id bigint, offset double").parquet(
                f"{path}/movies"
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` that depends only on each row's ``user_id`` and ``movie_id``."""
        raw_prediction = (
            zeroifnull("user_offset") + zeroifnull("movie_offset") + self.mean
        )
        return (
            df.join(
                self.users.withColumnRenamed("offset", "user_offset"), "user_id", "left"
            )
            .join(
                self.movies.withColumnRenamed("offset", "movie_offset"),
                "movie_id",
                "left",
            )
            .select(
                *df.columns, clip_to_rating_scale(raw_prediction).alias("prediction")
            )
        )
