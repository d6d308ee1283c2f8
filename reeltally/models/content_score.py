"""Content-based prediction of the mean rating for cold-start movies."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    lit,
    lower,
    stddev_pop,
    transform,
    trim,
)

from reeltally.functions.genres import split_distinct_genres
from reeltally.functions.titles import extract_release_year, extract_title_words
from reeltally.models.evaluation import compute_rmse_with_baseline, clip_to_rating_scale
from reeltally.models.offsets import MID_SCALE
from reeltally.operators.catalogue import parse_catalogue
from reeltally.operators.ratings import compute_rating_totals, with_rating_avg
from reeltally.sources.workspace import materialize, collect_metrics

# At this rating count, noise is half the variance of a movie's mean, so its sample weight is 0.5.
_SHRINKAGE_COUNT = 3


def _content_features() -> Column:
    labels = coalesce(split_distinct_genres("genres"), array())
    genres = transform(labels, lambda label: concat(lit("genre:"), lower(trim(label))))
    decade = concat_ws(
        "", lit("decade:"), floor(extract_release_year("title") / 10).cast("string")
    )
    return concat(genres, array(decade), extract_title_words("title"))


@dataclass(frozen=True)
class ContentScoreModel:
    """Ridge regression of the mean rating on genres, release decade and title words.

    ``constant`` is the average of the per-movie mean ratings. It is used for every prediction if
    the training set is empty or its labels have no variance.
    """

    constant: float
    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls,
        movies: DataFrame,
        ratings: DataFrame,
        num_features: int = 1 << 18,
        penalty: float = 10.0,
    ) -> "ContentScoreModel":
        """Fit on valid ratings, hashing all features, even rare ones, to ``num_features`` buckets."""
        examples = materialize(
            with_rating_avg(compute_rating_totals(ratings, "movie_id"))
            .join(parse_catalogue(movies), "movie_id")
            .select(
                _content_features().alias("traits"),
                col("rating_avg").alias("label"),
                expr(f"rating_count / (rating_count + {_SHRINKAGE_COUNT}) AS weight"),
            )
        )
        stats = collect_metrics(
            examples,
            mean=avg("label"),
            spread=stddev_pop("label"),
            weight=F.sum("weight"),
        )
        if not stats["spread"]:
            return cls(stats["mean"] or MID_SCALE, None)
        hashing_tf = HashingTF(
            numFeatures=num_features,
            binary=True,
            inputCol="traits",
            outputCol="features",
        )
        regression = LinearRegression(
            weightCol="weight",
            regParam=penalty / stats["weight"],
            standardization=False,
            solver="l-bfgs",
            tol=1e-5,
        )
        return cls(
            stats["mean"], Pipeline(stages=[hashing_tf, regression]).fit(examples)
        )

    def predict(self, movies: DataFrame) -> DataFrame:
        """Return (movie_id, predicted_avg) based on ``title`` and ``genres``, which may be null."""
        if self.pipeline is None:
            return movies.select("movie_id", lit(self.constant).alias("predicted_avg"))
        scored = self.pipeline.transform(
            movies.withColumn("traits", _content_features())
        )
        return scored.select(
            "movie_id", clip_to_rating_scale(col("prediction")).alias("predicted_avg")
        )

    def evaluate(
        self, predictions: DataFrame, events: DataFrame, min_events: int = 3
    ) -> DataFrame:
        """Compute the RMSE on movies with at least ``min_events`` subsequent valid events."""
        actuals = with_rating_avg(compute_rating_totals(events, "movie_id"))
        eval_df = actuals.filter(col("rating_count") >= min_events).join(
            predictions, "movie_id"
        )
        return compute_rmse_with_baseline(
            eval_df, "rating_avg", "predicted_avg", self.constant
        )
