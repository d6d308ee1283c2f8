"""Bootstrap estimates of each movie's probability of being the top rated of its release year."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, desc, rank

from reeltally.functions.cells import HALF_STAR_RATINGS
from reeltally.operators.catalogue import get_release_years
from reeltally.session import get_shuffle_partitions
from reeltally.sources.workspace import materialize_and_clean_up, materialize

_MOVIES_AT_ONCE = 500


def _bootstrap_means(movie_id: int, histogram: np.ndarray, draws: int) -> np.ndarray:
    # Seed by movie id, so that draws are deterministic regardless of partitioning or task retries.
    rng = np.random.default_rng(movie_id % 2**64)
    count = histogram.sum()
    return rng.multinomial(count, histogram / count, draws) @ HALF_STAR_RATINGS / count


def _find_local_winners(
    batches: Iterator[pa.RecordBatch], draws: int
) -> Iterator[pa.RecordBatch]:
    """Yield the movies with the highest mean per draw, within each chunk of same-year movies."""
    for batch in batches:
        years = batch["year"].to_numpy()
        for year in np.unique(years):
            candidates = batch.filter(years == year)
            for start in range(0, len(candidates), _MOVIES_AT_ONCE):
                chunk = candidates.slice(start, _MOVIES_AT_ONCE)
                entries = zip(
                    chunk["movie_id"].to_pylist(), chunk["histogram"].to_numpy(False)
                )
                means = np.array([_bootstrap_means(*entry, draws) for entry in entries])
                movie, draw = np.nonzero(means == means.max(axis=0))
                winners = chunk.select(["movie_id", "year", "rating_count"]).take(movie)
                yield winners.append_column("draw", draw).append_column(
                    "mean", means[movie, draw]
                )


@materialize_and_clean_up
def estimate_win_probabilities(
    movies: DataFrame, valid: DataFrame, min_ratings: int = 10, draws: int = 4000
) -> DataFrame:
    """Estimate each movie's probability of ranking first in its release year.

    Each of the ``draws`` bootstrap samples resamples every movie's ratings with replacement. The
    highest mean wins, then the highest count, and any remaining ties split the win. The standard
    error of ``win_chance`` is at most 0.5 / sqrt(draws). Sampling uses only rating histograms, so
    its cost is independent of a movie's rating count.
    """
    histogram = array(
        *(count_if(col("rating") == stars) for stars in HALF_STAR_RATINGS)
    )
    stats = valid.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"),
        avg("rating").alias("rating_avg"),
        histogram.alias("histogram"),
    )
    release_years = (
        get_release_years(movies).select("movie_id", "year").filter("year IS NOT NULL")
    )
    candidates = materialize(
        release_years.join(stats.filter(col("rating_count") >= min_ratings), "movie_id")
    )
    window = Window.partitionBy("year", "draw")
    wins = (
        candidates.repartitionByRange(
            get_shuffle_partitions(movies.sparkSession), "year", "movie_id"
        )
        .mapInArrow(
            partial(_find_local_winners, draws=draws),
            "movie_id bigint, year int, rating_count bigint, draw bigint, mean double",
        )
        .withColumn(
            "place", rank().over(window.orderBy(desc("mean"), desc("rating_count")))
        )
        .filter("place = 1")
        .withColumn("share", 1 / F.count("*").over(window))
        .groupBy("movie_id")
        .agg((F.sum("share") / draws).alias("win_chance"))
    )
    return (
        candidates.drop("histogram")
        .join(wins, "movie_id", "left")
        .fillna({"win_chance": 0.0})
    )
