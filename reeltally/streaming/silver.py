"""Streaming jobs that maintain the silver table and its genre leaderboard."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.incremental import IncrementalSilver
from reeltally.operators.catalogue import parse_catalogue
from reeltally.operators.ratings import compute_rating_stats
from reeltally.operators.reports import MEAN_THEN_COUNT, get_best_movies
from reeltally.operators.silver import join_rating_stats, explode_genre_list
from reeltally.sources.batches import BatchStore
from reeltally.sources.schemas import RATINGS, SILVER
from reeltally.sources.stored import KeyedTable
from reeltally.streaming.job import StreamJob

_STATS_SCHEMA = "movie_id bigint, rating_count bigint, rating_avg double"
_LEADERBOARD_SCHEMA = (
    "genre string, movie_name string, rating_avg double, rating_count bigint"
)


class LiveSilver(StreamJob):
    """Maintain the typed silver table from a static catalogue and an unfiltered ratings stream.

    Spark keeps one count and sum per movie as streaming state and emits the movies updated by
    each batch. Only their silver rows are written.
    """

    input_schema = RATINGS

    def __init__(self, spark: SparkSession, path: str, movies: DataFrame):
        super().__init__(spark, path)
        self._catalogue = parse_catalogue(movies)
        self.stats = KeyedTable(spark, f"{path}/stats", _STATS_SCHEMA, ["movie_id"])
        self.silver = KeyedTable(spark, f"{path}/silver", SILVER, ["movie_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_rating_stats(stream).filter("movie_id IS NOT NULL")

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        if self.stats.has(batch_id):
            # Spark commits a batch's state only when its rows are consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        updated_stats = self.stats.replace(batch_id, batch_df)
        self.silver.replace(
            batch_id,
            explode_genre_list(join_rating_stats(self._catalogue, updated_stats)),
        )

    def read(self) -> DataFrame:
        return self.silver.read()


class GenreLeaderboard(StreamJob):
    """Publish the top movie per genre after every batch, covering the export and the feed.

    The top movie's average can drop, letting any other movie overtake it. The leaderboard is
    therefore recomputed from the whole silver table, which costs a full scan but shuffles only
    each task's top row per genre.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.silver = IncrementalSilver(spark, path)
        self._boards = BatchStore(spark, f"{path}/board")

    def load(self, movies: DataFrame, ratings: DataFrame) -> None:
        """Bootstrap from the export. Must run before the stream starts; a no-op on restart."""
        self.silver.load(movies, ratings)
        self._publish("export")

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        self.silver.refresh(batch_id, feed=batch_df)
        self._publish(batch_id)

    def read(self) -> DataFrame:
        return self._boards.scan(_LEADERBOARD_SCHEMA, self._boards.commits()[-1:])

    def _publish(self, batch_id: str) -> None:
        leaderboard = get_best_movies(self.silver.read(), ["genre"], MEAN_THEN_COUNT)
        self._boards.write_once(
            batch_id, lambda commit: leaderboard.write.parquet(commit.folder)
        )
