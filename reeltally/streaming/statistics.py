"""Streaming counts and averages over the feed's valid events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from reeltally.functions.times import SECONDS_PER_DAY, to_utc_date
from reeltally.operators.catalogue import join_genres
from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.ratings import (
    delay_seconds,
    compute_rating_totals,
    sum_rating_totals,
    get_valid_ratings,
    with_rating_avg,
)
from reeltally.session import run_concurrently
from reeltally.sources.stored import EventTable, KeyedTable, PartitionSpec
from reeltally.streaming.job import VALID_EVENTS_SCHEMA, StreamJob

_RECEIVED_EVENTS_SCHEMA = f"{VALID_EVENTS_SCHEMA}, received_at timestamp"
_TOTALS_SCHEMA = "rating_count bigint, rating_sum double"


class CurrentStats(StreamJob):
    """Maintain the rater count and average per movie, using each user's latest rating.

    Each user's current rating of a movie is stored with the deltas from its last update. Only
    those deltas are added to the movie's totals.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        metrics_schema = "raters bigint, stars double, events bigint"
        self._events = EventTable(spark, f"{path}/events", VALID_EVENTS_SCHEMA)
        self._current = KeyedTable(
            spark,
            f"{path}/current",
            f"{VALID_EVENTS_SCHEMA}, {metrics_schema}",
            ["user_id", "movie_id"],
            PartitionSpec(hashed=["user_id"]),
        )
        self._totals = KeyedTable(
            spark, f"{path}/totals", f"movie_id bigint, {metrics_schema}", ["movie_id"]
        )

    def process(self, batch_id: str, rows: DataFrame) -> None:
        new_events = self._events.add(
            batch_id, get_valid_ratings(rows, "event_id", "received_at")
        )
        updated_ratings = self._current.merge(
            batch_id, new_events.withColumn("fresh", lit(True)), _apply_rating_updates
        )
        self._totals.accumulate(
            batch_id, updated_ratings.select("movie_id", "raters", "stars", "events")
        )

    def read(self) -> DataFrame:
        return self._totals.read().selectExpr(
            "movie_id",
            "raters AS rater_count",
            "stars / raters AS rating_avg",
            "events - raters AS replaced_count",
        )


def _apply_rating_updates(rows: DataFrame) -> DataFrame:
    """Merge stored rows and new events into the latest rating and deltas per (user, movie)."""
    per_user_movie = rows.groupBy("user_id", "movie_id").agg(
        expr("max(struct(rated_ts, event_id, rating)) AS latest"),
        expr("max(rating) FILTER (WHERE fresh IS NULL) AS earlier"),
        expr("count(fresh) AS events"),
    )
    return per_user_movie.selectExpr(
        "user_id",
        "movie_id",
        "latest.*",
        "if(earlier IS NULL, 1, 0) AS raters",
        "latest.rating - coalesce(earlier, 0) AS stars",
        "events",
    )


class DailyGenreStats(StreamJob):
    """Aggregate ratings by UTC day and genre.

    Events more than ``max_delay`` seconds late are routed to ``late``. Lateness is computed from
    the event's own timestamps, so it does not depend on earlier events.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        movies: DataFrame,
        max_delay: int = SECONDS_PER_DAY,
    ):
        super().__init__(spark, path)
        self.max_delay = max_delay
        self.late = EventTable(spark, f"{path}/late", _RECEIVED_EVENTS_SCHEMA)
        self._movies = movies
        self._counted = EventTable(spark, f"{path}/events", VALID_EVENTS_SCHEMA)
        self._days = KeyedTable(
            spark,
            f"{path}/days",
            f"rated_on date, genre string, {_TOTALS_SCHEMA}",
            ["rated_on", "genre"],
            PartitionSpec("year(rated_on)"),
        )

    def process(self, batch_id: str, rows: DataFrame) -> None:
        events = get_valid_ratings(rows, "event_id", "received_at")
        is_late = delay_seconds() > self.max_delay
        run_concurrently(
            self.spark,
            lambda: self.late.add(batch_id, events.filter(is_late)),
            lambda: self._count(batch_id, events.filter(~is_late)),
        )

    def read(self) -> DataFrame:
        return with_rating_avg(self._days.read())

    def _count(self, batch_id: str, events: DataFrame) -> None:
        new_events = self._counted.add(batch_id, events)
        daily_totals = compute_rating_totals(
            new_events, "movie_id", to_utc_date("rated_ts").alias("rated_on")
        )
        deltas = (
            join_genres(daily_totals, self._movies)
            .groupBy("rated_on", "genre")
            .agg(*sum_rating_totals())
        )
        self._days.accumulate(batch_id, deltas)


class TrendingMovies(StreamJob):
    """Track the top ``length`` movies by rating count per sliding window on ``received_at``.

    Counts only increase, so a window's new top N can be computed from its previous top N and the
    movies updated by the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = 5,
        window: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, path)
        self.length = length
        self.window = window
        self.slide = slide
        counts_schema = f"window_start timestamp, movie_id bigint, {_TOTALS_SCHEMA}"
        self._events = EventTable(spark, f"{path}/events", _RECEIVED_EVENTS_SCHEMA)
        daily_partitioning = PartitionSpec(
            f"unix_seconds(window_start) div {SECONDS_PER_DAY}"
        )
        self._counts = KeyedTable(
            spark,
            f"{path}/counts",
            counts_schema,
            ["window_start", "movie_id"],
            daily_partitioning,
        )
        self._lists = KeyedTable(
            spark,
            f"{path}/lists",
            f"{counts_schema}, position int",
            ["window_start"],
            daily_partitioning,
        )

    def process(self, batch_id: str, rows: DataFrame) -> None:
        new_events = self._events.add(
            batch_id, get_valid_ratings(rows, "event_id", "received_at")
        )
        window_start = F.window("received_at", self.window, self.slide)["start"]
        deltas = compute_rating_totals(
            new_events.withColumn("window_start", window_start),
            "window_start",
            "movie_id",
        )
        updated_counts = self._counts.accumulate(batch_id, deltas)
        order_by = [desc("rating_count"), "movie_id"]
        candidates = top_n_per_group(
            updated_counts, ["window_start"], order_by, self.length
        )

        def merge_top_n(entries: DataFrame) -> DataFrame:
            latest_counts = top_n_per_group(
                entries, ["window_start", "movie_id"], order_by
            )
            return top_n_per_group(
                latest_counts, ["window_start"], order_by, self.length
            )

        self._lists.merge(batch_id, candidates, merge_top_n)

    def read(self) -> DataFrame:
        return with_rating_avg(self._lists.read()).select(
            "window_start", "position", "movie_id", "rating_count", "rating_avg"
        )
