"""A typed archive of all ratings, partitioned by rating month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from reeltally.functions.cells import parse_id, parse_rating, parse_epoch_seconds
from reeltally.functions.times import SECONDS_PER_DAY
from reeltally.sources.stored import EventTable, PartitionSpec

_SCHEMA = (
    "event_id bigint, user_id bigint, movie_id bigint, rating float, rated_ts bigint"
)
_MONTH_SQL = f"trunc(date_from_unix_date(int(rated_ts div {SECONDS_PER_DAY})), 'month')"


def _parse_raw_ratings(raw_ratings: DataFrame, event_id: Column) -> DataFrame:
    return raw_ratings.select(
        event_id.alias("event_id"),
        parse_id("userid").alias("user_id"),
        parse_id("movieid").alias("movie_id"),
        parse_rating("rating").alias("rating"),
        parse_epoch_seconds("rated_ts").alias("rated_ts"),
    )


class RatingArchive:
    """Archive of all exported rows and deduplicated feed events, including invalid ones.

    Rows with unparseable timestamps share one partition. Every operation is idempotent, is safe
    to retry after an interruption, and touches only the affected month partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = EventTable(
            spark, path, _SCHEMA, PartitionSpec(f"unix_date({_MONTH_SQL})")
        )

    def load(self, ratings: DataFrame) -> None:
        """Load the exported ratings with a null ``event_id``. Must be called before :meth:`add`."""
        self._table.create("_export", _parse_raw_ratings(ratings, lit(None)))

    def add(self, batch_id: str, feed: DataFrame) -> None:
        """Append new feed events to their rating month's partition, however late they arrive."""
        self._table.add(batch_id, _parse_raw_ratings(feed, col("event_id")))

    def merge_files(self) -> None:
        """Compact each month partition that spans multiple batches."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return all archived rows."""
        return self._table.read()

    def read_month(self, year: int, month: int) -> DataFrame:
        """Return one month's rows without scanning other partitions."""
        start_sql = f"unix_date(make_date({year:d}, {month:d}, 1)) * {SECONDS_PER_DAY}L AS rated_ts"
        return self._table.read_near(self._spark.range(1).selectExpr(start_sql))

    def monthly_report(self) -> DataFrame:
        """Return monthly row counts by source, distinct user and movie counts, and rating stats."""
        return (
            self.read()
            .groupBy(expr(_MONTH_SQL).alias("month_start"))
            .agg(
                expr("count_if(event_id IS NULL) AS export_rows"),
                expr("count(event_id) AS feed_rows"),
                expr("count(DISTINCT user_id) AS user_count"),
                expr("count(DISTINCT movie_id) AS movie_count"),
                expr("count(rating) AS rating_count"),
                expr("avg(rating) AS rating_avg"),
            )
        )
