"""Streaming ingestion of the rating feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, timestamp_seconds

from reeltally.functions.cells import parse_rating
from reeltally.functions.times import SECONDS_PER_DAY
from reeltally.operators.ratings import delay_seconds, event_status, parse_ratings
from reeltally.session import run_concurrently
from reeltally.sources.schemas import RATING_HEADER, RATINGS
from reeltally.sources.stored import EventTable
from reeltally.streaming.job import StreamJob

_TYPED_EVENTS_SCHEMA = (
    "event_id bigint, user_id bigint, movie_id bigint, rating float, rated_at timestamp, "
    "delay_seconds bigint, status string"
)


class FeedIngest(StreamJob):
    """Deduplicates the feed, writing valid events to ``events`` and the rest to ``quarantine``.

    Quarantined events keep their raw fields. A valid event's status is 'ahead', 'on_time' or,
    if delayed by more than ``max_delay`` seconds, 'late'.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay: int = SECONDS_PER_DAY
    ):
        super().__init__(spark, path)
        self.max_delay = max_delay
        self.events = EventTable(spark, f"{path}/events", _TYPED_EVENTS_SCHEMA)
        quarantine_schema = f"{_TYPED_EVENTS_SCHEMA}, raw struct<{RATINGS}>"
        self.quarantine = EventTable(spark, f"{path}/quarantine", quarantine_schema)

    def process(self, batch: str, batch_df: DataFrame) -> None:
        raw_fields = struct(*RATING_HEADER).alias("raw")
        parsed_df = parse_ratings(
            batch_df, "event_id", "received_at", raw_fields
        ).withColumns(
            {
                "rating": parse_rating("raw.rating"),
                "rated_at": timestamp_seconds("rated_ts"),
                "delay_seconds": delay_seconds(),
                "status": event_status(self.max_delay),
            }
        )
        run_concurrently(
            self.spark,
            lambda: self.events.add(batch, parsed_df.filter("status <> 'invalid'")),
            lambda: self.quarantine.add(batch, parsed_df.filter("status = 'invalid'")),
        )

    def read(self) -> DataFrame:
        return self.events.read().unionByName(self.quarantine.read().drop("raw"))
