"""Base class for streaming jobs: file source, checkpointing and micro-batch processing.

The feed may duplicate an event or deliver it weeks late, and neither may affect the results. A
watermark would drop late events, and without one Spark's state would grow unbounded. The feed
jobs therefore track events in tables (:mod:`reeltally.sources.stored`), not in executor state.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltally.sources.schemas import RATING_FEED

VALID_EVENTS_SCHEMA = (
    "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_ts bigint"
)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path``.

    On restart, Spark replays the unfinished batch under the same name, and table writes are
    idempotent by batch name. This gives exactly-once results regardless of where the job stopped.
    """

    input_schema = RATING_FEED

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def arrivals(
        self, source_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the Parquet files arriving in ``source_dir`` as this job's input stream."""
        reader = self.spark.readStream.schema(self.input_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(source_dir)

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the job, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.process(f"batch.{batch_id}", batch_df)
            )
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before :meth:`process`; a no-op by default."""
        return stream_df

    @abstractmethod
    def process(self, batch: str, batch_df: DataFrame) -> None:
        """Apply one named micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result. Safe to call while the job is running."""
