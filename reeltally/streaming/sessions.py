"""Sessionization of each user's ratings by inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, expr, sequence

from reeltally.functions.times import SECONDS_PER_DAY
from reeltally.operators.ratings import get_valid_ratings
from reeltally.sources.stored import EventTable, KeyedTable, PartitionSpec
from reeltally.streaming.job import VALID_EVENTS_SCHEMA, StreamJob

_SESSIONS_SCHEMA = (
    "user_id bigint, slot bigint, first_ts bigint, last_ts bigint, "
    "rating_count bigint, movie_count bigint, rating_avg double"
)


class RatingSessions(StreamJob):
    """Maintain per-user sessions, split on gaps of more than ``max_pause`` seconds.

    Time is bucketed into slots of ``max_pause`` seconds, so a user's events in one slot always
    share a session. Sessionization runs on one row per user and slot rather than on individual
    events, and a batch rewrites only the sessions that its events start, extend or merge.

    Events and sessions are partitioned by day and user. A session is stored at its first slot and
    again for each later day it spans, so a batch reads only the days around its own events.
    """

    def __init__(self, spark: SparkSession, path: str, max_pause: int = 1_800):
        super().__init__(spark, path)
        self.max_pause = max_pause
        self._day_slots = slots_per_day = max(SECONDS_PER_DAY // max_pause, 1)
        event_partitioning = PartitionSpec(
            f"rated_ts div {max_pause * slots_per_day:d}", ["user_id"]
        )
        session_partitioning = PartitionSpec(f"slot div {slots_per_day:d}", ["user_id"])
        self._events = EventTable(
            spark, f"{path}/events", VALID_EVENTS_SCHEMA, event_partitioning
        )
        self._sessions = KeyedTable(
            spark,
            f"{path}/sessions",
            _SESSIONS_SCHEMA,
            ["user_id", "slot"],
            session_partitioning,
        )

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        new_events = self._events.add(batch_id, get_valid_ratings(batch_df, "event_id"))
        changed_slots = self._changed_slots(new_events).persist()
        try:
            self._rewrite(batch_id, changed_slots)
        finally:
            changed_slots.unpersist()

    def read(self) -> DataFrame:
        unique_sessions = self._sessions.read().filter(
            col("slot") == self._slot("first_ts")
        )
        return unique_sessions.selectExpr(
            "user_id",
            "timestamp_seconds(first_ts) AS session_start",
            "timestamp_seconds(last_ts) AS session_end",
            "rating_count",
            "movie_count",
            "rating_avg",
        )

    def _rewrite(self, batch_id: str, changed_slots: DataFrame) -> None:
        slots_per_day = self._day_slots
        days_sql = f"sequence(first_slot div {slots_per_day}, last_ts div {self.max_pause * slots_per_day:d})"
        storage_slot = expr(
            f"explode(transform({days_sql}, n -> greatest(n * {slots_per_day}, first_slot)))"
        )
        sessions = (
            self._events.read_near(
                changed_slots.withColumn("rated_ts", col("slot") * self.max_pause)
            )
            .withColumn("slot", self._slot("rated_ts"))
            .join(changed_slots, ["user_id", "slot"])
            .groupBy("user_id", "first_slot")
            .agg(
                expr("min(rated_ts) AS first_ts"),
                expr("max(rated_ts) AS last_ts"),
                expr("count(*) AS rating_count"),
                expr("count(DISTINCT movie_id) AS movie_count"),
                expr("avg(rating) AS rating_avg"),
            )
            .withColumn("slot", storage_slot)
        )
        self._sessions.replace(
            batch_id, sessions, removed=changed_slots.filter("slot > first_slot")
        )

    def _slot(self, ts_col: str) -> Column:
        return expr(f"{ts_col} div {self.max_pause:d}")

    def _changed_slots(self, new_events: DataFrame) -> DataFrame:
        """Return (user_id, first_slot, slot) for every slot of each session with a new event."""
        new_spans = new_events.groupBy("user_id", self._slot("rated_ts")).agg(
            F.min("rated_ts").alias("first_ts"), F.max("rated_ts").alias("last_ts")
        )
        users = new_events.select("user_id").distinct()
        slot = self._slot("rated_ts")
        nearby_slots = new_events.select(
            "user_id", explode(sequence(slot - 1, slot + 1)).alias("slot")
        )
        existing_spans = self._sessions.read_near(nearby_slots).join(
            users, "user_id", "left_semi"
        )
        span_cols = ("user_id", "first_ts", "last_ts")
        spans = new_spans.selectExpr(*span_cols, "true AS fresh").unionByName(
            existing_spans.selectExpr(*span_cols, "false AS fresh")
        )
        # At most two rows per slot, so the time range bounds the window size for any user.
        user_window = Window.partitionBy("user_id").orderBy("first_ts", "fresh")
        prev_max_ts = F.max("last_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            spans.withColumn(
                "after_pause", col("first_ts") - prev_max_ts > self.max_pause
            )
            .withColumn("session", count_if("after_pause").over(user_window))
            .groupBy("user_id", "session")
            .agg(
                F.min(self._slot("first_ts")).alias("first_slot"),
                F.max(self._slot("last_ts")).alias("last_slot"),
                bool_or("fresh").alias("fresh"),
            )
            .filter("fresh")
            .selectExpr(
                "user_id",
                "first_slot",
                "explode(sequence(first_slot, last_slot)) AS slot",
            )
        )
