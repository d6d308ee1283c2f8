"""Tables initialized from the export and updated incrementally from the feed and the change log.

Every update takes a batch ID, and replaying an ID is a no-op. After an interruption, the same rows
can be resubmitted under any ID. The result does not depend on batch order or on how rows are split
into batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from reeltally.operators.catalogue import (
    changes_to_versions,
    get_latest_versions,
    export_to_versions,
)
from reeltally.operators.ratings import (
    compute_rating_totals,
    cast_events,
    cast_ratings,
    get_valid_ratings,
    with_rating_avg,
)
from reeltally.operators.silver import join_rating_stats, explode_genre_list
from reeltally.session import run_concurrently
from reeltally.sources.schemas import SILVER
from reeltally.sources.stored import EventTable, KeyedTable, LatestRowTable

MOVIE_TOTALS_SCHEMA = "movie_id bigint, rating_count bigint, rating_sum double"

_EXPORT_BATCH_ID = "_export"


class StoredCatalogue:
    """The persisted current state of the movie catalogue.

    A deleted movie is retained as a tombstone (an unlisted version with the deletion timestamp),
    so a late-arriving older update cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = KeyedTable(
            spark,
            path,
            "movie_id bigint, title string, genres string, "
            "changed_at timestamp, change_id bigint, listed boolean",
            ["movie_id"],
        )

    def load(self, movies: DataFrame) -> None:
        """Load the exported catalogue. Must be called before :meth:`apply`."""
        self.versions.create(_EXPORT_BATCH_ID, export_to_versions(movies))

    def apply(self, batch_id: str, changes: DataFrame) -> None:
        """Merge a batch of change log records into the catalogue."""
        self.versions.merge(batch_id, changes_to_versions(changes), get_latest_versions)

    def read(self) -> DataFrame:
        """Return listed movies with their current version's ``change_id`` (null if unchanged)."""
        return self.versions.read().filter("listed").drop("changed_at", "listed")


class CurrentRatings:
    """Each user's latest valid rating of each movie.

    Timestamp ties are broken by preferring feed events over exported rows, then the higher
    ``event_id`` among feed events or the higher rating among exported rows.
    """

    _KEY = ("user_id", "movie_id")

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_id bigint, movie_id bigint, rating double, rated_ts bigint, event_id bigint"
        self._ratings = LatestRowTable(
            spark, path, schema, self._KEY, ["rated_ts", "event_id"]
        )

    def load(self, ratings: DataFrame) -> None:
        """Load the latest valid ratings from the export. Must be called before :meth:`apply`."""
        # Combine timestamp and rating into one numeric ordering key to avoid sorting the export.
        latest_ratings = (
            get_valid_ratings(ratings)
            .groupBy(*self._KEY)
            .agg(
                expr("max_by(rating, 10 * rated_ts + rating) AS rating"),
                expr("max(rated_ts) AS rated_ts"),
            )
        )
        self._ratings.create(
            _EXPORT_BATCH_ID, latest_ratings.withColumn("event_id", lit(None))
        )

    def apply(self, batch_id: str, feed: DataFrame) -> None:
        """Upsert a batch of feed events without reading the existing ratings."""
        self._ratings.offer(batch_id, get_valid_ratings(feed, "event_id"))

    def read(self) -> DataFrame:
        """Return one row per user and movie; ``event_id`` is null for rows from the export."""
        return self._ratings.read().selectExpr(
            *self._KEY, "rating", "timestamp_seconds(rated_ts) AS rated_at", "event_id"
        )


class IncrementalSilver:
    """A typed silver table that is refreshed without rescanning historical ratings.

    Also maintains the catalogue, the processed event IDs, and a rating count and sum per movie ID.
    Totals include unlisted movies, so ratings that arrive before their movie count once it is
    listed.

    Only the catalogue and events tables use the caller's batch IDs. The totals and silver tables
    derive theirs from the upstream versions they have applied and resume from those versions, so
    the next run propagates any data that an interrupted run ingested.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._catalogue = StoredCatalogue(spark, f"{path}/catalogue")
        self._events = EventTable(
            spark, f"{path}/events", "event_id bigint, movie_id bigint, rating float"
        )
        self._totals = KeyedTable(
            spark, f"{path}/totals", MOVIE_TOTALS_SCHEMA, ["movie_id"]
        )
        self._silver = KeyedTable(spark, f"{path}/silver", SILVER, ["movie_id"])

    def load(self, movies: DataFrame, ratings: DataFrame) -> None:
        """Initialize the silver table from the export."""
        totals = compute_rating_totals(cast_ratings(ratings), "movie_id").filter(
            "movie_id IS NOT NULL"
        )
        run_concurrently(
            self._spark,
            lambda: self._catalogue.load(movies),
            lambda: self._totals.create(_EXPORT_BATCH_ID, totals),
        )
        self._silver.create(
            _EXPORT_BATCH_ID,
            _build_silver_rows(self._catalogue.read(), self._totals.read()),
        )

    def is_loaded(self) -> bool:
        """Return whether :meth:`load` has completed, meaning the export is no longer needed."""
        return self._silver.has(_EXPORT_BATCH_ID)

    def refresh(
        self,
        batch_id: str,
        feed: DataFrame | None = None,
        changes: DataFrame | None = None,
    ) -> None:
        """Ingest feed events, catalogue changes or both, and rewrite the affected movies.

        Readers see the previous version of the silver table until the whole batch is committed.
        """
        if not self.is_loaded():
            raise RuntimeError(
                "silver must be loaded from the export before it is refreshed"
            )
        steps = []
        if feed is not None:
            steps.append(
                lambda: self._events.add(batch_id, cast_events(feed, "received_at"))
            )
        if changes is not None:
            steps.append(lambda: self._catalogue.apply(batch_id, changes))
        if not steps:
            raise ValueError("a refresh needs feed rows or catalogue changes")
        run_concurrently(self._spark, *steps)
        self._update_totals()
        self._update_silver()

    def read(self) -> DataFrame:
        """Return the silver table as of the last committed batch."""
        return self._silver.read()

    def _update_totals(self) -> None:
        (applied_version,) = _get_applied_versions(self._totals, 0)
        if (version := self._events.version()) > applied_version:
            new_events = self._events.written_since(applied_version).filter(
                "movie_id IS NOT NULL"
            )
            self._totals.accumulate(
                str(version), compute_rating_totals(new_events, "movie_id")
            )

    def _update_silver(self) -> None:
        sources = self._catalogue.versions, self._totals
        # Version 1 of both tables is the initial load from the export.
        applied_versions = _get_applied_versions(self._silver, 1, 1)
        if (versions := [table.version() for table in sources]) == applied_versions:
            return
        changed_movies, changed_totals = map(
            KeyedTable.written_since, sources, applied_versions
        )
        affected_ids = changed_movies.select("movie_id").union(
            changed_totals.select("movie_id")
        )
        catalogue, totals = (table.lookup(affected_ids) for table in sources)
        updated_rows = _build_silver_rows(catalogue.filter("listed"), totals)
        self._silver.replace(
            ".".join(map(str, versions)), updated_rows, removed=affected_ids
        )


def _get_applied_versions(table: KeyedTable, *initial_versions: int) -> list[int]:
    batch_id = table.last_batch()
    return list(
        initial_versions
        if batch_id == _EXPORT_BATCH_ID
        else map(int, batch_id.split("."))
    )


def _build_silver_rows(catalogue: DataFrame, totals: DataFrame) -> DataFrame:
    return explode_genre_list(join_rating_stats(catalogue, with_rating_avg(totals)))
