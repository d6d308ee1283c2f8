"""Partitioned Parquet tables with incremental batch updates.

Updates are idempotent by batch name: replaying a batch writes nothing and returns the originally
written rows, so a job that updates several tables can safely retry a failed batch. An update
reads, writes and compacts only the partitions that its rows belong to.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from reeltally.functions.times import SECONDS_PER_DAY
from reeltally.sources.batches import BatchStore, Commit, read_parquet_folders
from reeltally.sources.files import list_names
from reeltally.sources.workspace import collect_metrics

BUCKETS_CONF_KEY = "spark.reeltally.buckets"

_COMPACTION = "_compaction"
_DEFAULT_BUCKETS = 8
_MAX_BROADCAST_KEYS = 2_000_000


class PartitionSpec(NamedTuple):
    """Partitioning by calendar ``period`` (a numeric SQL expression) and a hash of ``hashed``.

    The number of hash buckets is fixed at table creation by :data:`BUCKETS_CONF_KEY`.
    It defaults to eight, or to one per period if ``period`` is set.
    """

    period: str | None = None
    hashed: Sequence[str] = ()

    def partition(self, num_buckets: int) -> Column:
        """Return an expression for a row's partition name."""
        bucket = pmod(xxhash64(lit(0), *self.hashed), num_buckets)
        return concat_ws("_", expr(self.period or "NULL"), bucket)


RECEIVED_DAY_PARTITION_SPEC = PartitionSpec(
    f"unix_seconds(received_at) div {SECONDS_PER_DAY}"
)


class _PartitionedTable:
    """Base table in which each commit records the active batch folders of every partition.

    A partition is compacted after ``max_updates`` updates to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_spec: PartitionSpec,
        max_updates: int = 16,
    ):
        self._spark = spark
        self._folder = BatchStore(spark, path)
        self._columns = StructType.fromDDL(schema)
        self._schema = StructType.fromDDL(
            f"{schema}, _removed boolean, _commit int, _part string"
        )
        self._layout = partition_spec
        self._max_updates = max_updates

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later updates."""
        return self._visible(self._current())

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows, pruned to the partitions that ``lookup_df`` maps to."""
        return self._visible(self._current(self._extent(lookup_df)["parts"]))

    def has(self, batch: str) -> bool:
        """Return whether the batch has been committed."""
        return self._folder.find(batch) is not None

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._folder.count()

    def last_batch(self) -> str | None:
        """Return the name of the latest batch."""
        return self._summary()["last_batch"]

    def written_since(self, version: int) -> DataFrame:
        """Return the rows written after the given :meth:`version`, excluding compactions."""
        commits = self._folder.commits(version)
        return self._written(
            [commit for commit in commits if not commit.batch.startswith(_COMPACTION)]
        )

    def create(self, batch: str, df: DataFrame) -> None:
        """Write the initial rows; fail if a different batch already initialized the table."""
        if self.version() and not self.has(batch):
            raise ValueError(
                f"{self._folder.path} was already started by another batch"
            )
        self._append(batch, lambda: df)

    def compact(self, min_updates: int = 1) -> None:
        """Compact only the partitions that have at least ``min_updates`` updates."""
        partitions = self._summary()["parts"]
        if to_compact := [
            partition
            for partition, folders in partitions.items()
            if len(folders) > min_updates
        ]:
            df = self._current(to_compact).filter("NOT _removed")
            batch = f"{_COMPACTION}.{self.version()}"
            self._folder.write_once(
                batch, lambda commit: self._write(commit, df, to_compact)
            )

    def superseded_folders(self) -> list[str]:
        """Return data folders that new readers no longer use, for a retention policy to expire.

        Call this only after a successful run, since an interrupted job may still need rows it
        ingested. The latest batch's folders are always excluded.
        """
        if not (batch := self.last_batch()):
            return []
        earlier_commits = self._folder.commits()[: self._folder.find(batch).number]
        return sorted(
            set(self._paths_of(earlier_commits)) - set().union(*self._live_paths())
        )

    def _settled(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return all non-superseded records; ``base_df`` holds each partition's first batch."""
        return base_df.unionByName(updates_df)

    def _current(
        self,
        partitions: Collection[str] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        def scan(paths: Sequence[str]) -> DataFrame:
            df = read_parquet_folders(self._spark, self._schema, paths)
            return df if keys_df is None else df.join(keys_df, keys_df.columns, "semi")

        live_paths = self._live_paths(partitions)
        base_df = scan([paths[0] for paths in live_paths])
        update_paths = [path for paths in live_paths for path in paths[1:]]
        return self._settled(base_df, scan(update_paths)) if update_paths else base_df

    def _summary(self) -> dict:
        if latest_commits := self._folder.commits(-1):
            return latest_commits[0].summary
        default_buckets = 1 if self._layout.period else _DEFAULT_BUCKETS
        num_buckets = int(self._spark.conf.get(BUCKETS_CONF_KEY, str(default_buckets)))
        return {"buckets": num_buckets, "parts": {}, "last_batch": None}

    def _located(self, df: DataFrame) -> DataFrame:
        # Hash values depend on the data type, so cast to the table's types before hashing.
        casts = {
            key: col(key).cast(self._columns[key].dataType)
            for key in self._layout.hashed
        }
        partition = self._layout.partition(self._summary()["buckets"])
        return df.withColumns(casts).withColumn("_part", partition)

    def _extent(self, df: DataFrame, **extra_metrics: Column) -> dict:
        return collect_metrics(
            self._located(df),
            parts=collect_set("_part"),
            size=count("*"),
            **extra_metrics,
        )

    def _live_paths(self, partitions: Collection[str] | None = None) -> list[list[str]]:
        manifest = self._summary()["parts"]
        return [
            [
                f"{self._folder.path}/{name}/part={partition}"
                for name in manifest[partition]
            ]
            for partition in sorted(
                manifest if partitions is None else manifest.keys() & partitions
            )
        ]

    def _paths_of(self, commits: Sequence[Commit]) -> list[str]:
        return [
            f"{commit.folder}/{name}"
            for commit in commits
            for name in list_names(self._spark, commit.folder)
            if name.startswith("part=")
        ]

    def _written(self, commits: Sequence[Commit]) -> DataFrame:
        return self._visible(
            read_parquet_folders(self._spark, self._schema, self._paths_of(commits))
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _removed").select(self._columns.names)

    def _append(
        self,
        batch: str,
        build_rows: Callable[[], DataFrame],
        removed: DataFrame | None = None,
    ) -> Commit:
        if batch.startswith(_COMPACTION):
            raise ValueError(f"batch names that start with {_COMPACTION} are reserved")

        def write_batch(commit: Commit) -> dict:
            df = build_rows().withColumn("_removed", lit(False))
            if removed is not None:
                tombstones_df = removed.withColumn("_removed", lit(True))
                df = df.unionByName(tombstones_df, allowMissingColumns=True)
            return self._write(commit, self._located(df)) | {"last_batch": batch}

        commit = self._folder.write_once(batch, write_batch)
        self.compact(self._max_updates)
        return commit

    def _write(
        self, commit: Commit, df: DataFrame, replaced_partitions: Collection[str] = ()
    ) -> dict:
        (
            df.withColumn("_commit", lit(commit.number))
            .to(self._schema)
            .withColumn("part", col("_part"))
            # Rebalance to write one file per small partition and split large ones across tasks.
            .hint("rebalance", "part")
            .write.parquet(commit.folder, partitionBy="part")
        )
        summary = self._summary()
        for partition in replaced_partitions:
            del summary["parts"][partition]
        for path in self._paths_of([commit]):
            _, folder_name, partition = path.rsplit("/", 2)
            summary["parts"].setdefault(partition.removeprefix("part="), []).append(
                folder_name
            )
        return summary


class EventTable(_PartitionedTable):
    """An append-only table deduplicated by ``event_id``, no matter how late a duplicate arrives.

    Duplicates must match in every column, so they map to one partition and no other is scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_spec: PartitionSpec = RECEIVED_DAY_PARTITION_SPEC,
    ):
        super().__init__(spark, path, schema, partition_spec)

    def add(self, batch: str, events_df: DataFrame) -> DataFrame:
        """Append and return the events that are not already in the table."""

        def get_new_events() -> DataFrame:
            distinct_df = events_df.distinct()
            if not self.version():
                return distinct_df
            stats = self._extent(
                events_df, low=F.min("event_id"), high=F.max("event_id")
            )
            in_range = col("event_id").between(stats["low"], stats["high"])
            return distinct_df.join(
                self._current(stats["parts"]).filter(in_range), "event_id", "anti"
            )

        return self._written([self._append(batch, get_new_events)])


class KeyedTable(_PartitionedTable):
    """A table in which a batch replaces all rows for the keys it contains. Keys must be non-null.

    Updates write only the changed keys, and superseded rows are filtered out on read. The partition
    must be derivable from the key; by default it is a hash of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_spec: PartitionSpec | None = None,
        max_updates: int = 16,
    ):
        super().__init__(
            spark,
            path,
            schema,
            partition_spec or PartitionSpec(hashed=key),
            max_updates,
        )
        self._key = list(key)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys.

        Small key sets are broadcast to avoid shuffling non-matching rows.
        """
        keys_df = keys_df.select(self._key).distinct()
        stats = self._extent(keys_df)
        if stats["size"] <= _MAX_BROADCAST_KEYS:
            keys_df = broadcast(keys_df)
        return self._visible(self._current(stats["parts"], keys_df))

    def replace(
        self, batch: str, df: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert and return the rows in ``df``, deleting any ``removed`` keys not among them."""
        removed_keys_df = None if removed is None else removed.select(self._key)
        return self._written([self._append(batch, lambda: df, removed_keys_df)])

    def merge(
        self, batch: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Upsert and return ``merge_fn`` applied to ``df`` plus the existing rows for its keys."""

        def merge_with_existing() -> DataFrame:
            if not self.version():
                return merge_fn(df)
            return merge_fn(self.lookup(df).unionByName(df, allowMissingColumns=True))

        return self._written([self._append(batch, merge_with_existing)])

    def accumulate(self, batch: str, deltas_df: DataFrame) -> DataFrame:
        """Add ``deltas_df`` to the running totals per key and return the updated totals."""
        sums = [
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in self._key
        ]
        return self.merge(
            batch, deltas_df, lambda df: df.groupBy(*self._key).agg(*sums)
        )

    def _settled(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        key_condition = " AND ".join(
            f"row.{column} = later.{column}" for column in self._key
        )
        is_superseded = expr(f"{key_condition} AND row._commit < later._commit")
        combined_df = base_df.unionByName(updates_df).alias("row")
        return combined_df.join(updates_df.alias("later"), is_superseded, "anti")


class LatestRowTable(_PartitionedTable):
    """A table that keeps the row with the highest ``version`` per key; nulls sort lowest.

    Batches are appended without reading existing rows, so write cost depends only on batch size.
    Rows are deduplicated across batches on read or during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str],
        max_updates: int = 16,
    ):
        super().__init__(spark, path, schema, PartitionSpec(hashed=key), max_updates)
        self._key = list(key)
        self._version = list(version)

    def offer(self, batch: str, df: DataFrame) -> None:
        """Upsert rows; each takes effect only if its key has no higher version."""
        self._append(batch, lambda: self._latest(df))

    def _settled(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # Spark infers this filter only for the semi join. Adding it lets both joins reuse a shuffle.
        base_df = base_df.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in self._key)
        )
        base_df = self._visible(base_df)
        updates_df = self._visible(updates_df)
        candidates_df = base_df.join(updates_df, self._key, "semi").unionByName(
            updates_df
        )
        merged_df = base_df.join(updates_df, self._key, "anti").unionByName(
            self._latest(candidates_df)
        )
        return self._located(merged_df).withColumn("_removed", lit(False))

    def _latest(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*self._key, *self._version)
        ]
        latest_row = F.max(struct(*self._version, *value_cols)).alias("row")
        return df.groupBy(*self._key).agg(latest_row).select(*self._key, "row.*")
