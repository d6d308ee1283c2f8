"""Spark session defaults, task sizing and concurrent job submission."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Joins on movie, user or title rely on adaptive query execution (AQE) to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state holds a row per movie; RocksDB keeps it off the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# IDs compress so well that a task's sorts and hash tables need about 40x its input size in memory.
ROWS_PER_TASK, BYTES_PER_TASK = 250_000, 8 << 20

_PARTITION_COUNT_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def get_spark_session(name: str = "reeltally") -> SparkSession:
    """Return a session using :data:`DEFAULT_SPARK_CONF` for keys the deployment does not set."""
    spark = SparkSession.builder.appName(name).getOrCreate()
    deployment_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        if not deployment_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, work: int, work_per_task: int) -> int:
    """Return a task count that uses every core and caps each task at roughly ``work_per_task``."""
    return max(spark.sparkContext.defaultParallelism, work // work_per_task)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def limit_task_size(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily scale the shuffle partition count with ``rows`` and cap the partition size.

    Settings that already produce smaller tasks are kept, and all are restored on exit. They are
    session-scoped, so concurrent jobs should each use ``spark.newSession()``.
    """
    original_conf = {
        key: spark.conf.get(key, None)
        for key in _PARTITION_COUNT_KEYS + _PARTITION_SIZE_KEYS
    }
    num_partitions = max(get_shuffle_partitions(spark), rows // ROWS_PER_TASK)
    try:
        for key in _PARTITION_COUNT_KEYS:
            spark.conf.set(key, max(num_partitions, int(original_conf[key] or 0)))
        for key in _PARTITION_SIZE_KEYS:
            if (
                original_conf[key] is None
                or _parse_byte_size(original_conf[key]) > BYTES_PER_TASK
            ):
                spark.conf.set(key, BYTES_PER_TASK)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, wait for all of them and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
