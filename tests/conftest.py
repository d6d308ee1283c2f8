"""Fixtures shared by all tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from reeltally import cli
from reeltally.session import DEFAULT_SPARK_CONF
from reeltally.sources import batches, workspace
from tests.awkward import generate_edge_case_rows, write_tables
from tests.support import Stopped

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone far from UTC so that any dependency on the session time zone fails the tests.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        # The remaining settings only reduce startup overhead for the many small jobs.
        .config("spark.default.parallelism", "3")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def main(spark, settings):
    """Return the CLI entry point. The session config it sets is reverted on teardown."""
    settings(DEFAULT_SPARK_CONF)
    return cli.main


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes a table's next commit fail after its files are written."""
    create_marker = batches.create_marker
    tables_to_fail = []

    def create_marker_or_fail(spark, path, text):
        if tables_to_fail and f"/{tables_to_fail[0]}/_commits/" in path:
            raise Stopped(tables_to_fail.pop())
        create_marker(spark, path, text)

    monkeypatch.setattr(batches, "create_marker", create_marker_or_fail)
    return tables_to_fail.append


@pytest.fixture
def written(monkeypatch):
    """Record the per-task row counts of each intermediate result written during the test."""
    store, row_counts = workspace.store, []

    def store_and_count(df, path, schema=None):
        stored_df = store(df, path, schema)
        row_counts.append(
            [pq.read_metadata(file).num_rows for file in Path(path).glob("*.parquet")]
        )
        return stored_df

    monkeypatch.setattr(workspace, "store", store_and_count)
    return row_counts


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
