"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from reeltally.plans.definitions import with_ctes
from reeltally.sources.files import list_names
from reeltally.sources.schemas import MOVIES
from reeltally.sources.workspace import get_run_folder

_SPARK_TYPES = {"varchar": "string", "integer": "int", "bigint[]": "array<bigint>"}


def get_shared_data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_duckdb_sql(
    sql: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        schema_rows = connection.execute(f"DESCRIBE {sql}").fetchall()
        columns = [(name, dtype.lower()) for name, dtype, *_ in schema_rows]
        columns = [(name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns]
        return columns, connection.execute(sql).fetchall()


def query_reference_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may use shared CTEs such as ``valid_ratings``."""
    return run_duckdb_sql(with_ctes(query), data_dir)[1]


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return [tuple(map(_normalize_value, row)) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    expected_dtypes, expected_rows = run_duckdb_sql(sql, data_dir)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df, expected_rows)


def make_valid_ratings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a valid ratings DataFrame from (user_id, movie_id[, rating[, rated_ts]]) tuples."""
    rows_with_defaults = [(*row, *(5.0, 1)[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(
        rows_with_defaults,
        "user_id bigint, movie_id bigint, rating double, rated_ts bigint",
    )


def make_movies_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a raw movies DataFrame from (id, title, genres) tuples."""
    return spark.createDataFrame(
        [(str(movie_id), *rest) for movie_id, *rest in rows], MOVIES
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def list_scratch_folders(spark: SparkSession) -> set[str]:
    """Return the names of the current run's scratch folders."""
    return set(list_names(spark, get_run_folder(spark)))


@contextmanager
def temporarily_corrupt(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that any attempt to read them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_text("unreadable on purpose")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


class Stopped(Exception):
    """Raised to simulate a killed job."""
