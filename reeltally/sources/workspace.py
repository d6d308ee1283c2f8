"""Intermediate results, kept where they outlive any executor: under ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.sources.files import create_temporary_folder, remove_folder
from reeltally.sources.tables import store

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_materializations: ContextVar[list[DataFrame]] = ContextVar("made_in_block")


def _get_scratch_root(spark: SparkSession) -> str:
    if folder := spark.conf.get("spark.checkpoint.dir", None):
        return folder
    if folder := spark.sparkContext.getCheckpointDir():
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _ensure_run_folder(spark: SparkSession, shared_folder: str) -> str:
    folder = f"{shared_folder.rstrip('/')}/reeltally-{uuid4().hex}"
    create_temporary_folder(spark, folder)
    return folder


def get_run_folder(spark: SparkSession) -> str:
    """Return this run's scratch folder, which is deleted on application exit."""
    return _ensure_run_folder(spark, _get_scratch_root(spark))


def new_scratch_path(spark: SparkSession, label: str = "step") -> str:
    """Return a unique scratch path on shared storage, valid until the application exits."""
    return f"{get_run_folder(spark)}/{label}-{uuid4().hex}"


def _register_materialization(df: DataFrame, path: str) -> DataFrame:
    _materialized_paths[df] = path
    _scoped_materializations.get([]).append(df)
    return df


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, using ``schema`` if given.

    Besides truncating lineage, this gives Spark accurate size statistics, so it broadcasts the
    result only if it is small. Otherwise each side of a join gets its own shuffle, which is the
    plan shape AQE needs to split a skewed key across tasks.
    """
    path = new_scratch_path(rows.sparkSession)
    return _register_materialization(store(rows, path, schema), path)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that will not be read again."""
    for df in dfs:
        remove_folder(df.sparkSession, _materialized_paths.pop(df))


def replace(rows: DataFrame, *upstream_dfs: DataFrame) -> DataFrame:
    """Materialize ``rows``, then release the materialized DataFrames they were computed from."""
    materialized_df = materialize(rows)
    release(*upstream_dfs)
    return materialized_df


@contextmanager
def materialization_scope() -> Iterator[list[DataFrame]]:
    """Yield a list that tracks DataFrames materialized in the block, and release them on exit."""
    scoped_dfs: list[DataFrame] = []
    token = _scoped_materializations.set(scoped_dfs)
    try:
        yield scoped_dfs
    finally:
        _scoped_materializations.reset(token)
        release(*(df for df in scoped_dfs if df in _materialized_paths))


def materialize_and_clean_up[**P](
    function: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and release its intermediate results."""

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with materialization_scope() as scoped_dfs:
            materialize(function(*args, **kwargs))
            result_df = scoped_dfs.pop()
        return _register_materialization(result_df, _materialized_paths[result_df])

    return wrapper


def collect_metrics(rows: DataFrame, **aggregates: Column) -> dict:
    """Compute global aggregates and return them as a dict keyed by name."""
    return (
        rows.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict()
    )


def materialize_partitions(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use a checkpoint to preserve partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(new_scratch_path(rows.sparkSession, "checkpoints"))
    checkpoint_df = rows.checkpoint()
    return _register_materialization(
        checkpoint_df, checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
