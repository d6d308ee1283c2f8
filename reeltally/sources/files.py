"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def create_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a marker file; fail if it already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit; fail if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
