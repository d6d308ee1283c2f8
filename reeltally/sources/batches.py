"""Utilities for splitting a backlog into batches and committing each batch exactly once."""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.types import StructType

from reeltally.sources.files import create_marker, exists, read_text, write_text


def split_into_batches(
    df: DataFrame, sequence_col: str, count: int
) -> list[tuple[str, DataFrame]]:
    """Split a log into ``count`` named, consecutive, non-overlapping batches of similar size.

    ``sequence_col`` must be a non-null, increasing integer column. Batch boundaries may shift
    between runs and the log may have grown, so each batch name includes a digest of its rows.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    probabilities = [index / count for index in range(count)]
    boundaries = df.approxQuantile(sequence_col, probabilities, 0.01) or [0.0] * len(
        probabilities
    )
    predicates, remaining = [], lit(True)
    for boundary in boundaries[1:]:
        below_boundary = col(sequence_col) < lit(boundary).try_cast("bigint")
        predicates.append(remaining & below_boundary)
        remaining = ~below_boundary
    predicates.append(remaining)
    row_hash = xxhash64(sequence_col).cast("decimal(20)")
    digests = df.agg(
        *(F.sum(when(predicate, row_hash)) for predicate in predicates)
    ).first()
    return [
        (f"{index}.{digest or 0}", df.filter(predicate))
        for index, (digest, predicate) in enumerate(zip(digests, predicates))
    ]


def read_parquet_folders(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read the given Parquet folders, returning an empty DataFrame if ``paths`` is empty."""
    df = spark.read.schema(schema).parquet(*paths)
    return df if paths else df.filter(lit(False))


@dataclass(frozen=True)
class Commit:
    """A fully written batch; ``summary`` holds the metadata returned by its writer."""

    number: int
    batch: str
    folder: str
    summary: Any = None


class BatchStore:
    """A folder of named batches with atomic, idempotent writes.

    Each attempt writes to a new subfolder and then creates the next numbered commit marker. Readers
    only follow markers, so incomplete attempts are never visible. Markers are looked up by path
    rather than listed, so a long history adds no listing cost. Supports concurrent readers but only
    one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known_count = 0

    def count(self) -> int:
        """Return the number of committed batches."""

        def is_uncommitted(number: int) -> bool:
            return not exists(self.spark, self._marker(number))

        low, step = self._known_count, 0
        while not is_uncommitted(low + step):
            low, step = low + step + 1, 2 * step + 1
        self._known_count = low + bisect_left(
            range(low, low + step), True, key=is_uncommitted
        )
        return self._known_count

    def commits(self, start: int = 0) -> list[Commit]:
        """Return the commits from number ``start`` onward; a negative value counts from the end."""
        return [self._commit(number) for number in range(self.count())[start:]]

    def find(self, batch: str) -> Commit | None:
        """Return the commit for ``batch``, or None if it has not been committed."""
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(
                f"a batch name holds only letters, digits and '_.-': {batch!r}"
            )
        if not exists(self.spark, self._claim(batch)):
            return None
        number = int(read_text(self.spark, self._claim(batch)) or 0)
        # A failed attempt can leave a stale claim file whose number another batch has since used.
        commit = self._commit(number) if number < self.count() else None
        return commit if commit and commit.batch == batch else None

    def write_once(self, batch: str, write_fn: Callable[[Commit], Any]) -> Commit:
        """Write and commit a batch, or return its existing commit.

        ``write_fn`` must write the data to the commit's folder and return a summary.
        """
        if commit := self.find(batch):
            return commit
        number = self.count()
        folder_name = f"{number:09d}-{uuid4().hex[:8]}"
        commit = Commit(number, batch, f"{self.path}/{folder_name}")
        summary = write_fn(commit)
        write_text(self.spark, self._claim(batch), str(number))
        create_marker(
            self.spark, self._marker(number), json.dumps([batch, folder_name, summary])
        )
        return replace(commit, summary=summary)

    def scan(
        self, schema: StructType | str, commits: Sequence[Commit], table: str = ""
    ) -> DataFrame:
        """Read the commits' Parquet data; ``table`` selects a subfolder in multi-table batches."""
        return read_parquet_folders(
            self.spark, schema, [f"{commit.folder}/{table}" for commit in commits]
        )

    def _marker(self, number: int) -> str:
        return f"{self.path}/_commits/{number:09d}.json"

    def _claim(self, batch: str) -> str:
        return f"{self.path}/_batches/{batch}.txt"

    def _commit(self, number: int) -> Commit:
        batch, folder_name, summary = json.loads(
            read_text(self.spark, self._marker(number))
        )
        return Commit(number, batch, f"{self.path}/{folder_name}", summary)
