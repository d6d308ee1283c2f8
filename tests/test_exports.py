"""Tests for sorted and genre-partitioned silver exports, table descriptions and previews."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reeltally.jobs.exports import (
    export_listing,
    read_genre,
    write_partitioned_by_genre,
)
from reeltally.operators.silver import text_silver
from reeltally.plans.silver import describe_tables, preview_tables
from reeltally.sources.schemas import SILVER
from reeltally.sources.tables import RawTables
from tests.awkward import generate_edge_case_rows
from tests.support import assert_same_rows, collect_rows


def test_export_preserves_row_order_across_files(spark, awkward_dir, tmp_path):
    tables = RawTables(spark, awkward_dir)
    silver = text_silver(tables.movies, tables.ratings)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    export_listing(silver, str(tmp_path), files=3)
    export_listing(silver, str(tmp_path), files=12)
    files = sorted(tmp_path.glob("*.parquet"))
    positions = [
        value for file in files for value in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 3
    assert positions == list(range(1, silver.count() + 1))
    assert set(checkpoint_dir.glob("*/rdd-*")) == checkpoints
    with pytest.raises(ValueError, match="ask for fewer"):
        export_listing(silver, str(tmp_path), files=100_001)


def test_genre_partitions_round_trip_and_are_pruned_on_read(spark, tmp_path):
    genres = ["", " ", "Action", "action", " Action", "a/b=c", "007", "x" * 400]
    rows = [
        (movie_id, "Film", 2000, genre, 1, 4.0) for movie_id, genre in enumerate(genres)
    ]
    write_partitioned_by_genre(
        spark.createDataFrame([(9, "Old", 1, "Gone", 1, 1.0)], SILVER), str(tmp_path)
    )
    write_partitioned_by_genre(spark.createDataFrame(rows * 2, SILVER), str(tmp_path))
    assert read_genre(spark, str(tmp_path), "Gone").count() == 0
    for row in rows:
        assert_same_rows(read_genre(spark, str(tmp_path), row[3]), [row, row])
    for file in tmp_path.glob("*/*.parquet"):
        if pq.read_table(file)["genre"][0].as_py() != "Action":
            file.write_text("unreadable on purpose")
    assert read_genre(spark, str(tmp_path), "Action").count() == 2


def test_describe_tables_lists_all_columns_in_order(spark, awkward_dir):
    rows = collect_rows(describe_tables(spark, awkward_dir))
    assert Counter(row[0] for row in rows) == {"movies": 3, "ratings": 4, "silver": 6}
    silver_columns = sorted(row[1:] for row in rows if row[0] == "silver")
    assert ", ".join(f"{name} {dtype}" for _, name, dtype in silver_columns) == SILVER


def test_preview_tables_returns_source_rows(spark, awkward_dir):
    rows = collect_rows(preview_tables(spark, awkward_dir))
    for name, row_count in {"movies": 5, "ratings": 5, "silver": 10}.items():
        assert sorted(row[1] for row in rows if row[0] == name) == list(
            range(1, row_count + 1)
        )
    source_rows = generate_edge_case_rows()
    assert all(
        tuple(values) in source_rows[name]
        for name, _, values in rows
        if name != "silver"
    )
