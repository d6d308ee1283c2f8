"""Test shard assignment against an optimal dynamic programming solution."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from reeltally.llm import queries
from reeltally.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import get_executed_plan

SCHEMA = "id int, name string, weight bigint"


def least_capacity(sizes, num_shards):
    prefix_sums = np.cumsum([0, *sizes])
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = np.maximum(
            min_capacities, np.abs(prefix_sums[:, None] - prefix_sums)
        ).min(axis=1)
    return min_capacities[-1]


def check_and_get_shard_sizes(sharded_rows, group_col, size_col):
    """Assert that slots are contiguous and no group spans shards, then return the shard sizes."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += max(row[size_col] or 0, 0)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row[group_col], row.shard) for row in sharded_rows}) == len(
        {row[group_col] for row in sharded_rows}
    )
    return shard_sizes


@pytest.mark.parametrize(
    ("seed", "shards", "fanout"), [(0, 24, 1024), (1, 7, 4), (2, 24, 9), (3, 1, 2)]
)
def test_minimizes_max_shard_size(spark, seed, shards, fanout):
    rng = random.Random(seed)
    rows = [
        (n, f"{rng.randrange(600):03}", int(rng.paretovariate(1.5) * 9))
        for n in range(900)
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    sharded_rows = assign_shards(
        df, "name", "weight", "id", shards, False, fanout
    ).collect()
    group_sizes = Counter()
    for _, name, weight in sorted(rows, key=lambda row: row[1]):
        group_sizes[name] += weight
    shard_sizes = check_and_get_shard_sizes(sharded_rows, "name", "weight")
    assert max(shard_sizes) < shards
    assert max(shard_sizes.values()) == least_capacity(group_sizes.values(), shards)
    sorted_rows = sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    assert [row[:3] for row in sorted_rows] == sorted(
        rows, key=lambda row: (row[1], row[0])
    )


def test_spare_capacity_is_balanced_across_shards(spark):
    df = spark.createDataFrame([(key, f"{key:02}", 10) for key in range(49)], SCHEMA)
    shard_sizes = check_and_get_shard_sizes(
        assign_shards(df, "name", "weight", "id", 24).collect(), "name", "weight"
    )
    assert sorted(shard_sizes.values()) == [20] * 23 + [30]


@pytest.mark.parametrize("hot", ["300", None])
def test_hot_key_does_not_skew_other_shards(spark, hot):
    rows = [(key, f"{key:03}x", 10) for key in range(700)] + [
        (key, hot, 10) for key in range(350)
    ]
    sharded_rows = assign_shards(
        spark.createDataFrame(rows, SCHEMA), "name", "weight", "id", 8
    ).collect()
    assert check_and_get_shard_sizes(sharded_rows, "name", "weight") == {
        0: 3500
    } | dict.fromkeys(range(1, 8), 1000)


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, 5),
        (None, "a", None),
        (2, "b", 5),
        (2, "b", 5),
        (3, "c", -4),
        (4, "d", 5),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 key", "2 row", "'old' shard"
    )
    sharded_rows = assign_shards(df, "name", "weight", "id", 24).collect()
    assert Counter(row[:5] for row in sharded_rows) == Counter(
        (*row, 1, 2) for row in rows
    )
    assert max(check_and_get_shard_sizes(sharded_rows, "name", "weight").values()) == 10
    assert assign_shards(df.limit(0), "name", "weight", "id", 3).collect() == []


def test_manifest_indexes_all_rows_in_slot_order(spark, tmp_path):
    rows = [(key, None if key % 3 else f"{key:03}", 10) for key in range(200)]
    df = spark.createDataFrame(rows + rows[:5], SCHEMA).selectExpr(
        "*", "1 file", "2 rows"
    )
    sharded_df = assign_shards(df, "name", "weight", "id", 4)
    actual = []
    for shard, file_name, first_slot, row_count in write_shards(
        sharded_df, str(tmp_path), 30
    ).collect():
        file_rows = (
            pq.ParquetFile(tmp_path / f"rows/shard={shard}" / file_name)
            .read()
            .to_pylist()
        )
        assert [row["slot"] for row in file_rows] == list(
            range(first_slot, first_slot + row_count)
        )
        assert row_count <= 30
        actual += [
            tuple({**row, "shard": shard}[name] for name in sharded_df.columns)
            for row in file_rows
        ]
    assert Counter(actual) == Counter(sharded_df.collect())


def test_empty_input_returns_empty_manifest_and_overwrite_is_rejected(spark, tmp_path):
    sharded_df = assign_shards(
        spark.createDataFrame([], SCHEMA), "name", "weight", "id", 4
    )
    assert write_shards(sharded_df, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(tmp_path))


def test_query_handles_edge_case_documents(spark, tmp_path):
    make_documents_df(spark, make_edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.assign_balanced_shards(spark, str(tmp_path))
    sharded_rows = result_df.collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes") for doc_id, data in encoded
    ]
    assert sorted(row[:4] for row in sharded_rows) == sorted(expected)
    assert max(
        check_and_get_shard_sizes(sharded_rows, "text_crc32", "size").values()
    ) == max(row[1] for row in expected)
    assert "Python" not in get_executed_plan(result_df)
