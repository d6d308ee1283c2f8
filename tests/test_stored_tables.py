"""Tests for incrementally updated tables and temporary storage."""

import json
import shutil
from datetime import timedelta

import pytest

from reeltally.session import run_concurrently
from reeltally.sources import files
from reeltally.sources.batches import split_into_batches
from reeltally.sources.stored import (
    BUCKETS_CONF_KEY,
    EventTable,
    KeyedTable,
    LatestRowTable,
)
from reeltally.sources.workspace import materialize_and_clean_up, materialize
from tests.awkward import BASE_TIMESTAMP
from tests.support import (
    Stopped,
    assert_same_rows,
    list_scratch_folders,
    get_executed_plan,
    collect_rows,
    temporarily_corrupt,
)

SCHEMA = "key int, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], max_updates=2)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def test_replace_overwrites_all_rows_with_matching_keys(table, rows):
    assert collect_rows(table.read()) == []
    table.create("a", rows((1, 1), (1, 1), (2, 2), (3, 3), (3, 3)))
    table.replace(
        "b", rows((1, 7), (4, 4), (4, 4)), removed=rows((1, 0), (2, 0), (9, 0))
    )
    assert_same_rows(table.read(), [(1, 7), (3, 3), (3, 3), (4, 4), (4, 4)])
    table.replace("c", rows((2, 5)))
    assert (2, 5) in collect_rows(table.read())


def test_compaction_preserves_rows_and_batch_history(table, rows):
    for i in range(6):
        table.accumulate(f"b{i}", rows((0, 1), (i, 10)))
    assert table.superseded_folders()
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    table.accumulate("b1", rows((0, 1), (1, 10)))
    assert_same_rows(table.read(), [(0, 16), *((key, 10) for key in range(1, 6))])


def test_interrupted_batch_is_not_visible_until_retried(table, rows, stop_before):
    table.accumulate("a", rows((1, 1)))
    snapshot_df = table.read()
    stop_before("table")
    with pytest.raises(Stopped):
        table.accumulate("b", rows((1, 5)))
    assert collect_rows(table.read()) == [(1, 1)]
    for _ in range(2):
        assert collect_rows(table.accumulate("b", rows((1, 5)))) == [(1, 6)]
    assert collect_rows(table.read()) == [(1, 6)]
    assert collect_rows(snapshot_df) == [(1, 1)]


def test_rejects_second_create_and_invalid_batch_name(table, rows):
    table.create("a", rows((1, 1)))
    with pytest.raises(ValueError, match="already started"):
        table.create("b", rows((1, 1)))
    with pytest.raises(ValueError, match="batch name"):
        table.replace("../up", rows((1, 1)))


def test_keeps_highest_version_before_and_after_compaction(spark, tmp_path, rows):
    table = LatestRowTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["value"], max_updates=2
    )
    table.create("a", rows((1, 5), (2, None), (3, 3)))
    table.offer("b", rows((1, 4), (2, -1), (4, 1), (4, 2)))
    assert_same_rows(table.read(), [(1, 5), (2, -1), (3, 3), (4, 2)])
    table.offer("c", rows((1, 6), (4, 0)))
    table.offer("d", rows((1, 5), (3, 9)))
    assert table.superseded_folders()
    assert_same_rows(table.read(), [(1, 6), (2, -1), (3, 9), (4, 2)])


def test_version_resolution_shuffles_stored_rows_once(spark, tmp_path, rows, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    table = LatestRowTable(spark, str(tmp_path), SCHEMA, ["key"], ["value"])
    table.create("a", rows((1, 5), (2, 2)))
    table.offer("b", rows((1, 6)))
    # Expect one scan of the stored rows and one of the updates; other scans read only the keys.
    assert (
        get_executed_plan(table.read()).count("ReadSchema: struct<key:int,value:bigint")
        == 2
    )


def test_small_batch_prunes_unaffected_buckets(spark, table, tmp_path, rows, settings):
    settings({BUCKETS_CONF_KEY: "5"})
    table.create("a", rows(*((key, 1) for key in range(30))))
    settings({BUCKETS_CONF_KEY: "7", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    matched_df = table.lookup(spark.range(1).toDF("key"))
    assert collect_rows(matched_df) == [
        (0, 1)
    ] and "SortMergeJoin" not in get_executed_plan(matched_df)
    (bucket_file,) = matched_df.inputFiles()
    other_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name not in bucket_file
    ]
    assert len(other_files) == 4
    with temporarily_corrupt(other_files):
        for value in (1, 2, 3):
            table.accumulate(f"b{value}", rows((0, value)))
    assert table.superseded_folders()
    assert_same_rows(table.read(), [(0, 7), *((key, 1) for key in range(1, 30))])


def test_long_commit_history_adds_few_file_accesses(
    spark, table, tmp_path, rows, monkeypatch
):
    accessed_paths, resolve = [], files._resolve
    monkeypatch.setattr(
        files,
        "_resolve",
        lambda *args: accessed_paths.append(args[1]) or resolve(*args),
    )

    def count_file_accesses(batch_name):
        accessed_paths.clear()
        KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"]).accumulate(
            batch_name, rows((1, 1))
        )
        assert not any(
            path.endswith(("/table", "/_commits", "/_batches"))
            for path in accessed_paths
        )
        return len(accessed_paths)

    table.create("a", rows((1, 1)))
    baseline_accesses = count_file_accesses("b")
    commits_dir = tmp_path / "table" / "_commits"
    _, name, summary = json.loads((commits_dir / "000000001.json").read_text())
    for i in range(2, 10_000):
        (commits_dir / f"{i:09d}.json").write_text(
            json.dumps([f"empty.{i}", name, summary])
        )
    assert count_file_accesses("c") <= baseline_accesses + 30
    assert collect_rows(table.read()) == [(1, 3)]


def test_interrupted_batch_can_be_retried_after_later_commit(table, rows, stop_before):
    stop_before("table")
    with pytest.raises(Stopped):
        table.accumulate("a", rows((1, 1)))
    table.accumulate("b", rows((1, 2)))
    assert not table.has("a")
    assert collect_rows(table.accumulate("a", rows((1, 1)))) == [(1, 3)]


def test_event_table_deduplicates_events(spark, tmp_path):
    schema = "event_id bigint, received_at timestamp"
    event_table = EventTable(spark, str(tmp_path), schema)

    def add_events(batch_name, *event_ids):
        event_rows = [
            (key, BASE_TIMESTAMP + timedelta(days=key // 4)) for key in event_ids
        ]
        inserted_df = event_table.add(
            batch_name, spark.createDataFrame(event_rows, schema)
        )
        return sorted(row.event_id for row in inserted_df.collect())

    assert add_events("a", 5) == [5]
    with temporarily_corrupt(tmp_path.rglob("*.parquet")):
        assert add_events("b", 1, 1) == [1]
        assert add_events("empty") == []
        assert add_events("c", 1, 3, 9, 9) == [3, 9]
        event_table.compact()
        assert add_events("c", 1, 3, 9, 9) == [3, 9]
        assert add_events("d", 3) == []
    assert (event_table.read().count(), len(event_table.read().inputFiles())) == (4, 3)


def test_batch_name_depends_on_contents(spark):
    log_dfs = (
        spark.createDataFrame(ids, "bigint") for ids in ([1, 9], [1, 5, 9], [9, 1])
    )
    original_name, extended_name, reordered_name = (
        split_into_batches(df, "value", 1)[0][0] for df in log_dfs
    )
    assert original_name == reordered_name != extended_name


@pytest.mark.parametrize(
    "ids", [[], [7] * 9, [-(2**63), 0, 2**63 - 1] * 2, list(range(90))]
)
def test_batches_contain_each_row_exactly_once(spark, ids):
    batches = split_into_batches(
        spark.createDataFrame([(key,) for key in ids], "id bigint"), "id", 4
    )
    assert len(dict(batches)) == 4
    assert sorted(
        row.id for _, batch_df in batches for row in batch_df.collect()
    ) == sorted(ids)


def test_materialize_writes_to_checkpoint_dir(spark):
    input_files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert input_files and all(
        checkpoint_dir.removeprefix("file:") in file for file in input_files
    )


def test_materialize_and_clean_up_removes_only_intermediate_results(spark):
    @materialize_and_clean_up
    def duplicate_rows(df):
        first_df, second_df = run_concurrently(
            spark, lambda: materialize(df), lambda: materialize(df)
        )
        return first_df.union(second_df)

    input_df = materialize(spark.range(3))
    folders_before = list_scratch_folders(spark)
    assert (duplicate_rows(input_df).count(), input_df.count()) == (6, 3)
    assert len(list_scratch_folders(spark) - folders_before) == 1
