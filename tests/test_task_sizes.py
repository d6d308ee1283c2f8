"""Check that larger inputs increase the task count rather than the task size."""

import pytest

from reeltally import session
from reeltally.plans import insights
from reeltally.sources.workspace import materialize
from tests.support import Stopped

USERS, RATINGS = 1_000, 12_000


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sized")
    spark.range(100).selectExpr(
        "string(id) AS movieid", "'' AS title", "string(id % 3) AS genres"
    ).write.parquet(f"{folder}/movies.parquet")
    ratings_df = spark.range(0, RATINGS, numPartitions=16).selectExpr(
        "id AS event_id",
        f"string(id % {USERS}) AS userid",
        "string(pmod(xxhash64(id), 100)) AS movieid",
        "string(id % 7 % 5 + 1) AS rating",
        "string(id + 1) AS rated_ts",
    )
    ratings_df.drop("event_id").write.parquet(f"{folder}/ratings.parquet")
    ratings_df.limit(10).write.parquet(f"{folder}/rating_feed.parquet")
    return str(folder)


@pytest.fixture
def small_tasks(monkeypatch, settings):
    """Target 1/16 of the ratings per task, with a session default of one shuffle partition."""
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    monkeypatch.setattr(session, "ROWS_PER_TASK", RATINGS // 16)
    monkeypatch.setattr(session, "BYTES_PER_TASK", 8_192)


def test_limit_task_size_keeps_stricter_limits_and_restores_config(spark, settings):
    max_partition_bytes_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    settings({max_partition_bytes_key: "16k", advisory_size_key: "1GB"})
    original_conf = spark.conf.getAll
    with pytest.raises(Stopped), session.limit_task_size(
        spark, 900 * session.ROWS_PER_TASK
    ):
        assert session.get_shuffle_partitions(spark) == 900
        assert spark.conf.get(max_partition_bytes_key) == "16k"
        assert spark.conf.get(advisory_size_key) == str(session.BYTES_PER_TASK)
        raise Stopped
    assert spark.conf.getAll == original_conf


def test_recommendations_are_distributed_across_tasks(
    spark, data_dir, small_tasks, written
):
    assert insights.unseen_picks(spark, data_dir).count() == 3 * USERS
    assert max(map(max, written)) <= RATINGS / 6


def test_rater_profiles_are_distributed_across_tasks(
    spark, data_dir, small_tasks, written, monkeypatch
):
    monkeypatch.setattr(
        "reeltally.operators.raters.ROWS_PER_TASK", session.ROWS_PER_TASK
    )
    profiles = materialize(insights.rater_profiles(spark, data_dir)).collect()
    assert [row.rating_count for row in profiles] == [RATINGS / USERS] * USERS
    assert max(map(max, written)) <= USERS / 6
