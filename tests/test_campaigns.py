"""Test rating campaign detection amid organic traffic. All accounts and attacks are synthetic."""

import random

import pytest

from reeltally.functions.times import SECONDS_PER_DAY
from reeltally.operators.campaigns import (
    detect_campaign_accounts,
    rank_excluding_accounts,
)
from reeltally.plans.quality import detect_rating_campaigns
from reeltally.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    list_scratch_folders,
    query_reference_rows,
    make_movies_df,
    get_shared_data_dir,
    make_valid_ratings_df,
)

BOOSTED, BURIED, SECOND_TARGET, PREMIERE, CLASSIC, FAKED = range(6)
BOOSTERS = range(1_000, 1_060)
BURIERS = range(2_000, 2_040)


@pytest.fixture(scope="module")
def valid(spark):
    rng = random.Random(12)

    def sample_timestamp():
        return rng.randrange(SECONDS_PER_DAY, 300 * SECONDS_PER_DAY)

    organic_ratings = {BOOSTED: 2.5, BURIED: 4.0, SECOND_TARGET: 3.0}
    rows = [
        (user, *rating, sample_timestamp())
        for user in range(40)
        for rating in organic_ratings.items()
    ]
    rows += [
        (3_000 + n, PREMIERE, rng.randint(4, 10) / 2, 50 * SECONDS_PER_DAY + n)
        for n in range(200)
    ]
    rows += [(10_000 + n, CLASSIC, 5.0, sample_timestamp()) for n in range(3_000)]
    rows += [
        (user, BOOSTED, 5.0, 100 * SECONDS_PER_DAY + 1_030 - user) for user in BOOSTERS
    ]
    rows += [(user, FAKED, 4.5, 150 * SECONDS_PER_DAY) for user in BOOSTERS[:10]]
    rows += [(user, BURIED, 0.5, 200 * SECONDS_PER_DAY + user) for user in BURIERS[:25]]
    rows += [
        (user, SECOND_TARGET, 1.0, 250 * SECONDS_PER_DAY + user)
        for user in BURIERS[20:]
    ]
    # An organic user whose rating coincides with an attack, and an account with duplicate ratings.
    rows += [
        (7, BOOSTED, 5.0, 100 * SECONDS_PER_DAY),
        *[(5_000, SECOND_TARGET, 5.0, 20 * SECONDS_PER_DAY)] * 30,
    ]
    return make_valid_ratings_df(spark, rows)


@pytest.fixture(scope="module")
def accounts(valid):
    return materialize(detect_campaign_accounts(valid))


def test_detects_only_campaign_accounts(accounts):
    expected = [
        (user, campaign[0]) for campaign in (BOOSTERS, BURIERS) for user in campaign
    ]
    assert_same_rows(accounts, expected)


def test_excluding_campaign_accounts_restores_ranking(spark, valid, accounts):
    movies_df = make_movies_df(
        spark, [(movie_id, "Film", "Drama") for movie_id in range(6)]
    )
    ranking = {
        row.movie_id: row
        for row in rank_excluding_accounts(movies_df, valid, accounts).collect()
    }
    boosted = ranking[BOOSTED]
    downvoted = ranking[BURIED]
    assert (
        boosted.place < downvoted.place and downvoted.clean_place < boosted.clean_place
    )
    assert (downvoted.campaign_id, downvoted.clean_count, downvoted.clean_avg) == (
        2_000,
        40,
        4.0,
    )
    assert ranking[CLASSIC].campaign_id is None and ranking[CLASSIC].clean_place == 1
    assert ranking[FAKED].clean_count == 0 and ranking[FAKED].clean_place is None


def test_detects_campaigns_in_shared_dataset(spark, tmp_path):
    data_dir = get_shared_data_dir("sf0.01")
    initial_folders = list_scratch_folders(spark)
    result_df = detect_rating_campaigns(spark, data_dir, str(tmp_path))
    assert len(list_scratch_folders(spark) - initial_folders) == 1
    assert result_df.schema.simpleString() == (
        "struct<movie_id:bigint,movie_name:string,campaign_id:bigint,rating_count:bigint,"
        "rating_avg:double,place:bigint,clean_count:bigint,clean_avg:double,clean_place:bigint>"
    )
    reference_sql = f"""
        SELECT movie_id, title, min(campaign_id), count(*), avg(stars),
               count(*) FILTER (campaign_id IS NULL), avg(stars) FILTER (campaign_id IS NULL)
        FROM valid_ratings JOIN catalogue USING (movie_id)
        LEFT JOIN '{tmp_path}/accounts/*.parquet' USING (user_id) GROUP BY movie_id, title"""
    assert_same_rows(
        result_df.drop("place", "clean_place"),
        query_reference_rows(reference_sql, data_dir),
    )
    rows = result_df.collect()
    assert sorted(row.place for row in rows) == list(range(1, len(rows) + 1))
    assert 0 < sum(row.campaign_id is not None for row in rows) < len(rows) / 10
