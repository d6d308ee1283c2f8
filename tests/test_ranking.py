"""Tests comparing top-N rankings and running aggregates with pure Python results."""

import itertools
import operator
import random

import pytest
from pyspark.sql.functions import desc

from reeltally.operators.charts import get_top_movies_per_genre
from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.running import (
    sort_with_position,
    with_preceding_max,
    with_preceding_sum,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def groups():
    """Return (key, step, value) rows grouped by key, including a hot key and a null key."""
    rng = random.Random(3)
    sizes = {"hot": 2_500, None: 300, "single": 1, **{f"k{n}": 7 for n in range(20)}}
    return {
        key: [(key, n, rng.randint(-9, n)) for n in range(size)]
        for key, size in sizes.items()
    }


@pytest.fixture
def table(spark, groups):
    rows = [row for group in groups.values() for row in group]
    random.Random(4).shuffle(rows)
    return spark.createDataFrame(rows, "key string, step int, value int")


@pytest.mark.parametrize("length", [2, 1_200])
def test_top_n_per_group(table, groups, length):
    expected = [
        (*row, position)
        for group in groups.values()
        for position, row in enumerate(group[::-1][:length], start=1)
    ]
    assert_same_rows(top_n_per_group(table, ["key"], [desc("step")], length), expected)


@pytest.mark.parametrize(
    "running, combine, first",
    [(with_preceding_sum, operator.add, 0), (with_preceding_max, max, None)],
)
def test_running_aggregates_carry_across_partitions(
    table, groups, running, combine, first
):
    expected = []
    for group in groups.values():
        cumulative = itertools.accumulate((row[2] for row in group), combine)
        expected += [(*row, value) for row, value in zip(group, [first, *cumulative])]
    assert_same_rows(running(table, "earlier", "value", ["key"], ["step"]), expected)


def test_positions_have_no_gaps(table):
    rows = collect_rows(sort_with_position(table, ["value"], partitions=5))
    assert [row[0] for row in rows] == list(range(1, table.count() + 1))
    assert [row[3] for row in rows] == sorted(row[3] for row in rows)


def test_top_movies_respect_length_and_min_ratings(spark):
    rated_movies = spark.createDataFrame(
        [(1, "a", "A|A", 1, 5.0), (2, "b", "A|A", 2, 4.0), (3, "c", "A", 2, 3.0)],
        "movie_id bigint, movie_name string, genres string, rating_count bigint, rating_avg double",
    )
    assert collect_rows(
        get_top_movies_per_genre(rated_movies, length=1, min_ratings=2)
    ) == [("A", 1, 2, "b", 4.0, 2)]
