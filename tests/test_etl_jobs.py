"""Test the three ETL jobs end to end on a small dataset with hand-calculated results."""

from pathlib import Path

import pytest

from reeltally.jobs.etl import run_text_job, run_typed_job
from reeltally.jobs.views import run_views_job
from tests.support import assert_same_rows, collect_rows

# Synthetic test data, including invalid values.
MOVIES = '''movieId,title,genres
1,Paper Kite (1995),Adventure|Animation
2,"Quiet Senator, The (1995)",Drama|Romance
3,"""Great"" Cats, The (1998)",Action
4,No Year Film,Drama
5,Twice (1979) Cut (2002),Action|Romance|
7,Unrated (2000),Action
8,No Genres (2001),
9,Tie A (1995),Action
10,Tie B (1995),Action
11,Only Junk (1960),Kid's
12,Padded (1998),Drama
'''
RATINGS = """userId,movieId,rating,timestamp
1,1,4.0,1
2,1,3.5,2
1,2,5.0,3
1,3,3.7,3
1,4,2.0,3
1,5,3.0,3
1,8,1.5,3
1,9,5.0,3
1,10,5.0,3
2,10,,3
3,10,good,3
1,11,n/a,3
1,012,4.5,3
1,99,2.5,3
"""
QUOTED_TITLE = '"Great" Cats, The (1998)'
COMMA_TITLE = "Quiet Senator, The (1995)"
TWO_YEAR_TITLE = "Twice (1979) Cut (2002)"
FLOAT32_RATING = 3.700000047683716


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "movies.csv").write_text(MOVIES)
    (tmp_path / "ratings.csv").write_text(RATINGS)
    return str(tmp_path / "movies.csv"), str(tmp_path / "ratings.csv")


def test_typed_job_builds_silver_table(spark, inputs, tmp_path):
    assert_same_rows(
        run_typed_job(spark, *inputs, str(tmp_path)).silver.drop("movie_name"),
        [
            *((1, 1995, genre, 2, 3.75) for genre in ("Adventure", "Animation")),
            *((2, 1995, genre, 1, 5.0) for genre in ("Drama", "Romance")),
            (3, 1998, "Action", 1, FLOAT32_RATING),
            (4, None, "Drama", 1, 2.0),
            *((5, 1979, genre, 1, 3.0) for genre in ("Action", "Romance", "")),
            (9, 1995, "Action", 1, 5.0),
            (10, 1995, "Action", 1, 5.0),
            (11, 1960, "Kid's", 0, None),
            (12, 1998, "Drama", 1, 4.5),
        ],
    )


def test_typed_reports_are_sorted_and_match_sql_views(spark, inputs, tmp_path):
    reports = run_typed_job(spark, *inputs, str(tmp_path)).reports
    assert collect_rows(reports["year"]) == [
        (1998, "Padded (1998)", 4.5, 1),
        (1995, COMMA_TITLE, 5.0, 1),
        (1979, TWO_YEAR_TITLE, 3.0, 1),
        (1960, "Only Junk (1960)", None, 0),
    ]
    genres = [row[0] for row in collect_rows(reports["genre"])]
    assert genres == [
        "",
        "Action",
        "Adventure",
        "Animation",
        "Drama",
        "Kid's",
        "Romance",
    ]
    assert [row[1] for row in collect_rows(reports["action"])] == [
        QUOTED_TITLE,
        "Tie A (1995)",
        TWO_YEAR_TITLE,
    ]
    assert [row[1] for row in collect_rows(reports["romance"])] == [
        COMMA_TITLE,
        TWO_YEAR_TITLE,
    ]
    for name, report_df in reports.items():
        assert collect_rows(
            spark.sql(f"SELECT * FROM silver_best_{name}")
        ) == collect_rows(report_df)


def test_rerun_after_partial_write_is_idempotent(spark, inputs, tmp_path):
    expected = collect_rows(run_typed_job(spark, *inputs, str(tmp_path)).silver)
    (tmp_path / "silver" / "_temporary" / "0").mkdir(parents=True)
    (tmp_path / "silver" / "part-99999.parquet").write_text("half a file")
    run_typed_job(spark, *inputs, str(tmp_path))
    assert_same_rows(spark.table("silver"), expected)
    assert Path(inputs[0]).exists()


def test_text_job_preserves_strings_and_ranks_by_mean_only(spark, inputs, tmp_path):
    job = run_text_job(spark, *inputs, str(tmp_path))
    assert collect_rows(job.reports["year"]) == [
        ("1998", QUOTED_TITLE, 3.7, 1),
        ("1995", COMMA_TITLE, 5.0, 1),
        ("1979", TWO_YEAR_TITLE, 3.0, 1),
        ("1960", "Only Junk (1960)", None, 1),
        ("", "No Year Film", 2.0, 1),
    ]
    years = [row[1] for row in collect_rows(job.listings["year"])]
    assert years == ["", "1960", *["1979"] * 3, *["1995"] * 5]
    assert collect_rows(job.listings["genre"])[0] == (1, "", TWO_YEAR_TITLE, 3.0)
    assert collect_rows(job.listings["romance"]) == [
        (1, "1979", TWO_YEAR_TITLE, 3.0),
        (2, "1995", COMMA_TITLE, 5.0),
    ]
    assert job.listings["action"].count() == 4


def test_views_job_counts_non_empty_ratings_and_is_idempotent(spark, inputs):
    run_views_job(spark, *inputs)
    job = run_views_job(spark, *inputs, genres=["Kid's"])
    assert collect_rows(job.reports["year"])[:2] == [
        (1998, QUOTED_TITLE, FLOAT32_RATING, 1),
        (1995, "Tie B (1995)", 5.0, 2),
    ]
    assert collect_rows(job.reports["kid's"]) == [(1960, "Only Junk (1960)", None, 1)]
    assert ("live_silver", 5, "rating_count", "int") in collect_rows(job.columns)
    assert spark.table("raw_rating_stats").count() == 11


def test_cli_runs_jobs(main, inputs, tmp_path, capsys):
    path_args = ["--movies", inputs[0], "--ratings", inputs[1]]
    for command in ("typed-etl", "text-etl", "delivery"):
        main([command, *path_args, "--output", str(tmp_path / command)])
        assert COMMA_TITLE in capsys.readouterr().out
        assert (tmp_path / command / "silver").is_dir()
    main(["sql-views", *path_args, "--sql", "SELECT max(year) + 1000 FROM live_silver"])
    assert "2998" in capsys.readouterr().out


@pytest.mark.parametrize(
    "genres", [["Action", "action"], ["Sci-Fi", "Sci Fi"], ["Year"]]
)
def test_rejects_report_name_collisions(spark, inputs, genres):
    with pytest.raises(ValueError, match="another's name"):
        run_views_job(spark, *inputs, genres)


@pytest.mark.parametrize(
    ("run", "types"),
    [(run_typed_job, ("bigint", "float")), (run_text_job, ("string", "string"))],
)
def test_inspect_returns_column_types_and_sample_values(
    spark, inputs, tmp_path, run, types
):
    column_summaries = sorted(run(spark, *inputs, str(tmp_path)).inspect().collect())
    assert [len(row.cells) for row in column_summaries] == [5] * 7 + [10] * 6
    ratings_columns = [row for row in column_summaries if row.table_name == "ratings"]
    assert [row.data_type for row in ratings_columns] == ["string", *types, "string"]
    assert all(
        ",".join(cells) in RATINGS
        for cells in zip(*(row.cells for row in ratings_columns))
    )


def test_cli_inspect_flag_prints_table_details(main, inputs, tmp_path, capsys):
    path_args = [
        "--movies",
        inputs[0],
        "--ratings",
        inputs[1],
        "--output",
        str(tmp_path),
    ]
    main(["typed-etl", *path_args, "--inspect"])
    stdout = capsys.readouterr().out
    assert "|float " in stdout and "romance" in stdout
