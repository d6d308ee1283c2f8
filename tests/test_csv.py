"""Test CSV ingestion. All malformed lines are synthetic."""

import csv
import itertools

import pytest

from reeltally.jobs.deliveries import RatingFileLoader, build_silver_from_delivery
from reeltally.operators.csv_lines import parse_lines
from reeltally.sources.csv_files import read_lines, read_movies_csv, read_ratings_csv
from reeltally.sources.schemas import CSV_LINES, MOVIE_HEADER
from tests.support import Stopped, assert_same_rows, collect_rows

HEADER = "userId,movieId,rating,timestamp"


def _write(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


def _reference_split_line(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare" if state == "start" else state
    return None if state == "quoted" else fields


def test_strict_parsing_matches_reference(spark):
    lines = [
        "".join(line)
        for n in range(1, 8)
        for line in itertools.product('",\\', repeat=n)
    ]
    lines += ['1,"' + 'x"",' * 50_000 + '",y', '"a",' * 50_000, '"' + "é," * 50_000]
    expected = []
    for line_id, fields in enumerate(map(_reference_split_line, lines)):
        if fields is None:
            expected.append((line_id, "bad_quotes", None, None, None))
        else:
            status = "short" if len(fields) < 3 else "long" if len(fields) > 3 else "ok"
            expected.append(
                (line_id, status, *(text or None for text in [*fields, "", ""][:3]))
            )
    lines_df = spark.createDataFrame(
        [(i, "f", 2, line) for i, line in enumerate(lines)], CSV_LINES
    )
    actual = parse_lines(lines_df, MOVIE_HEADER).select(
        "line_id", "status", *MOVIE_HEADER
    )
    assert_same_rows(actual, expected)


def test_titles_round_trip_through_csv(spark, tmp_path):
    rows = [
        ("1", ' "Cats", The\\ ', "A|B"),
        ("2", "two\nlines", None),
        ("3", 'a\\"b', " "),
    ]
    with open(tmp_path / "movies.csv", "w", newline="") as file:
        csv.writer(file).writerows([MOVIE_HEADER.values(), *rows])
    assert_same_rows(read_movies_csv(spark, str(tmp_path), multiLine=True), rows)


def test_supports_custom_csv_dialect(spark, tmp_path):
    path = _write(tmp_path, a=["movieId;title;genres", '1;"Say \\"Hi\\"";A'])
    assert collect_rows(read_movies_csv(spark, path, sep=";", escape="\\")) == [
        ("1", 'Say "Hi"', "A")
    ]


def test_resolves_columns_by_header_name(spark, tmp_path):
    path = _write(tmp_path, a=["RATING,note,movieId", "4.5,seen twice,7"])
    assert collect_rows(read_ratings_csv(spark, path)) == [(None, "7", "4.5", None)]
    assert read_ratings_csv(spark, path).count() == 1
    with pytest.raises(ValueError, match="lacks title, genres"):
        read_movies_csv(spark, path)


def test_rejects_files_with_inconsistent_column_order(spark, tmp_path):
    path = _write(tmp_path, a=["movieId,rating", "7,4"], b=["rating,movieId", "4,7"])
    with pytest.raises(Exception, match="header does not conform"):
        read_ratings_csv(spark, path).collect()


def test_lines_are_numbered_across_input_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    files = {
        "big": [str(n) if n % 9 else "" for n in range(1, 1_000)],
        "small": ["1", "2"],
    }
    lines = collect_rows(read_lines(spark, _write(tmp_path, **files)))
    assert len({line[0] for line in lines}) == len(lines)
    assert_same_rows(
        [(name.rsplit("/")[-1], line_no, text) for _, name, line_no, text in lines],
        [
            (f"{name}.csv", *line)
            for name in files
            for line in enumerate(files[name], start=1)
        ],
    )


def test_strips_crlf_line_endings_and_bom(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("\ufeffhead\r\none\rtwo\r\n\r\nlast".encode())
    lines_df = read_lines(spark, str(tmp_path)).select("line_no", "line_text")
    assert_same_rows(lines_df, [(1, "head"), (2, "one\rtwo"), (3, ""), (4, "last")])


def test_loads_each_file_exactly_once_despite_interruption(
    spark, tmp_path, stop_before
):
    input_dir = _write(
        tmp_path / "inbox", a=[HEADER, "1,2,4.0,9", "1,2,4.0,9", '3,"4,5,6']
    )
    loader = RatingFileLoader(spark, str(tmp_path / "table"))
    loader.load(read_lines(spark, input_dir))
    _write(tmp_path / "inbox", b=["user,film", "5,6"])
    stop_before("table")
    with pytest.raises(Stopped):
        loader.load(read_lines(spark, input_dir))
    assert loader.ratings().count() == 3
    for _ in range(2):
        loader.load(read_lines(spark, input_dir))
    assert_same_rows(
        loader.ratings().select("status", "user_id"),
        [("ok", 1), ("ok", 1), ("bad_quotes", None), ("short", 5)],
    )
    assert collect_rows(loader.quarantine().select("line_no", "line_text")) == [
        (4, '3,"4,5,6')
    ]
    assert collect_rows(loader.unexpected_headers().select("header")) == [
        ("user,film",)
    ]


def test_delivery_builds_silver_and_quarantines_malformed_lines(spark, tmp_path):
    header = "movieId,title,genres"
    movies_dir = _write(
        tmp_path / "movies",
        a=[header, '1,"One, The (1990)",A', '2,"Open (1991),A'],
        b=[header, "01,Twin (1992),B,extra"],
    )
    ratings_dir = _write(
        tmp_path / "ratings",
        a=[HEADER, "1,1,4,1", '1,1,1"0,1'],
        b=[HEADER, "1,1,5", "1,2,5,1"],
    )
    silver_df = build_silver_from_delivery(
        spark, movies_dir, ratings_dir, str(tmp_path / "out")
    )
    assert_same_rows(
        silver_df,
        [
            (1, "One, The (1990)", 1990, "A", 2, 4.5),
            (1, "Twin (1992)", 1992, "B", 2, 4.5),
        ],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_same_rows(
        quarantine_df.drop("file_name"), [(3, '2,"Open (1991),A'), (3, '1,1,1"0,1')]
    )
