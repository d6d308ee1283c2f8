"""Test the cell parsers against reference implementations of their parsing rules."""

import itertools
import re
from datetime import date

import numpy as np

from reeltally.functions.cells import (
    parse_id,
    parse_rating,
    parse_epoch_seconds,
    read_text,
)
from reeltally.functions.genres import split_genres, split_distinct_genres
from reeltally.functions.times import to_utc_date, to_utc_year
from reeltally.functions.titles import (
    normalize_title,
    extract_release_year,
    extract_title_words,
    extract_year_text,
)
from tests.support import assert_same_rows

# Synthetic inputs: all short combinations of edge-case characters, plus some longer cases.
CELLS = [
    *(
        "".join(cell)
        for size in range(5)
        for cell in itertools.product("04+-.e f\t", repeat=size)
    ),
    *(
        "NaN",
        "nan",
        " Infinity",
        "-Infinity",
        "+Infinity",
        "inf",
        "0x1p2",
        "4d",
        "4\n",
        "٤",
        "４",
    ),
    *("3.7", "3,5", "4.0/5", "4102444799", "4102444800", "0" * 40 + "7", "7" * 5_000),
    *(str(2**63 - 1), str(2**63), str(-(2**63)), str(-(2**63) - 1), "0.5", "5.0"),
]


def _reference_parse_integer(cell):
    if re.fullmatch(r" *[+-]?0*[0-9]{1,19} *", cell) and -(2**63) <= int(cell) < 2**63:
        return int(cell)
    return None


def _reference_parse_number(cell):
    pattern = r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity) *"
    return float(cell) if re.fullmatch(pattern, cell) else None


def _apply_parsers(spark, cells, *parsers):
    df = spark.createDataFrame([(cell,) for cell in cells], "cell string")
    return df.select("cell", *parsers)


def test_parses_ids_and_epoch_seconds(spark):
    expected = [
        (
            cell,
            value,
            value if value is not None and 1 <= value <= 4_102_444_799 else None,
        )
        for cell, value in zip(CELLS, map(_reference_parse_integer, CELLS))
    ]
    assert_same_rows(
        _apply_parsers(spark, CELLS, parse_id("cell"), parse_epoch_seconds("cell")),
        expected,
    )


def test_parses_ratings_as_double_and_float(spark):
    with np.errstate(over="ignore"):
        expected = [
            (cell, value, None if value is None else float(np.float32(value)))
            for cell, value in zip(CELLS, map(_reference_parse_number, CELLS))
        ]
    actual = _apply_parsers(
        spark, CELLS, parse_rating("cell", "double"), parse_rating("cell")
    )
    assert_same_rows(actual, expected)


def test_parsers_return_same_results_with_ansi_mode_disabled(spark, settings):
    parsers = (parse_id("cell"), parse_rating("cell"), parse_epoch_seconds("cell"))
    ansi_rows = [tuple(row) for row in _apply_parsers(spark, CELLS, *parsers).collect()]
    settings({"spark.sql.ansi.enabled": "false"})
    assert_same_rows(_apply_parsers(spark, CELLS, *parsers), ansi_rows)


def test_empty_text_is_null(spark):
    actual = _apply_parsers(spark, ["", " ", None], read_text("cell"))
    assert_same_rows(actual, [("", None), (" ", " "), (None, None)])


def test_extracts_release_year(spark):
    expected = [
        ("Twice (1979) Cut (2002)", "1979", 1979),
        ("Zero (0000)", "0000", 0),
        ("(2007-2010) (95) (12345) ( 1995 ) (１９９５)", "", None),
        ("", None, None),
        (None, None, None),
    ]
    titles = [title for title, *_ in expected]
    assert_same_rows(
        _apply_parsers(
            spark, titles, extract_year_text("cell"), extract_release_year("cell")
        ),
        expected,
    )


def test_normalizes_and_tokenizes_titles(spark):
    expected = [
        ("  The   ÉTÉ the (1999) ", "the ÉtÉ the (1999)", ["the", "été"]),
        ("   ", None, []),
        (None, None, []),
    ]
    titles = [title for title, *_ in expected]
    assert_same_rows(
        _apply_parsers(
            spark, titles, normalize_title("cell"), extract_title_words("cell")
        ),
        expected,
    )


def test_splits_genres(spark):
    expected = [("A| a|A|", ["A", " a", "A", ""], ["A", " a", ""]), ("", None, None)]
    raw_genres = [genres for genres, *_ in expected]
    assert_same_rows(
        _apply_parsers(
            spark, raw_genres, split_genres("cell"), split_distinct_genres("cell")
        ),
        expected,
    )


def test_date_and_year_conversions_use_utc(spark):
    epoch_seconds_df = spark.createDataFrame(
        [(1_735_689_599,), (1_735_689_600,)], "at bigint"
    )
    actual = epoch_seconds_df.select(to_utc_date("at"), to_utc_year("at"))
    assert_same_rows(actual, [(date(2024, 12, 31), 2024), (date(2025, 1, 1), 2025)])
