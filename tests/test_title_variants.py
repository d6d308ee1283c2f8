"""Tests for fuzzy matching of title variants. All entries and their typos are synthetic."""

from collections import defaultdict
from difflib import SequenceMatcher

from reeltally.operators.title_variants import (
    _parse_titles,
    _find_typo_edges,
    find_title_variants,
)
from reeltally.plans.quality import match_variant_titles
from reeltally.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    query_reference_rows,
    get_executed_plan,
    make_movies_df,
    get_shared_data_dir,
    make_valid_ratings_df,
)

LONG_TITLE = "Voyage " + "beyond the silver marsh " * 120
VARIANT_GROUPS = [
    [
        "Quiet Harvest, The (1971)",
        "The Quiet Harvest (1971)",
        " QUIET  HARVEST, THE (1971)",
        "Quiet Harest, The (1971)",
        "Quiet Hravest, The (1971)",
        "Quiet Harvast (1971)",
    ],
    [
        "Quiet Harvest, The II (1971)",
        "The Quiet Harvest 2 (1971)",
        "Quiet Harvest Two (1971)",
    ],
    ["Quiet Harvest, The III (1971)"],
    ["Quiet Harvest, The (1999)"],
    [
        "Mara's Lantern",
        "Maras Lantern",
        "Mara\N{RIGHT SINGLE QUOTATION MARK}s  lantern",
    ],
    ["Тихая Гавань (2001)", "ТИХАЯ ГАВАН (2001)"],
    ["Night Watch Part A (2004)", "Night Wach, Part A (2004)"],
    ["Night Watch Part B (2004)"],
    ["Iron Tide II: The Return", "Iron Tide 2 - The Return"],
    ["Iron Tide III: The Return"],
    ["Seven Samurai", "Sevn Samurai"],
    ["La Dolce Vita", "Dolce Vita, La"],
    ["L'Ombra (1961)", "Ombra, L' (1961)"],
    ["Amélie", "Amelie", "Ame\u0301lie"],
    ["Vertigo (1958)", "Vertgio (1958)"],
    ["Moth (1988)", "Mtoh (1988)"],
    ["Cat (2000)"],
    ["Car (2000)"],
    [f"{LONG_TITLE}at dawn (1980)", f"{LONG_TITLE}at dwn (1980)"],
    [f"{LONG_TITLE}by night (1980)"],
    ["1917 (2019)", "1917  (2019)"],
    ["(2019)"],
    ["(2019)"],
    [None],
    [None],
]


def test_groups_variants_and_keeps_sequels_separate(spark):
    movies = [
        (100 * group_index + title_index, title, "Drama")
        for group_index, group in enumerate(VARIANT_GROUPS)
        for title_index, title in enumerate(group)
    ]
    expected = [
        (movie_id, movie_id // 100 * 100, len(VARIANT_GROUPS[movie_id // 100]))
        for movie_id, *_ in movies
        if len(VARIANT_GROUPS[movie_id // 100]) > 1
    ]
    variants_df = find_title_variants(
        make_movies_df(spark, movies), make_valid_ratings_df(spark, [])
    )
    assert_same_rows(
        variants_df.select("movie_id", "canonical_movie_id", "group_size"), expected
    )


def test_substitution_requires_equal_genres_and_most_rated_movie_is_canonical(spark):
    movies = [
        (1, "Winter Gardn (1990)", "War|Drama"),
        (2, "Winter Garden (1990)", "Drama"),
        (3, "Winter Warden (1990)", "Horror"),
    ]
    ratings_df = make_valid_ratings_df(
        spark, [(1, 1, 2.0), (1, 2, 5.0), (2, 2, 5.0), (1, 3, 1.0)]
    )
    variants_df = find_title_variants(make_movies_df(spark, movies), ratings_df).drop(
        "title"
    )
    assert_same_rows(
        variants_df,
        [(movie_id, 2, "Winter Garden (1990)", 2, 3, 4.0) for movie_id in (1, 2)],
    )


def test_deletion_requires_shared_genre_when_both_movies_have_genres(spark):
    movies = [
        (1, "Predator", "Action"),
        (2, "Predators", "Documentary"),
        (3, "The Stranger (1990)", "Drama|"),
        (4, "The Strangler (1990)", "Horror|"),
        (5, "Glass Harbour (1990)", "Drama"),
        (6, "Glass Harbor (1990)", None),
        (7, "Glass Harrbour (1990)", "(unclassified)"),
    ]
    variants_df = find_title_variants(
        make_movies_df(spark, movies), make_valid_ratings_df(spark, [])
    )
    assert_same_rows(
        variants_df.select("movie_id", "canonical_movie_id"), [(5, 5), (6, 5), (7, 5)]
    )


def test_finds_variants_in_shared_dataset(spark):
    data_dir = get_shared_data_dir("sf0.01")
    groups = defaultdict(list)
    variants_df = match_variant_titles(spark, data_dir)
    assert variants_df.schema.simpleString() == (
        "struct<movie_id:bigint,title:string,canonical_movie_id:bigint,canonical_title:string,"
        "group_size:bigint,pooled_count:bigint,pooled_avg:double>"
    )
    for row in (rows := variants_df.collect()):
        groups[row.canonical_movie_id].append(row.movie_id)
    assert len({row.movie_id for row in rows}) == len(rows) > 30
    ratings_by_movie = dict(
        query_reference_rows(
            "SELECT movie_id, list(stars) FROM valid_ratings GROUP BY 1", data_dir
        )
    )
    for row in rows:
        member_ids = groups[row.canonical_movie_id]
        pooled_ratings = [
            rating
            for movie_id in member_ids
            for rating in ratings_by_movie.get(movie_id, [])
        ]
        assert row[4:] == (
            len(member_ids),
            len(pooled_ratings),
            sum(pooled_ratings) / len(pooled_ratings) if pooled_ratings else None,
        )
        assert (
            SequenceMatcher(
                None, row.title.lower(), row.canonical_title.lower()
            ).ratio()
            > 0.7
        )


def test_per_character_rows_are_not_broadcast(spark):
    movies_df = make_movies_df(
        spark,
        [(1, f"{LONG_TITLE}at dawn", "Drama"), (2, f"{LONG_TITLE}at dwn", "Drama")],
    )
    edges_df = _find_typo_edges(materialize(_parse_titles(movies_df)))
    assert "Broadcast" not in get_executed_plan(edges_df)
    assert_same_rows(edges_df, [(2, 1)])
