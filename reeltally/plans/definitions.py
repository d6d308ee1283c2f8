"""Shared DuckDB SQL expressions and CTEs for value parsing, valid ratings and silver tables."""


def parse_integer_sql(column: str) -> str:
    """Return SQL that parses a column as a BIGINT, or NULL if invalid."""
    return f"if(regexp_full_match({column}, ' *[+-]?[0-9]+ *'), try_cast({column} AS BIGINT), NULL)"


def number(column: str, sql_type: str) -> str:
    """Return SQL that parses a rating column as ``sql_type``, or NULL if unparseable."""
    pattern = r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity) *"
    return f"if(regexp_full_match({column}, '{pattern}'), try_cast({column} AS {sql_type}), NULL)"


def parse_seconds_sql(column: str) -> str:
    """Return SQL that parses a column as epoch seconds, or NULL if invalid or out of range."""
    return f"if({parse_integer_sql(column)} BETWEEN 1 AND 4102444799, {parse_integer_sql(column)}, NULL)"


def to_timestamp_sql(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC timestamp."""
    return f"make_timestamp({epoch_seconds} * 1000000)"


def silver(catalogue_table: str, ratings_table: str) -> str:
    """Return SQL that builds typed silver from (movie_id, title, genres) and (movie_id, stars32)."""
    return f"""
        SELECT movie_id, title AS movie_name, {YEAR} AS year,
               unnest(string_split(genres, '|')) AS genre, rating_count, rating_avg
        FROM {catalogue_table} JOIN (
            SELECT movie_id, count(stars32) AS rating_count, avg(stars32) AS rating_avg
            FROM {ratings_table} GROUP BY movie_id
        ) USING (movie_id)"""


def _parsed_values_sql(table: str) -> str:
    return f"""
        SELECT *, {parse_integer_sql("userid")} AS user_id, {parse_integer_sql("movieid")} AS movie_id,
               {number("rating", "DOUBLE")} AS stars, {number("rating", "FLOAT")} AS stars32,
               {parse_seconds_sql("rated_ts")} AS ts,
               coalesce(stars * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10), false) AS on_scale,
               on_scale AND user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
                   AS is_valid
        FROM {table}"""


YEAR_TEXT = r"regexp_extract(title, '\(([0-9]{4})\)', 1)"
YEAR = f"try_cast({YEAR_TEXT} AS INT)"
RANKING_ORDER = "rating_avg DESC NULLS LAST, rating_count DESC"

# Listed in dependency order: each CTE may reference earlier ones.
_CTE_DEFINITIONS = {
    "catalogue": f"""
        SELECT movieid, {parse_integer_sql("movieid")} AS movie_id,
               nullif(title, '') AS title, nullif(genres, '') AS genres
        FROM movies""",
    "movie_genres": """
        SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM catalogue""",
    "versions": f"""
        SELECT {parse_integer_sql("movieid")} AS movie_id, nullif(title, '') AS title,
               nullif(genres, '') AS genres, changed_at, change_id,
               change_type <> 'delete' AS listed
        FROM movie_changes
        UNION ALL SELECT movie_id, title, genres, NULL, NULL, true FROM catalogue""",
    "rating_values": _parsed_values_sql("ratings"),
    "event_values": _parsed_values_sql("(SELECT DISTINCT * FROM rating_feed)"),
    "all_values": """
        SELECT movie_id, stars32 FROM rating_values
        UNION ALL SELECT movie_id, stars32 FROM event_values""",
    "valid_ratings": "SELECT user_id, movie_id, stars, ts FROM rating_values WHERE is_valid",
    "valid_events": """
        SELECT event_id, received_at, user_id, movie_id, stars, ts
        FROM event_values WHERE is_valid""",
    "text_stats": """
        SELECT nullif(movieid, '') AS movieid, count(nullif(rating, '')) AS rating_count,
               avg(stars) AS rating_avg, avg(stars32) AS float_avg
        FROM rating_values GROUP BY 1""",
    "typed_silver": silver("catalogue", "rating_values"),
    "text_silver": f"""
        SELECT movieid AS movie_id, title AS movie_name, {YEAR_TEXT} AS year,
               unnest(string_split(genres, '|')) AS genre, rating_count, rating_avg
        FROM catalogue JOIN text_stats USING (movieid)""",
    "view_silver": f"""
        SELECT movie_id, title AS movie_name, {YEAR} AS year,
               unnest(string_split(genres, '|')) AS genre,
               rating_count::INT AS rating_count, float_avg AS rating_avg
        FROM catalogue JOIN text_stats USING (movieid)""",
}


def with_ctes(query: str) -> str:
    """Build a complete SQL statement by prepending the CTEs that the query depends on."""
    required_ctes: list[str] = []
    for name, definition in reversed(_CTE_DEFINITIONS.items()):
        if any(name in sql for sql in (query, *required_ctes)):
            required_ctes.insert(0, f"{name} AS ({definition})")
    return (
        f"WITH {', '.join(required_ctes)}\nSELECT * FROM ({query})"
        if required_ctes
        else query
    )
