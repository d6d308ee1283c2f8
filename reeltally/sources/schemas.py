"""Schemas of the input and silver tables. CSV-sourced fields are strings and may be malformed."""

MOVIES = "movieid string, title string, genres string"
RATINGS = "userid string, movieid string, rating string, rated_ts string"
RATING_FEED = f"event_id bigint, received_at timestamp, {RATINGS}"
MOVIE_CHANGES = f"change_id bigint, changed_at timestamp, change_type string, {MOVIES}"
CSV_LINES = "line_id bigint, file_name string, line_no bigint, line_text string"

SILVER = (
    "movie_id bigint, movie_name string, year int, genre string, "
    "rating_count bigint, rating_avg double"
)

# Mappings from column name to CSV header name, in file order.
MOVIE_HEADER = {"movieid": "movieId", "title": "title", "genres": "genres"}
RATING_HEADER = {
    "userid": "userId",
    "movieid": "movieId",
    "rating": "rating",
    "rated_ts": "timestamp",
}
