"""Small tables of dirty data and edge cases. All rows, including malformed ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reeltally.sources import schemas

SCHEMAS = {
    "movies": schemas.MOVIES,
    "ratings": schemas.RATINGS,
    "rating_feed": schemas.RATING_FEED,
    "movie_changes": schemas.MOVIE_CHANGES,
    "movie_csv_lines": schemas.CSV_LINES,
    "rating_csv_lines": schemas.CSV_LINES,
}
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_MOVIE_IDS = [*range(60), 3_000_000_001, 2**63 - 1]
_TITLES = [
    *(
        None,
        "",
        "  ",
        "No Year",
        "Twice (1979) Cut (2002)",
        "Range (2007-2010)",
        "Zero (0000)",
    ),
    *(
        "Wide (１９９５)",
        '"Quoted", With\\ (1995)',
        "Two\nLines (1995)",
        "Été (2001)",
        "ÉTÉ (2001)",
    ),
    *(
        "Same  Name (2001)",
        " same name (2001) ",
        "SAME NAME (2001)",
        "Short (95) (12345)",
    ),
]
_GENRES = [
    *(
        None,
        "",
        "|",
        "(unclassified)",
        "Action|",
        "Action|Action",
        "action| Action",
        "Drama ",
    ),
    *(
        "Action",
        "Romance",
        "Action|Romance",
        "Drama|Romance|Action",
        "Drama",
        "𝔸|ｚ|Drama",
    ),
]
_EDGE_CASE_IDS = [None, "", " ", "x", "7x", "\t7", "7\n", "7.0", "٧", "-3", "99"]
_EDGE_CASE_IDS += [str(2**63), str(-(2**63))]
_EDGE_CASE_RATINGS = [
    None,
    "",
    "good",
    "3,5",
    "4f",
    "inf",
    "nan",
    "3.75",
    "0",
    "10",
    "-1",
    " 4e0 ",
    ".5",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "0",
    "-1",
    "1",
    "4102444799",
    "4102444800",
    "2020-01-01T00:00:00",
]
_MOVIE_LINES = [
    '1,"Cats, ""Great"" (1998)",Action|Drama',
    *('"2","Plain (1999)","Drama"', "2,Again (2000),War"),
    *(
        '3,"Open (2001),Drama',
        '4,Stray " (2002),Drama',
        '5,"Tail"x,Drama',
        "6,Short (2003)",
        "",
    ),
    *(
        "07,Long\\ (2004),Drama,extra",
        '8,"",""',
        ",,",
        " ",
        "x,Bad Id (2005),Drama",
        '9,"""",A|',
    ),
]
_RATING_LINES = [
    *(
        "1,1,4.0,100",
        "1,1,4.0,100",
        '"2","2","3.5","200"',
        "3, 2 ,NaN,0",
        "4,7,Infinity,5,extra",
    ),
    *(
        '5,"1,4.0,100',
        "6,6",
        "7,8,,",
        "",
        '8,9,"3,5",300',
        '9,1,4"0,100',
        "x,y,z,w",
        "1,3,2,1",
    ),
]


def _generate_rating_fields(rng: random.Random, epoch_seconds: int) -> tuple:
    def format_noisy_id(value: int) -> str | None:
        variants = [
            str(value),
            f"0{value}",
            f" {value} ",
            f"+{value}",
            rng.choice(_EDGE_CASE_IDS),
        ]
        return rng.choices(variants, [40, 1, 1, 1, 2])[0]

    user_id = rng.choice([5, rng.randrange(40), rng.randrange(40)])
    movie_id = rng.choice(
        [17, rng.randrange(30), rng.choice(_MOVIE_IDS[:45] + _MOVIE_IDS[-2:])]
    )
    rating = rng.choices(
        [str(rng.randint(1, 10) / 2), rng.choice(_EDGE_CASE_RATINGS)], [12, 1]
    )[0]
    timestamp = rng.choices(
        [str(epoch_seconds), rng.choice(_EDGE_CASE_TIMESTAMPS)], [25, 1]
    )[0]
    return format_noisy_id(user_id), format_noisy_id(movie_id), rating, timestamp


def _ratings(rng: random.Random) -> list[tuple]:
    # Cluster timestamps around day, month and year boundaries.
    midnights = [
        datetime(*day, tzinfo=UTC)
        for day in ((2019, 1, 1), (2019, 1, 31), (2021, 12, 1))
    ]
    rows = [
        _generate_rating_fields(
            rng, int(rng.choice(midnights).timestamp()) + rng.choice([-1, 0, 86_400])
        )
        for _ in range(1_500)
    ]
    sparse_ratings = {
        45: "5",
        46: "5",
        47: "5",
        48: None,
        49: "x",
        50: "NaN",
        53: "NaN",
        51: "Infinity",
    }
    rows += [
        (str(100 + movie_id), str(movie_id), rating, "1000")
        for movie_id, rating in sparse_ratings.items()
    ]
    return [*rows, ("200", "052", "2", "1000"), *rows[:40], (None, None, None, None)]


def _generate_feed_events(rng: random.Random) -> list[tuple]:
    events = []
    for event_id in range(-3, 500):
        received_at = BASE_TIMESTAMP + timedelta(minutes=30 * rng.randrange(120))
        delay = rng.choice([0, 0, 1, 1_800, -1, 86_400, 86_401, 900_000])
        fields = _generate_rating_fields(rng, int(received_at.timestamp()) - delay)
        events.append(
            (event_id, received_at + timedelta(seconds=rng.choice([0, 0.999])), *fields)
        )
    events += [
        (600 + movie_id, BASE_TIMESTAMP, "1", str(movie_id), "5", "1000")
        for movie_id in range(52, 75)
    ]
    events.append(
        (900, datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC), "1", "1", "4", "1")
    )
    return events + rng.sample(events, 60) + [events[10]] * 30


def _generate_movie_changes(rng: random.Random) -> list[tuple]:
    changes = []
    for change_id in range(90):
        changed_at = BASE_TIMESTAMP + timedelta(hours=12 * rng.randrange(5))
        movie_id = rng.choice(["17", " 017", "x", *map(str, range(0, 75, 3))])
        upsert = ("upsert", movie_id, rng.choice(_TITLES), rng.choice(_GENRES))
        operations = [upsert, ("delete", movie_id, None, None), ("DELETE", *upsert[1:])]
        changes.append((change_id, changed_at, *rng.choices(operations, [6, 3, 1])[0]))
    return changes + rng.sample(changes, 10)


def _build_csv_lines(header: str, records: list[str]) -> list[tuple]:
    files = {"a.csv": [header, *records], "b c.csv": [records[0], *records[::2]]}
    lines = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    titles = _TITLES + [
        f"Film {movie_id} ({1994 + movie_id % 3})"
        for movie_id in _MOVIE_IDS[len(_TITLES) :]
    ]
    return {
        "movies": [
            (str(movie_id), title, rng.choice(_GENRES))
            for movie_id, title in zip(_MOVIE_IDS, titles)
        ],
        "ratings": _ratings(rng),
        "rating_feed": _generate_feed_events(rng),
        "movie_changes": _generate_movie_changes(rng),
        "movie_csv_lines": _build_csv_lines("movieId,title,genres", _MOVIE_LINES),
        "rating_csv_lines": _build_csv_lines(
            "userId,movieId,rating,timestamp", _RATING_LINES
        ),
    }


def write_rows(path: Path, schema: str, rows: list[tuple]) -> None:
    """Write the rows to a single Parquet file."""
    columns = dict(column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, rows_by_table.get(name, []))
    return str(data_dir)
