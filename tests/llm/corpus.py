"""Small test corpora. All texts defined here are synthetic, and some are deliberately malformed."""

import random
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_shared_data_dir

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = (
    "blob",
    "cell",
    "component_id",
    "count",
    "fingerprint",
    "host",
    "ids",
    "key",
    "label",
    "part",
    "row",
    "score",
    "secrets",
    "start",
    "ticket",
    "uses",
)


def generate_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate a reproducible string of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "One  two\x0bTHREE",
    "it's 1984, isn't it?  I'LL go...\n\n  done. ",
    "\ufeffCafé ΟΔΟΣ İi e\u0301 \u0301x 漢字。かな 😀👍🏽 \u00a0 a\u3000 b\u0085\nc\u2028 d",
    "nul\x00byte \x1c\x1f <|endoftext|> a.b,c",
    "12345 67890 !!!",
    "stop!\n!\n\n\u00a0!\n\u3000!\n\u2028!",
    "a" * 5001,
    generate_text(0, 30_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with edge-case texts, duplicate texts and rows, and extreme ids."""
    duplicate_text = generate_text(1, 40)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), duplicate_text),
        (2**63 - 1, duplicate_text),
        *[(50, "x y")] * 2,
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def load_shared_rows(scale_factor: str, table: str) -> list[dict]:
    """Load all rows of a shared test table."""
    return pq.read_table(
        f"{get_shared_data_dir(scale_factor)}/{table}.parquet"
    ).to_pylist()


def compute_component_ids(ids: list[int], adjacency) -> list[int]:
    """Return the minimum id in each row's connected component, given an adjacency matrix."""
    component_ids = [None] * len(ids)
    for root in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [root]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = ids[root]
                stack += adjacency[node].nonzero()[0].tolist()
    return component_ids
