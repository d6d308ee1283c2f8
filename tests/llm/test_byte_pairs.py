"""Test byte-pair encoding against tiktoken and a naive one-merge-at-a-time implementation."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import byte_pairs, queries
from reeltally.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, RankQueue
from reeltally.llm.fragments import get_vocabulary_path
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    load_shared_rows,
)
from tests.support import get_shared_data_dir

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def read_ranks(vocab_name):
    lines = Path(get_vocabulary_path(vocab_name)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def make_kernel_encoder(ranks, pattern=SPLIT_PATTERN):
    kernel = byte_pairs._make_encoding_kernel(
        byte_pairs._build_merge_tables(ranks), pattern
    )
    return lambda texts: kernel(pa.array(texts, pa.string())).to_pylist()


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    ranks = read_ranks(request.param)
    return make_kernel_encoder(ranks), make_reference_encoder(ranks)


def test_queue_pops_ranks_in_order_across_all_levels():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, -1, 4096, 64, 0]), np.arange(6))
    assert queue.pop()[0] == 0
    queue.push(np.array([63]), np.array([9]))
    popped = [queue.pop() for _ in range(4)]
    expected = [(63, [9]), (64, [1, 4]), (4096, [3]), (299_999, [0])]
    assert [(rank, sorted(positions)) for rank, positions in popped] == expected
    assert not queue


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text("aelstL'.,1 \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u3000é漢😀"), min_size=1
    )
)
def test_whitespace_splitting_matches_tiktoken(encoders, texts):
    kernel_encode, reference_encode = encoders
    assert kernel_encode(texts) == [reference_encode(text) for text in texts]


def test_very_long_pre_tokens(encoders):
    kernel_encode, reference_encode = encoders
    unspaced = generate_text(3, 9000).replace(" ", "")
    texts = ["a" * 100_001, "ab" * 20_000, " " * 9999, "=" * 30_000, unspaced]
    assert kernel_encode(texts) == [reference_encode(text) for text in texts]


@pytest.mark.parametrize("seed", range(25))
def test_arbitrary_rank_order_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = SINGLE_BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens)}

    def naive_encode(text):
        parts = [char.encode() for char in text]
        while True:
            pairs = enumerate(left + right for left, right in zip(parts, parts[1:]))
            if not (
                candidates := [
                    (ranks[pair], pos) for pos, pair in pairs if pair in ranks
                ]
            ):
                return [ranks[part] for part in parts]
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]

    texts = ["".join(rng.choices("aab", k=rng.randint(0, 60))) for _ in range(60)]
    assert make_kernel_encoder(ranks)(texts) == [naive_encode(text) for text in texts]


def test_custom_pattern_allows_spaces_inside_tokens():
    ranks = SINGLE_BYTE_RANKS | {b"a ": 256, b"a b": 257}
    pattern = r"[a-z ]+|."
    assert make_kernel_encoder(ranks, pattern)(["a b!"]) == [[257, ord("!")]]


def test_edge_case_rows_round_trip(spark):
    ranks = read_ranks("byte_bpe_50k.tiktoken")
    codec = BytePairCodec(spark, ranks)
    reference_encode = make_reference_encoder(ranks)
    rows = [*make_edge_case_rows(), (None, "no id")]
    encoded = make_documents_df(spark, rows).withColumn("ids", codec.encode("text"))
    actual = encoded.select("ids", codec.decode("ids")).collect()
    assert actual == [
        (reference_encode(text or ""), (text or "").encode()) for _, text in rows
    ]
    assert (
        make_documents_df(spark, [])
        .select(codec.decode(codec.encode("text")))
        .collect()
        == []
    )


def test_unknown_ids_decode_to_replacement_characters(spark):
    ids_df = spark.createDataFrame(
        [([65, None, -3, 256],), (None,), ([],)], "ids array<int>"
    )
    decoded = ids_df.select(
        BytePairCodec(spark, SINGLE_BYTE_RANKS).decode("ids")
    ).collect()
    assert [row[0].decode() for row in decoded] == ["A\ufffd\ufffd\ufffd", "", ""]


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec(spark, {b"a": 0})


def test_query_digests(spark):
    reference_encode = make_reference_encoder(read_ranks("byte_bpe_50k.tiktoken"))
    expected = []
    for doc in load_shared_rows("sf0.01", "documents"):
        token_ids = reference_encode(doc["text"])
        joined_ids = " ".join(map(str, token_ids))
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (joined_ids, doc["text"])
        )
        expected.append((doc["doc_id"], len(token_ids), *digests))
    actual = queries.audit_byte_pair_round_trip(
        spark, get_shared_data_dir("sf0.01")
    ).collect()
    assert sorted(actual) == sorted(expected)
