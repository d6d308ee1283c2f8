"""Test that sequence packing places every document token exactly once in a contiguous stream."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reeltally.llm import queries
from reeltally.llm.fragments import TOKEN_ID_DTYPE, get_vocabulary_path
from reeltally.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import make_documents_df, make_edge_case_rows, load_shared_rows
from tests.support import get_executed_plan, get_shared_data_dir

WORD_TOKENIZER = "word_bpe_49k.json"


def encode_whole_texts(vocab_name, texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocab_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, 1], TOKEN_ID_DTYPE).tobytes() for encoding in encodings
    ]


def sort_in_stream_order(pieces, length):
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, length)
        assert 0 < piece.length <= length - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(WORD_TOKENIZER, True), (WORD_TOKENIZER, False), ("byte_bpe_50k.json", True)],
)
def test_pieces_reassemble_into_documents(spark, name, by_word):
    rows = [*make_edge_case_rows(), (None, "no id")]
    docs = make_documents_df(spark, rows).repartition(7)
    reassembled = []
    for piece in sort_in_stream_order(
        pack_documents(docs, get_vocabulary_path(name), 1, 64, by_word).collect(), 64
    ):
        if piece.start == 0:
            reassembled.append([piece.doc_id, piece.doc_tokens, b""])
        assert len(reassembled[-1][2]) == 4 * piece.start
        reassembled[-1][2] += piece.ids
    doc_ids, texts = zip(*rows)
    expected = [
        (doc_id, len(data) // 4, data)
        for doc_id, data in zip(doc_ids, encode_whole_texts(name, texts))
    ]
    assert Counter(map(tuple, reassembled)) == Counter(expected)


@pytest.mark.parametrize(("last_text", "padding"), [("a b", 5), ("a b c", 0)])
def test_sequences_have_boundaries_and_padding(spark, last_text, padding):
    docs = make_documents_df(
        spark, [(1, "a b c d"), (2, "a b c " + last_text)]
    ).coalesce(1)
    pieces = pack_documents(docs, get_vocabulary_path(WORD_TOKENIZER), 1, 8)
    first_seq, last_seq = sorted(
        assemble_sequences(pieces, pad_id=7, length=8).collect()
    )
    stream = b"".join(
        encode_whole_texts(WORD_TOKENIZER, ["a b c d", "a b c " + last_text])
    )
    assert (
        first_seq.ids + last_seq.ids
        == stream + np.full(padding, 7, TOKEN_ID_DTYPE).tobytes()
    )
    assert (first_seq.padding, last_seq.padding) == (0, padding)
    assert first_seq.boundaries == [(0, 5, 1, 0), (5, 3, 2, 0)]


def test_empty_table(spark):
    pieces = pack_documents(
        make_documents_df(spark, []), get_vocabulary_path(WORD_TOKENIZER), 1
    )
    assert assemble_sequences(pieces, 0).collect() == []


def test_query_checksums_and_plan(spark):
    docs = load_shared_rows("sf0.001", "documents")
    encoded_docs = encode_whole_texts(WORD_TOKENIZER, [doc["text"] for doc in docs])
    encoded_docs = {doc["doc_id"]: data for doc, data in zip(docs, encoded_docs)}
    result = queries.pack_corpus(spark, get_shared_data_dir("sf0.001"))
    pieces = sort_in_stream_order(result.collect(), 2048)
    assert 4 * sum(piece.length for piece in pieces) == sum(
        map(len, encoded_docs.values())
    )
    for piece in pieces:
        remaining_bytes = encoded_docs[piece.doc_id][4 * piece.start :]
        assert piece.ids_crc32 == zlib.crc32(remaining_bytes[: 4 * piece.length])
    assert "SortMergeJoin" not in get_executed_plan(result)
