"""Test MinHash fingerprints against exact Jaccard similarity."""

import numpy as np
import pytest

from reeltally.llm import minhash
from reeltally.llm.minhash import MinHash, to_hex
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text


def jaccard(left, right):
    a, b = (
        set(zip(*(text.split()[offset:] for offset in range(5))))
        for text in (left, right)
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(("bits", "words"), [(1, 400), (4, 12), (4, 3000), (8, 60)])
def test_similarity_estimate_is_unbiased(spark, bits, words):
    pairs = []
    for seed in range(80):
        prefix = generate_text(seed, words)
        pairs.append(
            [
                f"{prefix} {generate_text(seed + offset, words // 2)}"
                for offset in (1000, 2000)
            ]
        )
    hasher = MinHash(bits=bits)
    estimate = hasher.likeness(hasher.fingerprint("a"), hasher.fingerprint("b"))
    actual = (
        spark.createDataFrame(pairs, "a string, b string").select(estimate).collect()
    )
    errors = np.array([row[0] - jaccard(*pair) for row, pair in zip(actual, pairs)])
    assert abs(errors.mean()) < 0.02
    assert errors.std() < 0.07


def test_densification_is_uniform_and_independent_of_other_rows():
    filled = np.zeros((300, 1024), bool)
    filled[:, [3, 4]] = True
    chunk = np.where(filled, np.arange(1024), 0)
    single_row = chunk[:1].copy()
    minhash._densify(chunk, filled)
    minhash._densify(single_row, filled[:1])
    assert (chunk == single_row).all()
    assert set(single_row[0]) == {3, 4}
    assert 0.4 < (single_row == 3).mean() < 0.6


def test_edge_case_rows(spark):
    hasher = MinHash()
    rows = [*make_edge_case_rows(), (None, "one two three")]
    hex_fingerprint = to_hex(hasher.fingerprint("text"))
    actual = make_documents_df(spark, rows).select("text", hex_fingerprint).collect()
    by_text = dict(actual)
    assert len(actual) == len(rows) and len(set(actual)) == len(by_text)
    assert {len(value) for value in by_text.values()} == {256}
    assert by_text[None] == by_text[""] == by_text[" \t\r\n "]
    assert by_text["one two three"] == by_text["One  two\x0bTHREE"]
    assert len(set(by_text.values())) == len(by_text) - 3
    assert make_documents_df(spark, []).select(hex_fingerprint).collect() == []


def test_similarity_of_identical_unrelated_and_null_fingerprints(spark):
    hasher = MinHash()
    rows = [(generate_text(1, 99), generate_text(2, 99), None)]
    df = spark.createDataFrame(rows, "a string, b string, c array<long>")
    a = hasher.fingerprint("a")
    b = hasher.fingerprint("b")
    identical, unrelated, missing = df.select(
        *(hasher.likeness(a, other) for other in (a, b, "c"))
    ).first()
    assert (identical, missing) == (1.0, None)
    assert 0 <= unrelated < 0.06


def test_fingerprint_size_must_be_multiple_of_64_bits():
    with pytest.raises(ValueError, match="64-bit"):
        MinHash(bins=10, bits=4)
