"""Test the corpus pipeline on the shared documents plus injected synthetic cases."""

import pytest

import corpus_pipeline
from reeltally.llm.secret_scan import MASK
from reeltally.session import DEFAULT_SPARK_CONF
from reeltally.sources.tables import RawTables
from reeltally.sources.workspace import materialize
from tests.llm.corpus import load_shared_rows
from tests.support import get_shared_data_dir


@pytest.fixture(scope="module")
def planted():
    non_toxic_ids = {
        label["doc_id"]
        for label in load_shared_rows("sf0.01", "labels")
        if not label["toxic"]
    }
    docs = [
        doc
        for doc in load_shared_rows("sf0.01", "documents")
        if doc["doc_id"] in non_toxic_ids
    ]
    words = " ".join(doc["text"] for doc in docs if doc["lang"] == "en").split()
    words = [word for word in words if word.isalpha()]
    text_a, text_b, text_c = (" ".join(words[start::7][:300]) for start in range(3))
    return {
        5000: text_a,
        5001: text_a.upper(),
        5002: None,
        5003: "1234 5678",
        5004: f"{text_b} stupid idiot, worthless trash, pathetic clown",
        5005: f"{text_c} password = made-up-for-a-test",
    }


def test_each_stage_processes_previous_stage_output(spark, planted):
    data_dir = get_shared_data_dir("sf0.01")
    source_df = RawTables(spark, data_dir).read("documents")
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in planted.items()
    ]
    docs, retained_by_stage = (
        source_df.union(spark.createDataFrame([*rows, rows[0]], source_df.schema)),
        [],
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == source_df.dtypes
        retained_by_stage.append(
            sorted(row.doc_id - 5000 for row in docs.collect() if row.doc_id >= 5000)
        )
    assert retained_by_stage == [[0, 0, 1, 4, 5], [0, 0, 1, 5], [0, 5], [0, 5]]
    output_by_id = {row.doc_id: row for row in docs.collect()}
    assert len(output_by_id) > 0.75 * source_df.count()
    assert output_by_id[5000].text == planted[5000]
    assert output_by_id[5005].text.endswith(f"password = {MASK}")
    assert all(row.n_chars == len(row.text) for row in output_by_id.values())
    assert {
        piece.doc_id for piece in pack(spark, docs, data_dir).collect()
    } == output_by_id.keys()


def test_cli_handles_empty_tables(spark, settings, tmp_path):
    settings(DEFAULT_SPARK_CONF)
    for table in ("documents", "labels"):
        source_df = RawTables(spark, get_shared_data_dir("sf0.001")).read(table)
        source_df.limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/pieces"])
    assert spark.read.parquet(f"{tmp_path}/pieces").collect() == []
