"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory that holds the
training data for the two classifiers. All stages except the last preserve their input columns.
Null and empty texts have no language and are dropped in the first stage; duplicate rows are
dropped in the third. Empty input produces no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reeltally.llm import queries, simhash
from reeltally.llm.secret_scan import SecretScanCache
from reeltally.session import get_spark_session
from reeltally.sources.tables import RawTables
from reeltally.sources.workspace import materialize_and_clean_up, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no language with probability above 0.5."""
    return queries.build_language_model(RawTables(spark, sf_dir)).keep_identified(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    model = queries.build_toxicity_model(RawTables(spark, sf_dir))
    return model.keep_clean(docs, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, without dropping any documents."""
    return (
        SecretScanCache(spark)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments that pack into full-length sequences."""
    return queries.build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = RawTables(spark, sf_dir).read("documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_and_clean_up(stage)(spark, docs, sf_dir)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline on a directory of Parquet tables and write the sequence segments."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the documents and their labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    run(get_spark_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
