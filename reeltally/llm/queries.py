"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    md5,
    octet_length,
    regexp_extract,
    sha2,
    size,
    transform,
)

from reeltally.llm import embedding_dedup, packing, sharding, simhash, url_filter
from reeltally.llm.byte_pairs import BytePairCodec
from reeltally.llm.fragments import get_vocabulary_path
from reeltally.llm.language import LanguageModel, train_language_model
from reeltally.llm.learning import is_held_out
from reeltally.llm.secret_scan import BASE_RULES, REPORT_RULES, SecretScanCache
from reeltally.llm.toxicity import ToxicityModel, train_toxicity_model
from reeltally.llm.url_filter import Rule
from reeltally.sources.tables import RawTables
from reeltally.sources.workspace import collect_metrics

SEQUENCE_LENGTH = 2048
NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Storage overhead per record in bytes, in addition to its text.
_RECORD_OVERHEAD = 8


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("documents")


def build_language_model(tables: RawTables) -> LanguageModel:
    """Train a language identification model on the training split."""
    return train_language_model(tables.read("documents").filter(~is_held_out()))


def build_toxicity_model(tables: RawTables) -> ToxicityModel:
    """Train a toxicity model on the training split; negative labels only inform the class prior."""
    docs, labels = (
        tables.read(name).filter(~is_held_out()) for name in ("documents", "labels")
    )
    prior = collect_metrics(labels, share=avg("toxic"))["share"] or 0.0
    return train_toxicity_model(docs, labels.filter("toxic = 1"), prior)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the segments of full-length training sequences, with token ids and their checksum."""
    tokenizer_file = get_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    segments = packing.pack_documents(
        docs, tokenizer_file, end_id=1, length=SEQUENCE_LENGTH, by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return build_training_pieces(_read_documents(spark, data_dir)).drop("ids")


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    A page inherits the labels of the document whose id ends its URL path. It is marked ``bad`` if
    that document is toxic or of low quality.
    """
    pages, labels = (
        RawTables(spark, data_dir).read(name) for name in ("pages", "labels")
    )
    url_doc_id = regexp_extract(
        url_filter.extract_path("url"), r"/(\d+)(/|\.html)?$", 1
    )
    labeled_urls = (
        pages.select("url", url_doc_id.try_cast("bigint").alias("doc_id"))
        .join(labels.selectExpr("doc_id", "toxic = 1 OR quality = 0 AS bad"), "doc_id")
        .select("url", "bad")
    )
    return url_filter.classify_urls(
        pages, url_filter.fit_reputation_model(labeled_urls), URL_RULES
    )


def assign_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    text = coalesce("text", lit(""))
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("bigint") + _RECORD_OVERHEAD).alias("size"),
        crc32(text).alias("text_crc32"),
        md5(text).alias("digest"),
    )
    return sharding.assign_shards(
        records, "digest", "size", "doc_id", NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the base rule findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return (
        SecretScanCache(spark, rules=REPORT_RULES)
        .scan(_read_documents(spark, data_dir))
        .select(
            "doc_id",
            *(
                size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
            format_spans("secrets").alias("spans"),
        )
    )


def find_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def find_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its number of near duplicates with the same label."""
    return embedding_dedup.find_near_duplicate_vectors(
        RawTables(spark, data_dir).read("embeddings")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the training split only."""
    score = build_toxicity_model(RawTables(spark, data_dir)).score("text")
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split only."""
    predicted = build_language_model(RawTables(spark, data_dir)).predict("text")
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", is_held_out().alias("held_out"), predicted.alias("predicted"))
        .selectExpr(
            "doc_id", "held_out", "predicted.lang AS lang_pred", "predicted.score"
        )
    )


def audit_byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with digests to audit the token ids and decoded bytes."""
    codec = BytePairCodec.from_file(spark, get_vocabulary_path("byte_bpe_50k.tiktoken"))
    results = _read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return results.select("doc_id", "trip.*").select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
