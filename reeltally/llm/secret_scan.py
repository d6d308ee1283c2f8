"""Incrementally scan all file versions for secrets, once per distinct content and rule version.

Each text is identified by the SHA-256 of its bytes (``blob``). A cache records the findings for
each blob and rule version, including empty results. A run scans only the uncached pairs, then joins
the findings back to every path and version with that content. The cache stores no secret values.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    decode,
    encode,
    expr,
    get,
    inline,
    left,
    lit,
    posexplode_outer,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from reeltally.operators.skew import salted_left_join
from reeltally.sources.files import list_names
from reeltally.sources.workspace import materialize, release, replace, new_scratch_path

MASK = "[secret]"

_SCAN_CACHE_SCHEMA = (
    "blob string, rule_version string, spans array<struct<start: bigint, end: bigint>>"
)
# Broadcast up to this many pending blob hashes to keep already scanned texts out of the shuffle.
_MAX_BROADCAST_BLOBS = 100_000


class SecretRule(NamedTuple):
    """A detection rule that captures ``group`` from leftmost, non-overlapping Java regex matches.

    The group must end where the match ends, and no match may be empty. A match whose group has
    fewer than ``min_length`` characters is skipped. With ``whole_match``, the span starts at the
    beginning of the match and includes the prefix before the group.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]}"
        )


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Published formats: PEM private keys, JSON web tokens, prefixed service tokens, passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule(
        "service_token", r"(?:gh[opsur]_|glpat-|xox[abprs]-|sk_live_)[\w-]{20,}"
    ),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=3
    ),
)
ALL_RULES = BASE_RULES + FORMAT_RULES
# Redaction masks only the assigned value, while reports cover the whole assignment.
REPORT_RULES = (
    *(rule._replace(whole_match=rule.group > 0) for rule in BASE_RULES),
    *FORMAT_RULES,
)


def _content_hash(text_col: str) -> Column:
    return sha2(coalesce(text_col, lit("")), 256)


def _match_lengths(rule: SecretRule) -> Column:
    """Return each match's stride (characters since the previous match's end) and span length."""
    pattern = lit(rule.pattern)
    segments = zip_with(
        split("text", pattern, lit(-1)),
        regexp_extract_all("text", pattern, 0),
        lambda gap, match: struct(
            F.length(gap).alias("gap"), F.length(match).alias("match")
        ),
    )

    def measure_match(segment: Column, secret: Column) -> Column:
        span_length = segment["match"] if rule.whole_match else F.length(secret)
        length = when(F.length(secret) >= rule.min_length, span_length)
        return struct(
            (segment["gap"] + segment["match"]).alias("stride"), length.alias("length")
        )

    matches = zip_with(
        segments, regexp_extract_all("text", pattern, rule.group), measure_match
    )
    return when(
        array_contains("unseen", rule.version) & rlike("text", pattern), matches
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs (blob, text, unseen) with the rule versions in ``unseen``; return cache rows."""
    results = array(
        *(
            struct(
                lit(rule.version).alias("rule_version"),
                _match_lengths(rule).alias("found"),
            )
            for rule in rules
        )
    )
    # Each window partition and group holds one rule's matches in one text; neither adds a shuffle.
    running_window = Window.partitionBy("blob", "rule_version").orderBy("pos")
    span = expr(
        "if(col.length > 0, named_struct('start', end - col.length, 'end', end), NULL)"
    )
    return (
        blobs.select("blob", "unseen", inline(results))
        .filter("array_contains(unseen, rule_version)")
        .select("blob", "rule_version", posexplode_outer("found"))
        .withColumn("end", F.sum("col.stride").over(running_window))
        .groupBy("blob", "rule_version")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _mask_text(text: Column, secrets: Column) -> Column:
    """Mask the secret spans, keeping any text before, between and after them."""

    def build_masked_text(inputs: Column) -> Column:
        def concat_mask_and_gap(end: Column, index: Column) -> Column:
            next_start = get(inputs.starts, index + 1)
            length = coalesce((next_start - end) * 4, F.length(inputs.wide))
            mask = lit(MASK.encode("utf-32-be"))
            gap = substring(inputs.wide, end * 4 + 1, length)
            return when(length > 0, decode(concat(mask, gap), "UTF-32"))

        masked_suffix = array_join(transform(inputs.ends, concat_mask_and_gap), "")
        return concat(left(text, inputs.starts[0]), masked_suffix)

    # UTF-32 allows constant-time indexing by code point. The single-element array makes Spark
    # evaluate these inputs once per text instead of once per secret.
    inputs = struct(
        encode(text, "UTF-32").alias("wide"),
        secrets["start"].alias("starts"),
        sort_array(secrets["end"]).alias("ends"),
    )
    return transform(array(inputs), build_masked_text)[0]


class SecretScanCache:
    """A secret scanner backed by the cache at ``path``, or by a temporary cache for this run.

    Each cache row is self-contained, so an interrupted run leaves the cache valid and the next run
    scans what is still missing. Findings of retired rule versions are retained but ignored.
    The input is read more than once and must not change during the scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rules: Sequence[SecretRule] = ALL_RULES,
    ):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("there must be rules, each of its own kind")
        self._spark = spark
        self._path = path or new_scratch_path(spark, "ledger")
        self._rules = rules

    def entries(self) -> DataFrame:
        """Return all cached scan results as (blob, rule_version, spans)."""
        if not list_names(self._spark, self._path):
            null_entry = lit(None).cast(f"struct<{_SCAN_CACHE_SCHEMA}>").alias("entry")
            return self._spark.range(0).select(null_entry).select("entry.*")
        return self._spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(self._path)

    def _record_unseen(self, docs: DataFrame, blobs: DataFrame) -> None:
        rule_versions = [rule.version for rule in self._rules]
        scanned = (
            self.entries()
            .filter(col("rule_version").isin(rule_versions))
            .groupBy("blob")
            .agg(collect_set("rule_version").alias("seen"))
        )
        missing_versions = array_except(lit(rule_versions), coalesce("seen", array()))
        pending = materialize(
            blobs.join(scanned, "blob", "left")
            .select("blob", missing_versions.alias("unseen"))
            .filter("size(unseen) > 0")
        )
        if num_pending := pending.count():
            texts = docs.select(_content_hash("text").alias("blob"), "text")
            if num_pending <= _MAX_BROADCAST_BLOBS:
                texts = texts.join(
                    broadcast(pending.select("blob")), "blob", "left_semi"
                )
            unscanned = texts.dropDuplicates(["blob"]).join(pending, "blob")
            _scan_blobs(unscanned, self._rules).write.mode("append").parquet(self._path)
        release(pending)

    def _findings(self) -> DataFrame:
        """Return (blob, secrets) for blobs with at least one finding from a current rule."""
        rule_versions, kinds = zip(*((rule.version, rule.kind) for rule in self._rules))
        rule_position = array_position(lit(list(rule_versions)), col("rule_version"))
        kind = get(lit(list(kinds)), rule_position - 1)
        findings = (
            self.entries()
            .filter(rule_position > 0)
            .select(
                "blob",
                rule_position.alias("place"),
                kind.alias("kind"),
                inline("spans"),
            )
        )
        sorted_spans = sort_array(collect_set(struct("start", "place", "end", "kind")))
        secrets = transform(sorted_spans, lambda span: span.dropFields("place"))
        return findings.groupBy("blob").agg(secrets.alias("secrets"))

    def _with_secrets(
        self, docs: DataFrame, keys: Sequence[str], payload: Column
    ) -> DataFrame:
        """Return (row, secrets) for every input row, where ``row`` is the ``payload`` struct."""
        rows = docs.select(_content_hash("text").alias("blob"), payload.alias("row"))
        blobs = materialize(rows.groupBy("blob").agg(count("*").alias("uses")))
        self._record_unseen(docs, blobs)
        blob_findings = blobs.join(self._findings(), "blob", "left")
        blob_findings = replace(
            blob_findings.filter("secrets IS NOT NULL OR uses > 1"), blobs
        )
        row_key = struct(*(col("row")[key] for key in keys))
        joined = salted_left_join(rows, blob_findings, "blob", "uses", row_key)
        return joined.select("row", coalesce("secrets", array()).alias("secrets"))

    def scan(self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``keys`` (e.g. path and version) and the ``secrets`` in its ``text``.

        Secrets are (start, end, kind), with end-exclusive code point offsets, sorted by start and
        then by rule order. Texts of any length are scanned in full; null or empty texts have no
        secrets. Duplicate rows and null keys are preserved, other columns are ignored, and empty
        input yields empty output.
        """
        return self._with_secrets(docs, keys, struct(*keys)).select("row.*", "secrets")

    def redact(self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Replace each secret in ``text`` with :data:`MASK`, preserving all rows and columns.

        Overlapping or adjacent secrets share one mask. Null and secret-free texts are unchanged.
        """
        scanned = self._with_secrets(docs, keys, struct("*"))
        text = col("row.text")
        masked = when(size("secrets") > 0, _mask_text(text, col("secrets"))).otherwise(
            text
        )
        return scanned.select(col("row").withField("text", masked).alias("row")).select(
            "row.*"
        )
