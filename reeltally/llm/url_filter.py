"""URL filtering with explicit allow/block rules, falling back to host reputation.

A host's bad-page rate follows a hierarchical beta-binomial model. Its prior is centred on the rate
of its registered domain, the domain's on its public suffix, and the suffix's on the global rate.
Each prior's strength is estimated from the variance between siblings. Hosts with few labels thus
stay close to the prior, and an unseen host inherits from its nearest known ancestor.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from reeltally.operators.skew import salted_left_join
from reeltally.sources.workspace import materialize, collect_metrics, replace

# Common two-label public suffixes; for any other hostname, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_LEVELS = ("suffix", "domain", "site")
# Prior strength in pseudo-counts: minimum, default when data is insufficient, and maximum.
_WEAKEST = 2.0
_DEFAULT_STRENGTH = 20.0
_STRONGEST = 1000.0


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, matching paths prefixed by ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def _extract_url_part(url_col: str, group_index: int) -> Column:
    return regexp_extract(
        coalesce(url_col, lit("")), "://([^/?#]*)([^?#]*)", group_index
    )


def extract_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased authority after the first ``://``; empty if there is none."""
    return translate(
        _extract_url_part(url_col, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url_col: str) -> Column:
    """Extract the path without the query or fragment; empty if there is no ``://``."""
    return _extract_url_part(url_col, 2)


def _with_domain_hierarchy(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the host without userinfo, port or trailing dot), ``domain`` and ``suffix``."""
    site = col("site")
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")
    num_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_known_suffix = substring_index(site, ".", -count).isin(*suffixes)
        num_labels = when(is_known_suffix, count).otherwise(num_labels)
    suffix, domain = (
        call_function("substring_index", site, lit("."), -num_labels - extra)
        for extra in (0, 1)
    )
    return hosts.withColumn(
        "site", regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    ).withColumns(
        {
            "domain": when(is_ip_address, site).otherwise(domain),
            "suffix": when(is_ip_address, "[address]").otherwise(suffix),
        }
    )


def _estimate_prior_strength(nodes: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the strength of the siblings' shared prior by the beta-binomial method of moments.

    Siblings are weighted so that no single large one dominates (Kleinman, "Proportions with
    extraneous variance", 1973).
    """
    weighted = nodes.selectExpr(
        "*", "bad / seen AS p", f"seen / (seen + {_DEFAULT_STRENGTH}) AS w"
    )
    sibling_stats = weighted.groupBy(*parent_cols).agg(
        expr("count(*) AS siblings"),
        expr("sum(w * p * p) - pow(sum(w * p), 2) / sum(w) AS spread"),
        expr("sum(w * p) * sum(w * (1 - p)) / pow(sum(w), 2) AS variance"),
        expr("sum(w / seen) - sum(w * w / seen) / sum(w) AS freedom"),
        expr("sum(w) - sum(w * w) / sum(w) AS weight"),
    )
    metrics = collect_metrics(
        sibling_stats.filter("siblings > 1"),
        beyond_chance=expr("sum(spread - variance * freedom)"),
        at_most=expr("coalesce(sum(variance * (weight - freedom)), 0)"),
    )
    if metrics["at_most"] < 1 / _DEFAULT_STRENGTH:
        return _DEFAULT_STRENGTH
    if metrics["beyond_chance"] <= 0:
        return _STRONGEST
    return min(
        max(metrics["at_most"] / metrics["beyond_chance"] - 1, _WEAKEST), _STRONGEST
    )


@dataclass(frozen=True)
class ReputationModel:
    """Label counts (name, bad, seen) and prior strength for each level of the domain hierarchy."""

    overall_mean: float
    overall_variance: float
    evidence: dict[str, DataFrame]
    strengths: dict[str, float]
    suffixes: Sequence[str]

    def of_hosts(self, hosts: DataFrame, confidence: float) -> DataFrame:
        """Add the posterior mean ``bad_share`` and its lower credible bound for each ``host``.

        The posterior variance includes uncertainty from ancestor levels. ``bad_share_bound`` is the
        Wilson lower bound at the effective sample size implied by that variance.
        """
        scored = _with_domain_hierarchy(hosts, self.suffixes).withColumns(
            {"mean": lit(self.overall_mean), "variance": lit(self.overall_variance)}
        )
        mean, variance = col("mean"), col("variance")
        for level in _LEVELS:
            strength = self.strengths[level]
            weight = strength + zeroifnull("seen")
            inherited_var = variance * (strength / weight) ** 2
            scored = (
                scored.join(self.evidence[level], level, "left")
                .withColumn("mean", (strength * mean + zeroifnull("bad")) / weight)
                .withColumn(
                    "variance",
                    (mean * (1 - mean) + weight * inherited_var) / (weight + 1),
                )
                .drop("bad", "seen")
            )
        margin_sq = NormalDist().inv_cdf(confidence) ** 2 * variance
        shrinkage = zeroifnull(try_divide(margin_sq, mean * (1 - mean)))
        bound = (mean + shrinkage / 2 - sqrt(margin_sq + shrinkage**2 / 4)) / (
            1 + shrinkage
        )
        return scored.select(
            *hosts.columns, mean.alias("bad_share"), bound.alias("bad_share_bound")
        )


def fit_reputation_model(
    outcomes: DataFrame, suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> ReputationModel:
    """Fit the priors to all labelled pages (url, bad).

    Rows without a host or with a null ``bad`` are ignored, and rows are not deduplicated.
    With no usable labels, every host has a ``bad_share`` of 0.5 and a lower bound of about 0.1.
    """
    labelled = outcomes.select(
        extract_host("url").alias("host"), col("bad").cast("double")
    )
    per_host = labelled.filter("host <> '' AND bad IS NOT NULL").groupBy("host")
    nodes = _with_domain_hierarchy(
        per_host.agg(F.sum("bad").alias("bad"), expr("double(count(*)) AS seen")),
        suffixes,
    )
    label_counts, strengths = {}, {}
    for depth, level in reversed(list(enumerate(_LEVELS))):
        nodes = materialize(
            nodes.groupBy(*_LEVELS[: depth + 1]).agg(
                F.sum("bad").alias("bad"), F.sum("seen").alias("seen")
            )
        )
        label_counts[level] = nodes.select(level, "bad", "seen")
        strengths[level] = strength = _estimate_prior_strength(nodes, _LEVELS[:depth])
        # A child's labels are correlated; use its effective sample size so it cannot dominate.
        scale = (strength + 1) / (strength + col("seen"))
        nodes = nodes.withColumns(
            {"bad": col("bad") * scale, "seen": col("seen") * scale}
        )
    totals = collect_metrics(
        nodes, bad=zeroifnull(F.sum("bad")), seen=zeroifnull(F.sum("seen"))
    )
    mean = (totals["bad"] + 0.5) / (totals["seen"] + 1)
    variance = mean * (1 - mean) / (totals["seen"] + 2)
    return ReputationModel(mean, variance, label_counts, strengths, suffixes)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    by_precedence = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule),
        reverse=True,
    )
    matches = (
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in by_precedence
    )
    return coalesce(*matches, lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.4,
    confidence: float = 0.95,
) -> DataFrame:
    """Return an allow or block ``verdict`` for each row of ``pages`` (page_id, url).

    The longest matching rule applies; ties go to the longer host, then to the block rule. If no
    rule matches, a page is blocked when its host's bad-page rate exceeds ``max_bad_share`` with
    the given ``confidence``. A null URL or one without ``://`` has an empty host and path and is
    treated as an unknown host. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input gives an empty result.

    Also returns ``host``, ``path``, ``rule``, ``bad_share`` and ``bad_share_bound``.
    """
    parsed = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    hosts = materialize(parsed.groupBy("host").agg(F.count("*").alias("pages")))
    scored = replace(reputation.of_hosts(hosts, confidence), hosts)
    rule = _match_longest_rule(rules)
    fallback_verdict = when(col("bad_share_bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    return salted_left_join(
        parsed, scored, "host", "pages", struct("page_id", "path")
    ).select(
        "page_id",
        "host",
        "path",
        rule[0].alias("rule"),
        coalesce(rule[1], fallback_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )
