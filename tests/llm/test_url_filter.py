"""Test URL rules and host reputation. All hosts and labels are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from reeltally.llm import queries
from reeltally.llm.url_filter import Rule, classify_urls, fit_reputation_model
from tests.llm.corpus import load_shared_rows
from tests.support import get_executed_plan, get_shared_data_dir


def make_reputation(spark, host_counts):
    """Fit a reputation model from a mapping of host to (bad, total) labelled page counts."""
    rows = [
        (f"http://{host}/", page_index < bad_count)
        for host, (bad_count, total_count) in host_counts.items()
        for page_index in range(total_count)
    ]
    invalid_rows = [
        (None, True),
        ("no scheme", True),
        ("http://unlabelled.test/", None),
    ]
    return fit_reputation_model(
        spark.createDataFrame(rows + invalid_rows, "url string, bad boolean")
    )


def collect_url_verdicts(spark, urls, reputation, rules=()):
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    )
    pages_df = pages_df.withColumns(
        {name: lit("extra") for name in ("host", "pages", "verdict")}
    )
    return dict(
        zip(
            urls,
            sorted(classify_urls(pages_df, reputation, rules).collect()),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def no_reputation(spark):
    return make_reputation(spark, {})


def test_parses_urls_and_applies_longest_matching_rule(spark, no_reputation):
    long_path = "/de/" + "x" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "http://A.Éxample.NET/En/?q=/#": ("a.Éxample.net", "/En/", "net/", "block"),
        "http://a.example.net/en/1#x": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://net/a\nb://c": ("net", "/a\nb://c", "net/", "block"),
        "x://planet/": ("planet", "/", None, "allow"),
        "x://a.org?/fr/": ("a.org", "", None, "allow"),
        "x://example.com"
        + long_path: ("example.com", long_path, "example.com/de/", "block"),
    }
    actual = collect_url_verdicts(
        spark, list(expected), no_reputation, queries.URL_RULES
    )
    assert {url: row[1:5] for url, row in actual.items()} == expected


def test_handles_tied_rules_duplicate_rows_and_empty_input(spark, no_reputation):
    pages_df = spark.createDataFrame(
        [(None, "x://a.test/")] * 2, "page_id bigint, url string"
    )
    rules = [Rule("allow", "a.test", "/"), Rule("block", "a.test", "/")]
    verdicts = classify_urls(pages_df, no_reputation, rules).collect()
    assert [row.verdict for row in verdicts] == ["block", "block"]
    assert classify_urls(pages_df.limit(0), no_reputation).collect() == []


CONSISTENT_SIBLING_HOSTS = {
    **{
        f"h{host}.d{domain}.test": (host, 40)
        for host in range(5)
        for domain in range(12)
    },
    **{f"h{host}.spam.co.uk": (36, 40) for host in range(6)},
    **{f"h{host}.shop{shop}.co.uk": (1, 40) for host in range(3) for shop in range(6)},
    **{f"d{domain}.invalid": (38, 40) for domain in range(30)},
}


def test_estimates_shrink_towards_domain_and_suffix_priors(spark):
    expected = {
        "http://unlucky.d0.test/": "allow",
        "http://new.spam.co.uk/": "block",
        "http://new.other.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
        "http://new.invalid/": "block",
        "http://new.test/": "allow",
    }
    reputation = make_reputation(
        spark, CONSISTENT_SIBLING_HOSTS | {"unlucky.d0.test": (1, 1)}
    )
    actual = collect_url_verdicts(spark, list(expected), reputation)
    assert {url: row.verdict for url, row in actual.items()} == expected
    assert (
        actual["http://new.invalid/"].bad_share
        > 0.8
        > 0.2
        > actual["http://new.test/"].bad_share
    )
    assert all(0 <= row.bad_share_bound < row.bad_share for row in actual.values())


def test_high_volume_bad_host_is_blocked_and_siblings_are_allowed(spark):
    expected = {
        "http://user@ROTTEN.d1.test.:8080/": "block",
        "http://rotten.d1.test/exempt/": "allow",
        "http://sibling.d1.test/": "allow",
    }
    reputation = make_reputation(
        spark, CONSISTENT_SIBLING_HOSTS | {"rotten.d1.test": (2900, 3000)}
    )
    actual = collect_url_verdicts(
        spark, list(expected), reputation, [Rule("allow", "d1.test", "/exempt/")]
    )
    assert {url: row.verdict for url, row in actual.items()} == expected


def test_prior_strength_is_recovered_and_lower_bound_is_calibrated(spark):
    rng = random.Random(0)
    true_rates = {f"h{host}.one.test": rng.betavariate(3, 9) for host in range(600)}
    host_counts = {
        host: (rng.binomialvariate(25, rate), 25) for host, rate in true_rates.items()
    }
    reputation = make_reputation(spark, host_counts)
    assert reputation.strengths["site"] == pytest.approx(12, rel=0.2)
    actual = collect_url_verdicts(
        spark, [f"http://{host}/" for host in host_counts], reputation
    ).values()
    assert (
        0.9
        < sum(row.bad_share_bound <= true_rates[row.host] for row in actual) / 600
        < 0.99
    )
    raw_squared_error = sum(
        (bad / total - true_rates[host]) ** 2
        for host, (bad, total) in host_counts.items()
    )
    assert (
        sum((row.bad_share - true_rates[row.host]) ** 2 for row in actual)
        < 0.8 * raw_squared_error
    )


def test_query_classifies_all_pages_without_python_udfs(spark):
    result_df = queries.classify_page_urls(spark, get_shared_data_dir("sf0.01"))
    expected_hosts = {
        page["page_id"]: page["url"].split("/")[2]
        for page in load_shared_rows("sf0.01", "pages")
    }
    assert sorted(row[:2] for row in result_df.collect()) == sorted(
        expected_hosts.items()
    )
    assert "Python" not in get_executed_plan(result_df)
