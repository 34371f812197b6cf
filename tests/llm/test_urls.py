import numpy as np
import pytest

from milepost.llm.urls import UrlRule, estimate_host_reputations, classify_urls
from tests.comparison import get_physical_plan
from tests.llm import corpus

# All hosts in this module are fictional.
_RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "a.com", "/de/"),
]


def _make_outcomes_df(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"https://{host}/{page}", page < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for page in range(n_pages)
    ]
    return spark.createDataFrame(rows, "url STRING, bad BOOLEAN")


def _make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id LONG, url STRING")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "http://M.Example.NET/en/a?q=/#f",
            "m.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?u=http://a.com/de/", "example.net", "", None, "allow"),
        ("http://É.planet/\n://x", "É.planet", "/\n://x", None, "allow"),
        (
            "://a.com/de/" + "x" * 100_000,
            "a.com",
            "/de/" + "x" * 100_000,
            "a.com/de/",
            "block",
        ),
    ] * 2
    pages_df = corpus.with_conflicting_columns(
        _make_pages_df(spark, [case[0] for case in cases])
    )
    classified = corpus.listed(
        classify_urls(pages_df, _make_outcomes_df(spark, {}), _RULES), "page_id"
    )
    columns = ("url", "host", "path", "rule", "verdict")
    assert [tuple(row[column] for column in columns) for row in classified] == cases
    assert corpus.preserves_conflicting_columns(classified)


def test_blocks_host_only_with_sufficient_host_or_domain_evidence(spark):
    counts = {f"h{n}.site{n % 9}.co.uk": (n % 3, 20) for n in range(45)}
    counts |= {f"h{n}.spam.co.uk": (18 + n % 3, 20) for n in range(8)}
    counts |= {"once.site1.co.uk": (1, 1), "huge.site2.co.uk": (1500, 1500)}
    expected_verdicts = {
        "http://h1.spam.co.uk/": "block",
        "http://user@new.spam.co.uk.:8080/": "block",
        "http://h1.spam.co.uk/pardoned": "allow",
        "http://once.site1.co.uk/": "allow",
        "http://huge.site2.co.uk/": "block",
        "http://new.site2.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
    }
    rules = [UrlRule("allow", "spam.co.uk", "/pardoned")]
    outcomes_df = _make_outcomes_df(spark, counts).union(
        spark.sql("SELECT 'http://192.0.2.1/', NULL")
    )
    classified_df = classify_urls(
        _make_pages_df(spark, expected_verdicts), outcomes_df, rules
    )
    assert "EvalPython" not in get_physical_plan(classified_df)
    assert {
        row.url: row.verdict for row in classified_df.collect()
    } == expected_verdicts


def test_shrinkage_reduces_error_and_lower_bounds_have_expected_coverage(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    counts = {}
    for domain, domain_mean in enumerate(rng.beta(2, 4, 60)):
        for i, rate in enumerate(
            rng.beta(15 * domain_mean, 15 * (1 - domain_mean), 15)
        ):
            host, n_pages = f"h{i}.d{domain}.org", int(rng.integers(1, 12))
            true_rates[host], counts[host] = rate, (
                int(rng.binomial(n_pages, rate)),
                n_pages,
            )
    empty_hosts_df = spark.createDataFrame([], "host STRING")
    reputations = estimate_host_reputations(
        empty_hosts_df, _make_outcomes_df(spark, counts)
    ).collect()
    raw_error = sum(
        (n_bad / n_pages - true_rates[host]) ** 2
        for host, (n_bad, n_pages) in counts.items()
    )
    assert (
        sum((row.bad_rate - true_rates[row.host]) ** 2 for row in reputations)
        < raw_error / 3
    )
    coverage = np.mean(
        [row.bad_rate_bound <= true_rates[row.host] for row in reputations]
    )
    assert coverage == pytest.approx(0.95, abs=0.03)


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(_make_pages_df(spark, []), _make_outcomes_df(spark, {})).collect()
        == []
    )
