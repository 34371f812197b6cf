"""URL filtering with explicit allow/block rules, falling back to learned host reputations.

Hierarchical beta-binomial priors shrink each host's bad-page rate towards its registered domain's,
each domain's towards its suffix's, and each suffix's towards the global rate. Prior strength is
estimated from the variance between siblings (empirical Bayes, by the method of moments). Only
built-in Spark functions are used, and pages are aggregated to per-host counts before any shuffle.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    try_divide,
    when,
)

from milepost.llm.columns import ascii_lower, nest_row, unnest_row
from milepost.operators.joins import lookup_join
from milepost.scratch import materialize

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = frozenset(
    "ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn "
    "com.mx com.tr com.tw edu.au gov.au gov.uk ne.jp net.au or.jp org.au org.uk".split()
)
_HOST_LEVELS = ("host", "domain", "suffix", "web")
# Prior strength bounds, in pages. The default applies when no two siblings have labelled pages.
_MIN_STRENGTH = 1.0
_DEFAULT_STRENGTH = 10.0
_MAX_STRENGTH = 1000.0


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Only A to Z are lowercased. Returns an empty string if there is no host.
    """
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add an allow or block ``verdict`` to each row of ``pages`` based on its ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    a page is blocked when its host's bad-page rate exceeds ``max_bad_rate`` at the given
    confidence, as computed from ``outcomes`` by ``estimate_host_reputations``. Also adds ``host``,
    ``path``, ``rule`` (null if none matches), ``bad_rate`` and ``bad_rate_bound``. URLs without a
    host are grouped under the empty string.
    """
    parsed = nest_row(
        pages, url_host("url").alias("host"), url_path("url").alias("path")
    )
    reputations = estimate_host_reputations(
        parsed.select("host"), outcomes, confidence, suffixes
    )
    rule_matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    classified = (
        lookup_join(parsed, materialize(reputations), ["host"])
        .withColumn("rule", coalesce(*rule_matches, lit(None).cast("array<string>")))
        .withColumns(
            {
                "rule": col("rule")[0],
                "verdict": coalesce(col("rule")[1], reputation_verdict),
            }
        )
    )
    return unnest_row(
        classified, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def estimate_host_reputations(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior ``bad_rate`` and its lower bound for each ``host`` in either input.

    ``outcomes`` has a ``url`` and a boolean ``bad`` per labelled page. Duplicate rows are counted,
    and null labels are ignored. A host without outcomes falls back to its domain's rate, then its
    suffix's. With no outcomes at all, every rate is 0. ``bad_rate_bound`` is the posterior quantile
    at 1 - ``confidence``, approximated from the mean, standard deviation and skewness with a
    Cornish-Fisher expansion.
    """
    labelled = outcomes.select(
        url_host("url").alias("host"), col("bad").cast("boolean")
    )
    counts = (
        labelled.unionByName(hosts.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(count("bad").cast("double").alias("pages"), count_if("bad").alias("bad"))
    )
    posterior = _estimate_posterior_rates(
        _with_ancestors(counts, suffixes), _HOST_LEVELS
    )
    rate, weight = col("rate"), col("weight")
    z = NormalDist().inv_cdf(1 - confidence)
    stddev = sqrt(rate * (1 - rate) / (weight + 1))
    skew_correction = (z * z - 1) * (1 - 2 * rate) / (3 * (weight + 2))
    # The expansion is invalid for alpha < 1, where the beta density diverges at 0.
    lower_bound = when(
        rate * weight >= 1, rate + z * stddev + skew_correction
    ).otherwise(0.0)
    clipped = greatest(lit(0.0), least(lower_bound, lit(1.0)))
    return posterior.select(
        "host", rate.alias("bad_rate"), clipped.alias("bad_rate_bound")
    )


def _with_ancestors(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add each host's parent levels, ignoring userinfo, port and any trailing dot.

    An IP address is treated as its own domain.
    """
    hostname = regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    tld, last_two, last_three = (
        substring_index(hostname, ".", -n_labels) for n_labels in (1, 2, 3)
    )
    is_compound = last_two.isin(sorted(suffixes))
    return hosts.withColumns(
        {
            "domain": when(is_ip_address, hostname)
            .when(is_compound, last_three)
            .otherwise(last_two),
            "suffix": when(is_ip_address, "[address]")
            .when(is_compound, last_two)
            .otherwise(tld),
            "web": lit(""),
        }
    )


def _estimate_posterior_rates(counts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Estimate the posterior ``rate`` and ``weight`` (in pages) for each key of the first level.

    Counts are discounted to their effective sample size before rolling up to the parent, so a host
    with a third of all pages influences its domain no more than any other well-sampled host.
    """
    level, *parent_levels = levels
    n_pages, n_bad = col("pages"), col("bad")
    if not parent_levels:
        return counts.select(
            level, coalesce(try_divide(n_bad, n_pages), lit(0)).alias("rate")
        )
    counts = materialize(counts)
    prior_strength = _estimate_prior_strength(counts, parent_levels[0])
    discount = (prior_strength + 1) / (prior_strength + greatest(n_pages, lit(1)))
    parent_counts = counts.groupBy(*parent_levels).agg(
        F.sum(n_pages * discount).alias("pages"), F.sum(n_bad * discount).alias("bad")
    )
    return lookup_join(
        counts,
        _estimate_posterior_rates(parent_counts, parent_levels),
        parent_levels[:1],
    ).select(
        level,
        ((prior_strength * col("rate") + n_bad) / (prior_strength + n_pages)).alias(
            "rate"
        ),
        (prior_strength + n_pages).alias("weight"),
    )


def _estimate_prior_strength(counts: DataFrame, parent_level: str) -> float:
    """Estimate prior strength (alpha + beta) from the variance of sibling rates within each parent.

    A sibling's weight saturates as its page count grows, so no large sibling dominates the
    estimate. See Kleinman, "Proportions with Extraneous Variance" (1973).
    """
    n_pages = col("pages")
    observed_rate = col("bad") / n_pages
    weight = n_pages / (n_pages + _DEFAULT_STRENGTH)
    mean_rate = F.sum(weight * observed_rate) / F.sum(weight)
    sum_of_squares = F.sum(weight * observed_rate**2) - F.sum(weight) * mean_rate**2

    def expected_sum_of_squares(variance_fraction: Column) -> Column:
        weighted = weight * variance_fraction
        return (
            mean_rate
            * (1 - mean_rate)
            * (F.sum(weighted) - F.sum(weight * weighted) / F.sum(weight))
        )

    excess, max_excess = (
        counts.where(n_pages > 0)
        .groupBy(parent_level)
        .agg(
            (sum_of_squares - expected_sum_of_squares(1 / n_pages)).alias("excess"),
            expected_sum_of_squares(1 - 1 / n_pages).alias("most"),
        )
        .agg(F.sum("excess"), F.sum("most"))
        .first()
    )
    if max_excess is None or max_excess < 1e-9:
        return _DEFAULT_STRENGTH
    correlation = max(excess / max_excess, 1 / (_MAX_STRENGTH + 1))
    return max(1 / correlation - 1, _MIN_STRENGTH)
