"""URL filtering by explicit rules, falling back to host reputation estimated from labelled pages.

Bad-page rates use hierarchical beta priors: a host's prior is centred on its registered domain's rate, a domain's
on its public suffix's rate, and a suffix's on the global rate. Hosts with few labels shrink toward the prior, while
hosts with many are dominated by their own data. Implemented entirely with Spark SQL functions.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm import urls
from plyworks.llm.joins import look_up
from plyworks.runtime.workspace import materialize

ALLOW = "allow"
BLOCK = "block"

# Bounds on prior strength, in pseudo-counts of labelled pages. The minimum is used when it cannot be estimated.
_PRIOR_STRENGTH_RANGE = (2.0, 1000.0)
_LEVELS = ("suffix", "domain", "host")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def compute_host_reputations(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = urls.PUBLIC_SUFFIXES,
) -> DataFrame:
    """Aggregate outcomes (``url``, ``bad``) by ``host`` into ``n_labelled``, ``n_bad`` and a posterior.

    The posterior is a beta distribution over the bad-page rate, with mean ``bad_rate`` and effective sample size
    ``evidence``. ``lower_bound`` is the one-sided Wilson bound at the given confidence. Rows with a null ``bad``
    are unlabelled, but their hosts are still scored. Rows are not deduplicated.
    """
    is_bad = F.col("bad").cast("boolean")
    by_host = outcomes.groupBy(urls.host(F.col("url").cast("string")).alias("host"))
    host_counts = by_host.agg(
        F.count(is_bad).alias("n_labelled"), F.count_if(is_bad).alias("n_bad")
    )
    parent_cols = {
        "domain": urls.registered_domain(F.col("host"), suffixes),
        "suffix": urls.public_suffix(F.col("host"), suffixes),
    }
    counts = materialize(host_counts.withColumns(parent_cols))
    totals = [F.sum(name).alias(name) for name in ("n_labelled", "n_bad")]
    rates = counts.agg(
        F.expr(
            "(nvl(sum(n_bad), 0) + 0.5D) / (nvl(sum(n_labelled), 0) + 1) AS bad_rate"
        )
    )
    for depth, level in enumerate(_LEVELS):
        parent_key = F.xxhash64(F.lit(depth), *_LEVELS[:depth])
        groups = counts.groupBy(*_LEVELS[:depth], level).agg(*totals)
        joined = look_up(
            groups,
            rates.select(parent_key.alias("parent"), "bad_rate"),
            F.col(level),
            parent=parent_key,
        )
        rates = _add_posterior(
            materialize(joined.selectExpr("row.*", "match.bad_rate AS prior"))
        )
    lower_bound = _wilson_lower_bound(
        F.col("bad_rate"), F.col("evidence"), NormalDist().inv_cdf(confidence)
    )
    return rates.select(
        "host",
        "n_labelled",
        "n_bad",
        "bad_rate",
        "evidence",
        lower_bound.alias("lower_bound"),
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = urls.PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``lower_bound`` per page.

    The longest matching rule applies, with block rules winning ties. If none matches, ``rule`` is null and the page
    is blocked when the lower bound of its host's bad-page rate exceeds ``max_bad_rate``. URLs that are null or lack
    ``://`` map to the empty host. With no labels at all, every host has a rate of 0.5 and a much smaller lower
    bound. Duplicate rows produce duplicate results, and other columns are ignored.
    """
    url = F.col("url").cast("string")
    unlabelled = pages.select(url, F.lit(None).cast("boolean").alias("bad"))
    rates = compute_host_reputations(
        outcomes.select(url, F.col("bad").cast("boolean")).union(unlabelled),
        confidence,
        suffixes,
    )
    parsed = pages.select(
        "page_id", urls.host(url).alias("host"), urls.path(url).alias("path")
    )
    key = F.xxhash64("host")
    joined = look_up(
        parsed,
        rates.select(key.alias("host"), "bad_rate", "lower_bound"),
        F.col("page_id"),
        host=key,
    )
    rule_matches = [
        F.when(
            rule.fits(F.col("row.host"), F.col("row.path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    reputation_verdict = F.when(
        F.col("match.lower_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    decision = F.coalesce(*rule_matches, F.array(F.lit(None), reputation_verdict))
    decision_cols = decision[0].alias("rule"), decision[1].alias("verdict")
    return joined.select("row.*", *decision_cols, "match.bad_rate", "match.lower_bound")


def _add_posterior(groups: DataFrame) -> DataFrame:
    """Add each group's posterior, estimating the prior strength across all groups by the method of moments.

    In a beta-binomial model, the intra-group correlation is 1 / (strength + 1). All groups with at least two
    labelled pages are weighted equally, so one very large host cannot dominate the prior.
    """
    sum_squares = "n_bad * pow(1 - prior, 2) + (n_labelled - n_bad) * pow(prior, 2)"
    covariance = f"(pow(n_bad - n_labelled * prior, 2) - ({sum_squares})) / n_labelled / (n_labelled - 1)"
    correlation = (
        groups.filter("n_labelled > 1")
        .selectExpr(f"sum({covariance}) / sum(prior * (1 - prior))")
        .first()[0]
    )
    lower, upper = _PRIOR_STRENGTH_RANGE
    strength = (
        lower
        if correlation is None
        else max(1 / max(round(correlation, 9), 1 / (upper + 1)) - 1, lower)
    )
    alpha = F.col("n_bad") + F.col("prior") * strength
    evidence = F.col("n_labelled") + strength
    return groups.withColumns({"evidence": evidence, "bad_rate": alpha / evidence})


def _wilson_lower_bound(rate: Column, sample_size: Column, z: float) -> Column:
    margin = z * F.sqrt(sample_size * rate * (1 - rate) + z * z / 4)
    return F.greatest(
        (sample_size * rate + z * z / 2 - margin) / (sample_size + z * z), F.lit(0.0)
    )
