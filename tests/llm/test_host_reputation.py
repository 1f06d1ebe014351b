"""Tests for URL classification by rules and host reputation. All hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plyworks.llm import urls
from plyworks.llm.host_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    compute_host_reputations,
    classify_urls,
)
from plyworks.llm.page_outcomes import label_pages
from tests.compare import assert_same_rows
from tests.llm.corpus import make_dataframe


def make_outcomes_df(spark, **host_counts: tuple[int, int]):
    rows = [
        (f"http://{host}/{n}", n < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for n in range(n_pages)
    ]
    return spark.createDataFrame(rows, "url string, bad boolean").coalesce(1)


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = [
        ("a.b.co.uk", "b.co.uk", "co.uk"),
        ("me@x.y.org.:80", "y.org", "org"),
        ("10.0.0.1", "10.0.0.1", ""),
    ]
    expected += [
        ("localhost", "localhost", "localhost"),
        ("", "", ""),
        ("disco.uk", "disco.uk", "uk"),
    ]
    hosts_df = spark.createDataFrame([row[:1] for row in expected], "host string")
    host = F.col("host")
    assert_same_rows(
        hosts_df.select(host, urls.registered_domain(host), urls.public_suffix(host)),
        expected,
    )


def test_hierarchical_posteriors_match_manual_calculation(spark):
    """All-bad and all-good groups are perfectly correlated, so every prior has the minimum strength of two pages."""
    reputations = {
        row.host: row
        for row in compute_host_reputations(
            make_outcomes_df(spark, **{"a.x": (1, 1), "b.y": (0, 1)})
        ).collect()
    }
    suffix_rate = (1 + 2 * 0.5) / 3
    domain_rate = (1 + 2 * suffix_rate) / 3
    assert (reputations["a.x"].bad_rate, reputations["a.x"].evidence) == pytest.approx(
        ((1 + 2 * domain_rate) / 3, 3)
    )
    assert reputations["b.y"].bad_rate == pytest.approx(1 - reputations["a.x"].bad_rate)


def test_lower_bound_approximates_posterior_quantile(spark):
    for row in compute_host_reputations(
        make_outcomes_df(spark, **{"a.d.org": (45, 60), "b.d.org": (30, 300)})
    ).collect():
        samples = np.random.default_rng(0).beta(
            row.bad_rate * row.evidence, (1 - row.bad_rate) * row.evidence, 10**5
        )
        assert row.lower_bound == pytest.approx(np.quantile(samples, 0.05), abs=0.01)


def test_sparse_hosts_shrink_to_domain_prior_and_rules_take_precedence(spark):
    host_counts = {
        f"h{n}.{domain}.org": (n_bad, 20)
        for domain, n_bad in [("dire", 19), ("fine", 1)]
        for n in range(5)
    }
    rules = [
        UrlRule(ALLOW, "h1.dire.org"),
        UrlRule(ALLOW, "fine.org", "/x"),
        UrlRule(BLOCK, "fine.org", "/x"),
    ]
    cases = [
        (1, "http://h0.dire.org/", None, BLOCK),
        (1, "http://h0.dire.org/", None, BLOCK),
        (2, "http://unseen.dire.org/", None, BLOCK),
        (3, "http://unlucky.fine.org/", None, ALLOW),
        (4, "http://H1.dire.org/", "h1.dire.org/", ALLOW),
        (5, "http://h0.fine.org/xyz", "fine.org/x", BLOCK),
        (None, None, None, ALLOW),
    ]
    pages_df = make_dataframe(spark, "pages", [case[:2] for case in cases])
    classified_df = classify_urls(
        pages_df,
        make_outcomes_df(spark, **host_counts, **{"unlucky.fine.org": (1, 1)}),
        rules,
    )
    assert_same_rows(
        classified_df.select("page_id", "rule", "verdict"),
        [(case[0], *case[2:]) for case in cases],
    )


def test_page_inherits_label_from_matching_document(spark):
    render_html = "<nav>Menu</nav><article><h1>Title</h1><p>{}</article>".format
    texts = ["Fish &amp; <b>chips", "Rude", "Unlabelled", ""]
    pages = [
        (n, f"http://a.org/{n}", render_html(text)) for n, text in enumerate(texts)
    ]
    pages += [(7, "http://best-casino.org/", None), (8, "http://roads.org/", None)]
    labelled_df = label_pages(
        make_dataframe(spark, "pages", pages),
        make_dataframe(
            spark, "documents", [(1, "Fish &\nchips"), (2, "Rude"), (3, ""), (4, None)]
        ),
        make_dataframe(
            spark, "labels", [(1, 1, 0), (2, None, 1), (3, 0, 0), (4, 0, 0)]
        ),
    )
    assert_same_rows(
        labelled_df,
        zip((row[1] for row in pages), [False, True, None, None, True, None]),
    )
