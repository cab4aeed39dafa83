"""Tests for URL rule precedence and hierarchical reputation shrinkage (host, domain, suffix). All hosts are fictitious."""

import random

import numpy as np
import pytest

from sensorgrid.llm.corpus import read_table
from sensorgrid.llm.reports import url_verdicts
from sensorgrid.llm.url_filter import compute_host_reputation, classify_urls
from tests.support.compare import create_df, rows

OUTCOMES_SCHEMA = "url string, bad boolean"


def outcomes(spark, counts):
    pages = [
        (f"http://{host}/", n < n_bad)
        for host, (n_bad, n_total) in counts.items()
        for n in range(n_total)
    ]
    return create_df(spark, OUTCOMES_SCHEMA, pages)


def collect_verdicts(spark, urls, outcomes_df, rules):
    verdicts_df = classify_urls(
        create_df(spark, "page_id long, url string", list(enumerate(urls))),
        outcomes_df,
        rules,
    )
    return [row[1:] for row in rows(verdicts_df, "page_id", "rule", "verdict")]


def test_reputation_is_pooled_by_domain_and_single_bad_page_does_not_block_host(spark):
    counts = {f"{sub}.site{n}.test": (2, 40) for n in range(20) for sub in "ab"}
    counts |= {
        f"{sub}.{domain}": (38, 40)
        for sub in "abc"
        for domain in ("spam.test", "spam.co.uk")
    }
    counts |= {
        "unlucky.site1.test": (1, 1),
        "a.fine.co.uk": (2, 40),
        "10.0.0.1": (40, 40),
    }
    expected = {
        "http://a.spam.test/": (None, "block"),
        "http://user@NEW.spam.test.:8080/": (None, "block"),
        "http://new.spam.co.uk/": (None, "block"),
        "http://10.0.0.1/": (None, "block"),
        "http://a.spam.test/good/1": ("spam.test/good/", "allow"),
        "http://new.co.uk/": (None, "allow"),
        "http://11.0.0.1/": (None, "allow"),
        "http://unlucky.site1.test/": (None, "allow"),
        "http://a.site2.test/": ("site2.test/", "block"),
        None: (None, "allow"),
    }
    rules = {"spam.test/good/": "allow", "site2.test/": "block"}
    assert collect_verdicts(spark, expected, outcomes(spark, counts), rules) == list(
        expected.values()
    )


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng, true_rates = random.Random(1), {}
    for domain in range(100):
        mean = rng.betavariate(2, 5)
        true_rates |= {
            f"h{n}.d{domain}.test": rng.betavariate(30 * mean, 30 * (1 - mean))
            for n in range(6)
        }
    counts = {
        host: (sum(rng.random() < rate for _ in range(8)), 8)
        for host, rate in true_rates.items()
    }
    reputation = compute_host_reputation(
        create_df(spark, "host string", []), outcomes(spark, counts)
    ).toPandas()
    expected = reputation["host"].map(true_rates)
    raw_rates = reputation["host"].map(lambda host: counts[host][0] / 8)
    assert np.mean((reputation["bad_share"] - expected) ** 2) < 0.5 * np.mean(
        (raw_rates - expected) ** 2
    )
    assert 0.85 < np.mean(reputation["bad_share_bound"] <= expected) < 0.99


def test_only_rules_block_without_outcomes_and_longer_host_breaks_ties(spark):
    rules = {"a.test/": "block", "test/xy": "allow"}
    urls = [
        "http://a.test/xy",
        "http://b.test/xy",
        "http://" + "a." * 100_000 + "test/",
        "http://b.test/",
    ]
    assert collect_verdicts(
        spark, urls, create_df(spark, OUTCOMES_SCHEMA, [(None, None)]), rules
    ) == [
        ("a.test/", "block"),
        ("test/xy", "allow"),
        ("a.test/", "block"),
        (None, "allow"),
    ]
    with pytest.raises(ValueError, match="host followed by a path"):
        collect_verdicts(
            spark, urls, create_df(spark, OUTCOMES_SCHEMA, []), {"test": "block"}
        )


def test_pages_inherit_document_labels(spark, realistic_corpus):
    n_labelled = sum(
        dict(rows(url_verdicts(spark, realistic_corpus), "host", "n_labelled")).values()
    )
    assert 0.3 < n_labelled / read_table(spark, realistic_corpus, "pages").count() < 0.6


def test_domains_under_second_level_public_suffix_do_not_share_reputation(spark):
    def make_pages(host, is_bad):
        return [(f"http://{sub}.{host}/{n}", is_bad) for sub in "ab" for n in range(20)]

    labelled_pages = make_pages("spam.com.sg", True) + [
        page for n in range(20) for page in make_pages(f"site{n}.org", False)
    ]
    hosts_df = create_df(spark, "host string", [("new.spam.com.sg",), ("shop.com.sg",)])
    outcomes_df = create_df(spark, "url string, bad boolean", labelled_pages)
    bounds = dict(
        rows(compute_host_reputation(hosts_df, outcomes_df), "host", "bad_share_bound")
    )
    assert bounds["shop.com.sg"] < 0.5 < bounds["new.spam.com.sg"]
