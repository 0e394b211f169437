"""Tests for URL rules and host reputation. All URLs are synthetic."""

import numpy as np
import pytest

from chatgauge.frames import create_small_df
from chatgauge.llm import queries
from chatgauge.llm.tables import read_corpus_table
from chatgauge.llm.url_filter import (
    filter_urls,
    host_reputation,
    page_outcomes,
    estimate_prior_strength,
)
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import collect_dicts, collect_sorted_tuples

URL_RULE_CASES = {
    "http://A.Example.NET/en/1?x=/y#z": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://anexample.net/en/": ("anexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "ftp://É.example.com/de/\n://org/fr/": (
        "É.example.com",
        "/de/\n://org/fr/",
        "example.com/de/",
        "block",
    ),
    "://b.org/fr/#": ("b.org", "/fr/", "org/fr/", "allow"),
    "example.net/": ("", "", None, "allow"),
    f"http://{'a.' * 50_000}net/": ("a." * 50_000 + "net", "/", "net/", "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_urls_df(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def make_page_outcomes_df(spark, counts):
    """Build a DataFrame with one row per page from a mapping of host to (bad, good) page counts."""
    rows = [
        (f"http://{host}/", is_bad)
        for host, (n_bad, n_good) in counts.items()
        for is_bad in [True] * n_bad + [False] * n_good
    ]
    return create_small_df(spark, rows, "url string, bad boolean")


def test_applies_longest_matching_rule_with_duplicate_rows_and_conflicting_columns(
    spark,
):
    urls_df = with_conflicting_columns(
        make_urls_df(spark, [*URL_RULE_CASES, *URL_RULE_CASES]),
        ["host", "verdict", "page", "bad"],
    )
    results = collect_dicts(
        filter_urls(urls_df, make_page_outcomes_df(spark, {}), queries.URL_RULES)
    )
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in results
    } == URL_RULE_CASES
    assert [(row["page"], row["bad"]) for row in results] == [
        ("kept", "kept")
    ] * 2 * len(URL_RULE_CASES)
    assert (
        filter_urls(make_urls_df(spark, []), make_page_outcomes_df(spark, {})).collect()
        == []
    )


def test_hosts_inherit_parent_reputation_until_they_have_enough_labels(spark):
    counts = {f"h{i}.spam.co.uk": (19, 1) for i in range(9)} | {
        "fine.spam.co.uk": (0, 200)
    }
    counts |= {f"h{i}.news.co.uk": (1, 19) for i in range(9)} | {
        "unlucky.news.co.uk": (1, 0)
    }
    counts |= {"hacked.news.co.uk": (150, 10), "spam.org": (50, 0)}
    expected = {
        "http://h1.spam.co.uk/": "block",
        "http://fine.spam.co.uk/": "allow",
        "http://unlucky.news.co.uk/": "allow",
        "http://hacked.news.co.uk/": "block",
        "http://unknown.example/": "allow",
        "http://spam.org/": "block",
        "http://spam.org/fr/": "allow",
    }
    result_df = filter_urls(
        make_urls_df(spark, expected),
        make_page_outcomes_df(spark, counts),
        queries.URL_RULES,
    )
    assert dict(collect_sorted_tuples(result_df, "url", "verdict")) == expected


def test_blocks_unseen_host_in_low_reputation_domain(spark):
    counts = {
        f"h{i}.{name}.com": page_counts
        for i in range(9)
        for name, page_counts in (("spam", (19, 1)), ("news", (1, 19)))
    }
    result_df = filter_urls(
        make_urls_df(spark, ["http://new.news.com/", "http://new.spam.com/"]),
        make_page_outcomes_df(spark, counts),
    )
    assert [
        verdict for _, verdict in collect_sorted_tuples(result_df, "url", "verdict")
    ] == ["allow", "block"]


def test_posteriors_and_host_hierarchy_match_hand_computed_values(spark):
    expected_hierarchy = {
        "a.b.co.uk": ("b.co.uk", "co.uk"),
        "me@www.c.org.:8080": ("c.org", "org"),
        "localhost": ("localhost", "localhost"),
        "192.0.2.1:80": ("192.0.2.1", ""),
    }
    unlabelled_df = create_small_df(
        spark,
        [(f"http://{host}", None) for host in expected_hierarchy],
        "url string, bad boolean",
    )
    reputation_df = host_reputation(
        make_page_outcomes_df(spark, {"a.b.co.uk": (3, 1)}).union(unlabelled_df)
    )
    rows_by_host = {row["host"]: row for row in collect_dicts(reputation_df)}
    assert {
        host: (row["domain"], row["suffix"]) for host, row in rows_by_host.items()
    } == expected_hierarchy
    posterior_mean = 4 / 6
    assert rows_by_host["localhost"]["bad_share"] == pytest.approx(posterior_mean)
    for _ in ("suffix", "domain", "host"):
        posterior_mean = (3 + 10 * posterior_mean) / 14
    assert rows_by_host["a.b.co.uk"]["bad_share"] == pytest.approx(posterior_mean)
    samples = np.random.default_rng(0).beta(
        14 * posterior_mean, 14 * (1 - posterior_mean), 100_000
    )
    assert rows_by_host["a.b.co.uk"]["bad_share_bound"] == pytest.approx(
        np.quantile(samples, 0.05), abs=0.03
    )


def test_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(0)
    parent_ids = np.arange(6000) % 3
    sample_sizes = rng.integers(1, 60, 6000)
    prior_means = np.array([0.1, 0.4, 0.8])[parent_ids]
    bad_counts = rng.binomial(
        sample_sizes, rng.beta(25 * prior_means, 25 * (1 - prior_means))
    )
    counts_df = create_small_df(
        spark,
        np.column_stack([parent_ids, sample_sizes, bad_counts]).tolist(),
        "parent int, labelled long, bad long",
    )
    assert estimate_prior_strength(counts_df, ["parent"]) == pytest.approx(25, rel=0.12)


def test_pages_inherit_labels_from_documents_matching_article_text(spark):
    docs_df = make_documents_df(
        spark,
        [(1, 'a < b & "c"\nd'), (2, "good"), (3, "good"), (4, None), (5, "unlabelled")],
    )
    label_rows = [(1, 1, 0), (1, None, 1), (2, 1, None), (3, None, None), (4, 0, 1)]
    labels_df = create_small_df(
        spark, label_rows, "doc_id bigint, quality int, toxic int"
    )
    articles = {
        "toxic": "<h1>x</h1><p>a &lt; b &amp; &quot;c&quot;<br>d</p>",
        "good": "good",
    }
    articles |= {"unknown": "unlabelled", "empty": ""}
    page_rows = [
        (url, f"<nav>n</nav><article>{body}</article>")
        for url, body in articles.items()
    ]
    outcomes_df = page_outcomes(
        create_small_df(spark, [*page_rows, ("null", None)], "url string, html string"),
        docs_df,
        labels_df,
    )
    assert collect_sorted_tuples(outcomes_df, "*") == [("good", False), ("toxic", True)]


def test_report_has_sufficient_label_coverage_and_no_python_udfs(spark, data_dir):
    tables = [
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    ]
    assert page_outcomes(*tables).count() > tables[0].count() / 4
    report_df = queries.url_verdicts(spark, data_dir)
    assert collect_sorted_tuples(report_df, "page_id") == collect_sorted_tuples(
        tables[0], "page_id"
    )
    expected_verdicts = {
        (rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES
    }
    assert (
        set(
            collect_sorted_tuples(
                report_df.filter("rule IS NOT NULL"), "rule", "verdict"
            )
        )
        == expected_verdicts
    )
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
