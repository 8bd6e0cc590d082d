"""Tests for URL rule precedence and the PageRank-based host reputation fallback."""

import random

import numpy as np
import pytest

from sitesync.llm.queries import URL_RULES
from sitesync.llm.url_filter import (
    Propagation,
    UrlRule,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.corpus import to_multiset, create_test_df

PAGE_SCHEMA = "page_id bigint, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://example.org/es/1?a=/b",
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "HTTP://A.Example.ORG/en/19#x",
            "a.example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://com/de/", "example.org", "", None, "allow"),
        ("x://É.com/de/\na", "É.com", "/de/\na", "com/de/", "block"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = create_test_df(spark, [(None, url, None) for url, *_ in cases], PAGE_SCHEMA)
    classified_df = classify_urls(pages, URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert to_multiset(classified_df.collect()) == to_multiset(
        case[1:] for case in cases
    )


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    html_by_site = {
        "good": '<a href="https://news.test/">',
        "news": "<a class=x HREF=//bad.test>",
        "bad": '<a href="http://victim.test/">',
        "shill": "filler " * 200_000 + "<A href='HTTP://BAD.test/buy'>",
        "friend": '<a href="http://shill.test"><a href="/local"><a href="http://friend.test">',
        "victim": "",
        "bystander": 'http://bad.test <a data-href="http://bad.test">',
        "free-casino": None,
        "roads": None,
    }
    rows = [
        (page_id, f"http://{site}.test/", html_by_site[site])
        for page_id, site in enumerate(html_by_site)
    ]
    rules = [UrlRule("allow", "good.test"), UrlRule("block", "bad.test")]
    blocked_df = classify_urls(create_test_df(spark, rows, PAGE_SCHEMA), rules).filter(
        "verdict = 'block'"
    )
    hosts = sorted(row.host for row in blocked_df.collect())
    assert hosts == ["bad.test", "free-casino.test", "friend.test", "shill.test"]


def test_unlinked_seed_hosts_do_not_affect_verdicts(spark):
    html_by_site = {
        "friend": '<a href="//shill.test">',
        "shill": '<a href="//bad.test">',
        "bad": "",
    }
    linked_rows = [
        (1, f"http://{site}.test/", html) for site, html in html_by_site.items()
    ]
    unlinked_rows = [(2, f"http://{i}.bad.test/", "") for i in range(1000)]
    for rows in (linked_rows, linked_rows + unlinked_rows):
        classified_df = classify_urls(
            create_test_df(spark, rows, PAGE_SCHEMA), [UrlRule("block", "bad.test")]
        )
        assert [
            row.verdict for row in classified_df.filter("page_id = 1").collect()
        ] == ["block"] * 3


def test_distrust_propagates_through_long_link_chain(spark):
    links = spark.createDataFrame(
        [(str(n + 1), str(n)) for n in range(21)], ["src", "dst"]
    )
    seeds = spark.createDataFrame([("0", 0.0, 1.0)], ["host", "trust", "distrust"])
    distrust_by_host = dict(
        compute_host_reputation(links, seeds).select("host", "distrust").collect()
    )
    assert distrust_by_host == pytest.approx(
        {str(n): 0.15 * 0.85**n for n in range(22)}
    )


def test_reputation_matches_dense_pagerank(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(20), rng.choice([0, rng.randrange(25)])) for _ in range(70)]
    adjacency = np.zeros((25, 25))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)

    def pagerank(matrix, seed):
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return sum(
            0.15 * np.linalg.matrix_power(transition, hops)[seed] for hops in range(5)
        )

    links = spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges], "src string, dst string"
    )
    seeds = spark.createDataFrame(
        [("1", 1.0, 0.0), ("0", 0.0, 1.0)], ["host", "trust", "distrust"]
    )
    actual = np.zeros((2, 25))
    for host, *scores in compute_host_reputation(
        links, seeds, Propagation(max_hops=4)
    ).collect():
        actual[:, int(host)] = scores
    assert actual == pytest.approx(
        np.array([pagerank(adjacency, 1), pagerank(adjacency.T, 0)])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            create_test_df(spark, [], PAGE_SCHEMA), [], suspect_words=[]
        ).collect()
        == []
    )
