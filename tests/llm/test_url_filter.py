"""Tests for URL filtering: rules take precedence, with host reputation as the fallback."""

import random
from urllib.parse import urlsplit

import numpy as np

from linkloom.llm import queries
from linkloom.llm.url_filter import (
    compute_host_reputation,
    classify_urls,
    create_rules_df,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
URL_RULE_CASES = {
    "https://Shop.COM/a?b#c": ("shop.com", "/a", "com/", "allow"),
    "http://example.com/en/x": ("example.com", "/en/x", "example.com/en/", "block"),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "x://m.www.example.com/en/1": (
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?x=/en/": ("example.com", "", None, "allow"),
    "http://É.net/fr/\nb://c": ("É.net", "/fr/\nb://c", "net/fr/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    f"http://{'a.' * 5_000}net/es/": (f"{'a.' * 5_000}net", "/es/", "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(URL_RULE_CASES)]
    rows += [rows[1], (None, rows[0][1], "")]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    classified_df = classify_urls(
        pages_df, create_rules_df(spark, queries.URL_RULES), iterations=1
    )
    expected = [(page_id, *URL_RULE_CASES[url]) for page_id, url, _ in rows]
    assert_same_rows(classified_df.drop("trust", "distrust"), expected)


def test_blocks_hosts_linking_to_blocked_hosts_unless_trusted(spark):
    html_by_host = {
        "good": '<a href="https://news.org/">',
        "news": "<A class=x HREF='//BAD2.org/story'>",
        "farm": '<a href="http://bad1.org">',
        "feeder": '<a href=http://farm.org/x> <a href="/local">',
        "bad1": '<a href="http://victim.org/">',
        "bad2": "",
        "victim": '<img src="http://bad1.org/a.png"> <a data-href="http://bad1.org/">',
    }
    rows = [
        (n, f"http://{name}.org/", html)
        for n, (name, html) in enumerate(html_by_host.items())
    ]
    rules = [
        ("allow", "good.org", "/"),
        ("block", "bad1.org", "/"),
        ("block", "BAD2.org", ""),
    ]
    rules += [("allow", "bad1.org", "/")]
    classified_df = classify_urls(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        create_rules_df(spark, rules),
        iterations=4,
    )
    blocked_hosts = {
        row.host for row in classified_df.filter("verdict = 'block'").collect()
    }
    assert blocked_hosts == {"bad1.org", "bad2.org", "farm.org", "feeder.org"}


def test_reputation_matches_matrix_iteration(spark, any_skew):
    rng = random.Random(1)
    links = {tuple(rng.sample(range(30), 2)) for _ in range(50)} | {
        (0, n) for n in range(1, 30)
    }
    seeds = np.zeros((30, 2))
    seeds[:6] = np.random.default_rng(1).random((6, 2))
    matrix = np.zeros((30, 30))
    matrix[tuple(zip(*links))] = 1
    forward, backward = (
        (m / np.maximum(m.sum(axis=1), 1)[:, None]).T for m in (matrix, matrix.T)
    )
    scores = seeds
    for _ in range(5):
        scores = seeds + 0.85 * np.column_stack(
            [forward @ scores[:, 0], backward @ scores[:, 1]]
        )
    reputation_df = compute_host_reputation(
        spark.createDataFrame(
            [(str(a), str(b)) for a, b in links], "src string, dst string"
        ),
        spark.createDataFrame(
            [(str(n), *seeds[n].tolist()) for n in range(6)],
            ["id", "trust", "distrust"],
        ),
        iterations=5,
    )
    assert_same_rows(reputation_df, [(str(n), *scores[n].tolist()) for n in range(30)])


def test_handles_empty_pages_and_rules(spark):
    pages_df = spark.createDataFrame([(1, "http://a.org/", None)], PAGES_SCHEMA)
    rules_df = create_rules_df(spark, queries.URL_RULES)
    assert classify_urls(pages_df.limit(0), rules_df, iterations=1).count() == 0
    classified_df = classify_urls(pages_df, create_rules_df(spark, []), iterations=1)
    assert_same_rows(classified_df, [(1, "a.org", "/", None, "allow", 0.0, 0.0)])


def test_query_applies_rules_to_every_page(spark, small_dir):
    rows_by_page_id = {
        row.page_id: row for row in queries.url_filter(spark, small_dir).collect()
    }
    for page in queries.read_table(spark, small_dir, "pages").collect():
        url, row = urlsplit(page.url), rows_by_page_id.pop(page.page_id)
        matching_rules = {
            host + path: verdict
            for verdict, host, path in queries.URL_RULES
            if f".{url.hostname}".endswith(f".{host}") and url.path.startswith(path)
        }
        rule = max(matching_rules, key=len, default=None)
        fallback_verdict = "block" if row.distrust > max(row.trust, 0.5) else "allow"
        assert row[1:5] == (
            url.hostname,
            url.path,
            rule,
            matching_rules.get(rule, fallback_verdict),
        )
    assert not rows_by_page_id
