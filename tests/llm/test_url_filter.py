"""Rules on addresses against plain Python, and the trees on addresses held out from training."""

from __future__ import annotations

import pytest

from martwright.llm import url_filter

# Addresses made up for the tests.
URLS = [
    "https://example.com/en/1", "http://www.example.com/en/", "https://a.www.example.com/en/x?y=/z", "https://Example.COM/de",
    "https://notexample.com/en/1", "https://shop.net/es/1", "https://shop.net/en/1", "https://shop.net/ES/1", "https://net/fr/",
    "https://example.com", "https://example.com?x=/en/", "https://example.com#/en/", "mailto:someone", "", None, "://", "x://y://com/",
    "https://com/en/", "https://a.b.c.d.com/", "https://example.com/en/1", "https://example.com:80/en/",
]


def decided(url: str | None, rules: list[tuple[str, str]]) -> tuple[str, str, str | None, str | None]:
    """Host, path, rule and its verdict."""
    _, _, rest = (url or "").partition("://")
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fitting = []
    for verdict, rule in rules:
        name, slash, below = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + below):
            fitting.append((len(rule), rule, verdict))
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.UrlModel(url_filter.verdict_table(spark, url_filter.LABELLED_URLS, "url"))


def test_the_longest_rule_decides(spark, model):
    rules = [tuple(line.split(" ")) for line in url_filter.RULES.split("\n") if line]
    pages = spark.createDataFrame([(k, url, "old") for k, url in enumerate(URLS)], "k int, url string, host string")
    table = url_filter.verdict_table(spark, url_filter.RULES, "rule")
    found = url_filter.judge_urls(pages, table, model)
    assert found.columns == ["k", "url", "host", "path", "rule", "verdict"]
    rows = {r.k: r for r in found.collect()}
    assert len(rows) == len(URLS)
    for k, url in enumerate(URLS):
        host, path, rule, verdict = decided(url, rules)
        assert (rows[k].host, rows[k].path, rows[k].rule) == (host, path, rule), url
        assert rows[k].verdict == verdict if verdict else rows[k].verdict in ("allow", "block")
    assert {rows[k].verdict for k in (12, 13, 14, 15)} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), table, model).collect() == []
    assert {r.rule for r in url_filter.judge_urls(pages, table.limit(0), model).collect()} == {None}


def test_trees_judge_addresses_they_have_not_seen(spark, model):
    good = [
        "https://www.observatory.example.org/en/7", "http://bakers.example.net/bread/rye.html", "https://m.sailing.example.org/de/512#top",
        "https://blog.carpenter.example.net/2020/11/oak-table", "https://lakes.example.org/fr/9?page=2&ref=x", "https://rivers.example.com/",
    ]
    bad = [
        "https://mega-jackpot-77.example.org/en/7", "http://instant-cash-now.example.net/apply?id=88213&src=7&z=1",
        "https://www.pills-online-4u.example.com/de/512", "https://m.track-ads-9.example.org/c?u=99182731&v=11",
    ]
    pages = spark.createDataFrame([(url, "allow") for url in good] + [(url, "block") for url in bad], "url string, expected string")
    found = url_filter.judge_urls(pages, url_filter.verdict_table(spark, url_filter.RULES, "rule").limit(0), model)
    assert [r.url for r in found.filter("verdict != expected").collect()] == []


def test_training_without_blocked_addresses(spark):
    labelled = spark.createDataFrame([("allow", "https://a.example.com/")] * 3, "verdict string, url string")
    pages = spark.createDataFrame([("https://b-c.example.net/1",)], "url string")
    rules = url_filter.verdict_table(spark, url_filter.RULES, "rule")
    assert url_filter.judge_urls(pages, rules, url_filter.UrlModel(labelled)).first().verdict == "allow"
