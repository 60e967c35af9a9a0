"""Verdicts equal those of running every rule on every URL."""

from __future__ import annotations

import re

from bondmart.llm.url_rules import PATTERN_RULES, SITE_RULES, judge_urls, pattern_rules, split_url

URLS = [
    "https://www.Example.NET/en/1", "http://example.net/de/", "http://a.net", "http://a.net/?x", "http://net/en/",
    "http://m.example.com/de/1", "http://myexample.com/de/1", "http://x.org/fr/", "http://x.org/fr", "http://x.org/FR/",
    "http://m.casino-win.example.com/en/1", "http://casino.example.com/win", "http://a.com/casino-win", "ftp://free-bets.org/fr/1",
    "mailto:x@cheap-pills.com", "", None, "://", "http://É.com/ü#a", "http://x.com/a://b", "//x.net/", "http://bigcasino-win.com/",
]


def every_rule(url: str | None) -> tuple:
    host, path = split_url(url)
    fitting = []
    for rule in SITE_RULES:
        site, _, start = rule.site.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fitting.append(rule)
    best = max(fitting, key=lambda r: len(r.site), default=None)
    pattern = next((r.expression for r in PATTERN_RULES if re.search(r.expression, (url or "").lower())), None)
    return best and best.site, pattern, best.verdict if best else "block" if pattern else "allow"


def test_verdicts(spark):
    pages = spark.createDataFrame(
        [(i, url, "x") for i, url in enumerate(URLS)] + [(None, URLS[0], None), (0, URLS[0], None)],
        "page_id long, url string, host string",
    )
    found = judge_urls(pages).collect()
    assert len(found) == len(URLS) + 2
    for row in found:
        url = URLS[row.page_id or 0]
        assert (row.host, row.path) == split_url(url)
        assert (row.rule, row.pattern, row.verdict) == every_rule(url)
    assert judge_urls(pages.limit(0)).count() == 0


def test_long_ids_beside_a_null_one(spark):
    ids = [2**60 + i for i in range(9)] + [None]
    pages = spark.createDataFrame([(i, "http://a.org/") for i in ids], "page_id long, url string")
    assert {r.page_id for r in judge_urls(pages).collect()} == set(ids)


def test_hosts_and_paths():
    assert split_url("http://A.b:80/c/d?e#f") == ("a.b:80", "/c/d")
    assert split_url("http://a?b://c/d") == ("a", "")
    assert split_url("a/b") == ("", "")


def test_kinds_of_site(spark):
    """Words count where they stand alone; made-up hosts."""
    blocked = ["http://best.poker.test/a", "http://my-viagra24.viagra.test", "https://ads.track.test/x?y", "http://a.test/wp-login.php"]
    allowed = [
        "http://essex.test/a", "http://news.test/casino-closes", "http://track.test/ads", "http://scunthorpe.test/?q=porn",
        "http://track-ads.test/", "http://a.test/login", "http://a.test/x?to=wp-login", "http://user.test/#/wp-login",
    ]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages).collect()}
    assert [verdicts[i] for i in range(len(verdicts))] == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_own_patterns(spark):
    pages = spark.createDataFrame([(1, "http://a.test/old/b"), (2, "http://b.old.test/")], "page_id long, url string")
    found = judge_urls(pages, (), pattern_rules(host_words=["old"])).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "allow", 2: "block"}
