"""Filtering URLs by many pattern rules.

Each pattern is filed under the literal token in it that is rarest among the URLs. A URL's
own tokens fetch the few rules that could fit it, and only those run their expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")


class SiteRule(NamedTuple):
    """Holds for a host with its subdomains, for paths that begin with the rule's."""

    site: str
    verdict: str


class PatternRule(NamedTuple):
    """``expression`` is searched in the lower-case URL; a match needs all of ``literals``."""

    expression: str
    literals: tuple[str, ...]


SITE_RULES = (
    SiteRule("net/", "block"),
    SiteRule("example.net/en/", "allow"),
    SiteRule("example.com/de/", "block"),
    SiteRule("org/fr/", "allow"),
)

#: What tells the sites and pages that a text corpus leaves out: single words and phrases in
#: host names, and phrases in paths.
HOST_WORDS = (
    "adult escort escorts hentai milf nude nudes porn porno sex xxx "
    "baccarat bets betting bingo blackjack bookmaker casino casinos gambling jackpot poker roulette slots "
    "cialis levitra pharmacy pills viagra xanax "
    "adserver adservice adsystem doubleclick popunder spam "
    "crack cracked keygen torrent torrents warez"
).split()
HOST_PHRASES = ("ads track", "ad click", "click track", "payday loans", "free followers", "replica watches", "live cams")
PATH_PHRASES = ("wp admin", "wp login", "add to cart", "cgi bin", "forgot password", "reset password")


def pattern_rules(
    host_words: Iterable[str] = (), host_phrases: Iterable[str] = (), path_phrases: Iterable[str] = ()
) -> tuple[PatternRule, ...]:
    """Rules for whole words, apart from each other by anything but letters and digits."""
    edge, gap = r"(?<![a-z0-9]){}(?![a-z0-9])", "[^a-z0-9/?#]+"
    places = [(r"://[^/?#]*", (*host_words, *host_phrases)), (r"://[^/?#]*/[^?#]*", path_phrases)]
    return tuple(
        PatternRule(start + edge.format(gap.join(phrase.split())), tuple(phrase.split()))
        for start, phrases in places
        for phrase in phrases
    )


PATTERN_RULES = pattern_rules(HOST_WORDS, HOST_PHRASES, PATH_PHRASES)

JUDGED = "page_id long, host string, path string, rule string, pattern string, verdict string"


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A to Z in lower case, and path; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return host.encode().lower().decode(), path


def token_counts(urls: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many URLs each of ``tokens`` occurs; as many rows as there are tokens at most."""
    found = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit(f"({TOKEN.pattern})"))))
    rows = urls.select(found.alias("token")).where(F.col("token").isin(sorted(tokens)))
    return dict(map(tuple, rows.groupBy("token").count().collect()))


def judge_urls(
    pages: DataFrame,
    site_rules: tuple[SiteRule, ...] = SITE_RULES,
    patterns: tuple[PatternRule, ...] = PATTERN_RULES,
) -> DataFrame:
    """A verdict for the URL of every row of ``pages``, which needs ``page_id`` and ``url``.

    The longest fitting site rule decides. Without one, a URL is blocked if a pattern fits
    and allowed otherwise; ``pattern`` names the first that does. A null URL, or one without
    ``://``, has an empty host and path and is allowed. Repeated rows are judged alike, null
    ids stay null, and an empty table gives no rows.
    """
    sites = defaultdict(list)
    for rule in site_rules:
        site, slash, path = rule.site.partition("/")
        sites[site].append((slash + path, rule))
    sites = dict(sites)
    literals = {token for rule in patterns for token in rule.literals}
    counts = token_counts(pages, literals) if literals else {}
    filed = defaultdict(list)
    for place, rule in enumerate(patterns):
        rarest = min(rule.literals, key=lambda token: (counts.get(token, 0), token))
        filed[rarest].append((place, rule.expression))
    filed = dict(filed)

    def site_rule(host: str, path: str) -> SiteRule | None:
        labels = host.split(".")
        domains = (".".join(labels[i:]) for i in range(len(labels)))
        known = (pair for domain in domains for pair in sites.get(domain, ()))
        fitting = [rule for start, rule in known if path.startswith(start)]
        return max(fitting, key=lambda rule: len(rule.site), default=None)

    def pattern_rule(url: str) -> str | None:
        candidates = {rule for token in TOKEN.findall(url) for rule in filed.get(token, ())}
        return next((e for _, e in sorted(candidates) if re.search(e, url)), None)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rule = site_rule(host, path)
                pattern = pattern_rule((url or "").lower())
                verdict = rule.verdict if rule else "block" if pattern else "allow"
                for column, value in zip(columns, (host, path, rule and rule.site, pattern, verdict), strict=True):
                    column.append(value)
            judged = [pa.array(column, pa.string()) for column in columns]
            yield pa.RecordBatch.from_arrays([batch.column(0), *judged], [c.split()[0] for c in JUDGED.split(", ")])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url").mapInArrow(judge, JUDGED)
