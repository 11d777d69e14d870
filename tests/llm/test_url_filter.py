"""URL rules and what redirects and canonical links pass on."""

from __future__ import annotations

import random
import re

from tessera.llm.url_filter import SITE_RULES, Rule, judge_pages, page_url_verdicts

SCHEMA = "page_id long, url string, html string, verdict string"


def verdicts(spark, rows, rules=SITE_RULES):
    pages = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    return sorted((r.page_id, r.rule, r.verdict) for r in judge_pages(pages, rules).collect())


def test_longest_rule_wins_and_paths_must_match(spark):
    got = verdicts(spark, [
        (1, "http://x.org/a", None), (2, "http://m.example.org/es/1", None), (3, "https://EXAMPLE.org/en/12?q=/es/", None),
        (4, "http://notexample.org/es/", None), (5, "http://a.com/de/x#y", None), (6, "http://a.com", None)])
    assert got == [(1, "org/", "allow"), (2, "example.org/es/", "block"), (3, "example.org/en/1", "block"),
                   (4, "org/", "allow"), (5, "com/de/", "block"), (6, None, "allow")]


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    link = '<link href="{}" rel="canonical">'
    got = verdicts(spark, [
        (1, "http://a.net/x#top", link.format("http://b.example.org/es/1")),
        (2, "http://c.net/x", '<META HTTP-EQUIV="refresh" content="0; url=/y">'),
        (3, "http://c.net/y", link.format("http://a.net/x")),
        (4, "http://k.org/", link.format("http://c.net/y")),
        (5, "http://other.net/", link.format("http://other.net/z"))])
    assert [v for _, _, v in got] == ["block", "block", "block", "allow", "allow"]


def test_odd_urls_repeated_rows_and_no_rows(spark):
    rows = [(1, None, None), (2, "no host", ""), (3, "x://", "<p>"), (3, "x://", "<p>")]
    assert [(i, v) for i, _, v in verdicts(spark, rows)] == [(1, "allow"), (2, "allow"), (3, "allow"), (3, "allow")]
    assert verdicts(spark, []) == []
    assert verdicts(spark, [(1, "http://a.b/c", None)], [Rule("block", "b", "/c")]) == [(1, "b/c", "block")]


def test_every_page_of_the_table_is_judged(spark, small):
    judged = page_url_verdicts(spark, small)
    assert judged.count() == spark.read.parquet(f"{small}/pages.parquet").count()
    assert judged.where("verdict not in ('allow', 'block')").isEmpty()


def plain_verdicts(urls: list[str], links: list[tuple[str, str]], rules) -> dict[str, str]:
    """Rules tried one by one, and blocks passed on along links until nothing changes."""
    def ruled(url):
        host, path = re.fullmatch(r"[^:]*://([^/?#]*)([^?#]*).*", url).groups()
        fit = [(len(r.host + r.path), r.verdict) for r in rules
               if (host.lower() == r.host or host.lower().endswith("." + r.host)) and path.startswith(r.path)]
        return max(fit)[1] if fit else None

    bare = lambda url: url.partition("#")[0]
    blocked = {bare(u) for u in [*urls, *(x for link in links for x in link)] if ruled(bare(u)) == "block"}
    for _ in links:
        for a, b in links:
            if {bare(a), bare(b)} & blocked:
                blocked |= {bare(a), bare(b)}
    return {u: ruled(u) or ("block" if bare(u) in blocked else "allow") for u in urls}


def test_random_links_against_plain_propagation(spark):
    draw = random.Random(8)
    hosts = ["a.net", "b.net", "x.org", "m.example.org", "Example.org", "c.com"]
    url = lambda: f"http://{draw.choice(hosts)}{draw.choice(['/', '/es/1', '/en/12', '/de/', '/fr/x', ''])}{draw.choice(['', '?q=1', '#top'])}"
    urls = sorted({url() for _ in range(60)})
    links = [(draw.choice(urls), url()) for _ in range(25)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_pages(pages, SITE_RULES, spark.createDataFrame(links, "source string, target string"))
    assert {urls[r.page_id]: r.verdict for r in found.collect()} == plain_verdicts(urls, links, SITE_RULES)
