"""URL filtering that sees through redirects and canonical links.

A page is judged by host-and-path rules first.  Pages that no rule fits take
the decision of their aliases: URLs joined by redirects or canonical links
form one group (a connected component), and a block of any member reaches the
members without a rule of their own.  An explicit allow always wins over a
block that arrives through aliases.

Only DataFrame functions are used, so the whole job stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import connected_components


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


# The site rules the registered job applies.
SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def alias_links(pages: DataFrame) -> DataFrame:
    """``(source, target)`` URLs for the canonical link and the refresh redirect of each page's html.

    A target without a host is resolved against its page's host; targets of
    other kinds (relative to a folder, scripts) are ignored.
    """
    tag = {
        "link": r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)",
        "meta": r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)",
    }
    found = F.array(*[F.regexp_extract("html", pattern, 1) for pattern in tag.values()])
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    scheme = F.regexp_extract("url", r"(?s)^(.*?:)//", 1)
    target = (F.when(F.col("href").contains("://"), F.col("href"))
              .when(F.col("href").startswith("//"), F.concat(scheme, "href"))
              .when(F.col("href").startswith("/"), F.concat(site, "href")))
    return (pages.where(F.col("url").contains("://") & F.col("html").rlike(r"(?i)canonical|http-equiv"))
            .select("url", F.explode(found).alias("href"), site.alias("site"))
            .where(F.col("href") != "")
            .select(F.col("url").alias("source"), target.alias("target"))
            .where(F.col("target").isNotNull()))


def _without_fragment(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^([^#]*)", 1)


def rule_decisions(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``urls`` (url) once each with host, path and the longest fitting rule as ``rule`` and ``ruled``, NULL without one."""
    table = urls.sparkSession.createDataFrame(
        [(r.host, r.path, r.host + r.path, r.verdict) for r in rules],
        "rule_host string, rule_path string, rule string, ruled string")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    tried = named.withColumn("rule_host", F.explode(suffixes)).join(table, "rule_host", "left")
    fits = F.col("path").startswith(F.col("rule_path"))
    best = F.max(F.when(fits, F.struct(F.length("rule").alias("n"), "rule", "ruled")))
    return (tried.groupBy("url", "host", "path").agg(best.alias("best"))
            .select("url", "host", "path", "best.rule", "best.ruled"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule], links: DataFrame | None = None) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``pages`` has ``page_id``, ``url`` and, unless ``links(source, target)`` is
    given, ``html`` to read the links from; further columns are ignored.  A
    link target may be a URL that is no page: rules apply to it as well, so a
    page that redirects to a blocked site is blocked.  Fragments are left out
    when URLs are compared.  A NULL url, or one without ``://``, has an empty
    host and path, fits no rule and is allowed.  Repeated pages each get their row.
    """
    links = alias_links(pages) if links is None else links
    edges = links.select(_without_fragment(F.col("source")).alias("a"), _without_fragment(F.col("target")).alias("b"))
    groups = connected_components(edges)
    blocked = (rule_decisions(groups.select(F.col("node").alias("url")), rules).where(F.col("ruled") == "block")
               .join(groups, F.col("url") == F.col("node")).select("component").distinct())
    reached = groups.join(blocked, "component").select(F.col("node").alias("bare"), F.lit("block").alias("passed_on"))
    own = rule_decisions(pages.select("url").where(F.col("url").isNotNull()).distinct(), rules)
    decided = (own.withColumn("bare", _without_fragment(F.col("url"))).join(reached, "bare", "left")
               .select("url", "rule", F.coalesce("ruled", "passed_on", F.lit("allow")).alias("verdict")))
    return (pages.select("page_id", "url").join(decided, "url", "left")
            .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", F.lit("allow")).alias("verdict")))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the site rules and its aliases."""
    return judge_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), SITE_RULES)
