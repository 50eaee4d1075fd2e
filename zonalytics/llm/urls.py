"""Allowing and blocking pages by their urls, redirects and canonical links included."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.components import connected_components
from zonalytics.llm.tables import stored
from zonalytics.sources.tables import read_table

#: Verdict, host and path of each rule.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
HOST_AND_PATH = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
LINK_TAG = r"""(?i)<(?:link|meta)\b[^>]*>"""
SAYS_WHERE = r"""(?i)\brel\s*=\s*["']?canonical\b|\bhttp-equiv\s*=\s*["']?refresh\b"""
#: The address in a canonical link's ``href`` or in a refresh tag's ``content``.
TARGET = r"""(?i)(?:\bhref\s*=\s*["']?|\burl\s*=\s*["']?)([^\s"'>]+)"""
#: Query fields that say where a visitor came from, not which page is meant.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*&?"


def host(url: Column) -> Column:
    """Host of a url with A-Z in lower case; empty without ``://`` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """Path of a url, before any ``?`` or ``#``; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """The url that the same page has without fragment and tracking fields."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(url, r"(?s)#.*", ""), TRACKING, ""), r"[?&]$", "")


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Urls that stand for the same page, as ``a`` and ``b``.

    A page's url belongs to its canonical form and to the address that a canonical link or a
    refresh tag in its HTML names. Relative addresses are read from the host's root.
    """
    url = F.col(url_col)
    tags = F.filter(F.regexp_extract_all(F.col(html_col), F.lit(LINK_TAG), F.lit(0)), lambda t: t.rlike(SAYS_WHERE))
    named = pages.select(url.alias("a"), F.explode(tags).alias("tag")).select(
        "a", F.regexp_extract("tag", TARGET, 1).alias("b")
    )
    root = F.regexp_extract("a", r"^(?s:.*?)://[^/?#]*", 0)
    absolute = F.when(F.col("b").contains("://"), F.col("b")).otherwise(F.concat(root, F.lit("/"), F.ltrim("b", F.lit("/"))))
    named = named.where("b <> ''").select("a", absolute.alias("b"))
    return named.union(pages.select(url.alias("a"), canonical(url).alias("b"))).where("a <> b").distinct()


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``url``; urls without one are left out.

    A rule fits its host and that host's subdomains where the url's path starts with the
    rule's. Urls meet rules by the endings of their hosts, so large rule lists are joined and
    not tried one after the other.
    """
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    parts = urls.select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rules = rules.select(F.col("host").alias("end"), F.col("path").alias("start"), "verdict").distinct()
    fits = parts.withColumn("end", F.explode(ends)).join(rules, "end").where(F.startswith("path", "start"))
    longest = F.struct(F.length("end"), F.length("start"), F.col("verdict") == "allow")
    return fits.groupBy("url").agg(
        F.max_by(F.struct(F.concat("end", "start").alias("rule"), "verdict"), longest).alias("best")
    ).select("url", "best.rule", "best.verdict")


def judged_pages(
    pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Allow or block every page: by the longest rule that fits its url, else by its aliases.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); of two equal
    rules, allow wins. ``links`` has pairs of urls, ``a`` and ``b``, that stand for the same
    page. A page that no rule fits is blocked if a url connected to it over any number of
    links is blocked by a rule; a rule that allows the page itself always comes first.
    Everything else is allowed.

    Returns one row per row of ``pages``: ``id_col``, ``host``, ``path``, ``rule`` (host and
    path, null if none fits) and ``verdict``. Null urls have empty parts and are allowed.
    """
    pages = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"))
    links = stored(links.select("a", "b"), "url-links")
    urls = pages.select("url").union(links.select("a")).union(links.select("b")).where("url IS NOT NULL").distinct()
    verdicts = stored(fitting_rules(urls, rules), "url-verdicts")
    groups = connected_components(links, "a", "b")
    blocked = groups.join(verdicts.where("verdict = 'block'"), F.col("node") == F.col("url")).select("component").distinct()
    aliases = groups.join(blocked, "component", "left_semi").select(F.col("node").alias("url"), F.lit("block").alias("alias"))
    return (
        pages.join(verdicts, "url", "left")
        .join(aliases, "url", "left")
        .select(
            F.col("page").alias(id_col),
            host(F.col("url")).alias("host"),
            path(F.col("url")).alias("path"),
            "rule",
            F.coalesce("verdict", "alias", F.lit("allow")).alias("verdict"),
        )
    )


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page under ``RULES``, with links from the pages' own HTML."""
    pages = read_table(spark, data_dir, "pages", ("page_id", "url", "html"))
    return judged_pages(pages, rule_table(spark), page_links(pages))
