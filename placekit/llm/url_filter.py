"""Allow and block rules for URLs that also hold for a page's other addresses.

A page is often reached under several addresses: it redirects, or it names a canonical link. Such
addresses form classes (connected components of the redirect and canonical-link edges). A URL that
a rule fits gets that rule's verdict. Any other URL is blocked if one of its class is blocked by a
rule, unless a rule expressly allows one of them. Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.operators.components import connected_components

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = (
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\bcontent\s*=\s*["'][^"'>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
)
BASE = r"""(?is)<base\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
DOTS = r"/\.\.?(/|$)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _address(url: Column) -> Column:
    """A URL without scheme and fragment, its host in lower case; null where it has no host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    host = url_host(url)
    return F.when(host != "", F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _without_dots(url: Column) -> Column:
    """A URL whose path has its segments ``.`` and ``..`` carried out."""
    path = url_path(url)

    def step(kept: Column, segment: Column) -> Column:
        up = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(segment == "..", up).when(segment == ".", kept).otherwise(F.concat(kept, F.array(segment)))

    # A dot segment at the end leaves its folder, which ends in a slash.
    segments = F.split(F.regexp_replace(F.substr(path, F.lit(2)), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    clean = F.concat(F.lit("/"), F.array_join(F.aggregate(segments, F.array().cast("array<string>"), step), "/"))
    before = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    after = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(.*)", 1)
    return F.when(path.rlike(DOTS), F.concat(before, clean, after)).otherwise(url)


def resolved(base: Column, target: Column) -> Column:
    """The whole URL that ``target`` means on a page at ``base``; null where it is no web address."""
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    path = url_path(base)
    folder = F.concat(site, F.when(path == "", F.lit("/")).otherwise(F.regexp_extract(path, r"(?s)^.*/", 0)))
    whole = (
        F.when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), target)
        .when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), F.lit(None))
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path, target))
        .when(target.startswith("#"), base)
        .otherwise(F.concat(folder, target))
    )
    return _once(whole, _without_dots)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(address, target) for every page whose markup redirects or names a canonical link.

    Relative targets are resolved against the page's ``base`` element or else its URL. A URL with dot
    segments is also linked to the one without them.
    """
    own = F.when(url_path(F.col(url)).rlike(DOTS), F.col(url))
    targets = F.array(own, *(F.regexp_extract(html, p, 1) for p in (CANONICAL, REFRESH)))
    linked = pages.select(F.col(url).alias("url"), F.regexp_extract(html, BASE, 1).alias("base"), F.explode(targets).alias("target"))
    linked = linked.where("target != ''").withColumns(
        {name: F.replace(name, F.lit("&amp;"), F.lit("&")) for name in ("base", "target")}
    )
    base = F.when(F.col("base") == "", F.col("url")).otherwise(resolved(F.col("url"), F.col("base")))
    whole = _once(F.coalesce(base, "url"), lambda base: resolved(base, F.col("target")))
    return linked.select(_address(F.col("url")).alias("address"), _once(whole, _address).alias("target")).dropna()


def best_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict): the longest rule that fits each distinct host and path.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all subdomains
    where the path starts with the rule's. Of equally long rules, one that allows wins.
    """
    labels = F.split("host", r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    named = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    fitting = (
        places.select("host", "path").distinct().withColumn("ending", F.explode(endings))
        .join(named, (F.col("ending") == F.col("rule_host")) & F.col("path").startswith(F.col("rule_path")))
    )
    rule = F.concat("rule_host", "rule_path")
    longest = F.max(F.struct(F.length(rule), F.col("rule_verdict") == "allow", rule.alias("rule"), "rule_verdict"))
    return fitting.groupBy("host", "path").agg(longest.alias("best")).select(
        "host", "path", "best.rule", F.col("best.rule_verdict").alias("verdict")
    )


def class_verdicts(spark: SparkSession, links: DataFrame, rules: DataFrame) -> DataFrame:
    """(address, class_verdict) for every address that is linked to another one."""
    classes = connected_components(spark, links).withColumnRenamed("node", "address")
    parts = classes.select(
        "address", "component", F.regexp_extract("address", r"(?s)^[^/?#]*", 0).alias("host"),
        F.regexp_extract("address", r"(?s)^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    judged = parts.join(best_rules(parts, rules), ["host", "path"], "left")
    blocked = F.bool_or(F.col("verdict") == "block") & ~F.coalesce(F.bool_or(F.col("verdict") == "allow"), F.lit(False))
    verdict = F.when(blocked, "block").otherwise("allow")
    return classes.join(judged.groupBy("component").agg(verdict.alias("class_verdict")), "component").drop("component")


def judge_urls(
    spark: SparkSession, pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None,
    page_id: str = "page_id", url: str = "url", html: str = "html",
) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``redirects`` adds known (from, to) URL pairs to those in the pages' markup. A null URL, or one
    without ``://``, has an empty host and path, fits no rule and is allowed. Repeated pages are
    judged alike; empty tables give empty results.
    """
    links = page_links(pages, url, html)
    if redirects is not None:
        known = zip(redirects.columns[:2], links.columns)
        links = links.union(redirects.select(*(_address(F.col(c)).alias(name) for c, name in known)).dropna())
    aliases = class_verdicts(spark, links, rules)
    placed = pages.select(
        page_id, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), _address(F.col(url)).alias("address")
    )
    judged = placed.join(best_rules(placed, rules), ["host", "path"], "left").join(aliases, "address", "left")
    verdict = F.coalesce("verdict", "class_verdict", F.lit("allow"))
    return judged.select(page_id, "host", "path", "rule", verdict.alias("verdict"))
