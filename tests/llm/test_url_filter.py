"""URL rules, and how they reach a page's other addresses."""

from __future__ import annotations

from placekit.llm import url_filter

RULES = [("com", "/", "allow"), ("bad.com", "/en/", "block"), ("www.bad.com", "/en/", "allow"), ("net", "/x/", "block")]


def test_rules_and_aliases(spark):
    link = '<html><LINK href="{}" rel=canonical></html>'
    pages = [
        (1, "HTTP://Bad.com/en/1?q#f", None, "host and path", "block"),
        (2, "http://a.www.bad.com/en/1", "", "longer host", "allow"),
        (3, "http://notbad.com/en/1", None, "no subdomain", "allow"),
        (4, "http://a.org/1", link.format("http://b.net/x/1"), "alias of a blocked page", "block"),
        (5, "http://c.org/1", '<meta http-equiv="refresh" content="0; url=/2">', "redirects on", "block"),
        (6, "http://c.org/2", link.format("//b.net/x/1#top"), "chain", "block"),
        (7, "http://d.org/1", link.format("http://e.net/x/2"), "an alias is allowed", "allow"),
        (8, "http://e.com/1", link.format("http://e.net/x/2"), "own rule", "allow"),
        (9, "http://e.net/x/2", None, "own rule", "block"),
        (10, None, None, "null", "allow"),
        (11, "no scheme/en/", link.format("http://b.net/x/1"), "no host", "allow"),
    ]  # invented pages
    frame = spark.createDataFrame([(*p[:3], "x") for p in pages], "page_id long, url string, html string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: r for r in url_filter.judge_urls(spark, frame, rules).collect()}
    assert {i: r.verdict for i, r in found.items()} == {p[0]: p[4] for p in pages}
    assert (found[1].host, found[1].path, found[1].rule) == ("bad.com", "/en/1", "bad.com/en/")
    assert (found[10].host, found[10].path, found[10].rule) == ("", "", None)
    assert url_filter.judge_urls(spark, frame.limit(0), rules).count() == 0
    known = spark.createDataFrame([("http://f.org/1", "http://b.net/x/9")], "a string, b string")
    page = spark.createDataFrame([(1, "http://f.org/1", None)], "page_id long, url string, html string")
    assert url_filter.judge_urls(spark, page, rules, known).first().verdict == "block"


def test_relative_targets_reach_their_page(spark):
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0;url=\'{}\'">'
    base = '<base href="{}"><link rel="canonical" href="{}">'
    pages = [
        ("http://a.org/d/e/1?q#f", link.format("next.html"), "a.org/d/e/next.html"),
        ("http://a.org/d/e/1", link.format("../b/./c?x=../y"), "a.org/d/b/c?x=../y"),
        ("http://a.org/d/e/1", link.format("../../../.."), "a.org/"),
        ("http://a.org/d/e/1", link.format(".."), "a.org/d/"),
        ("http://a.org/d/e/1?q", link.format("?page=2&amp;n=1"), "a.org/d/e/1?page=2&n=1"),
        ("http://a.org/?q=/z/", link.format("next.html"), "a.org/next.html"),
        ("http://a.org/", link.format("?page=2"), "a.org/?page=2"),
        ("http://a.org/d/1?q", link.format("#top"), "a.org/d/1?q"),
        ("http://a.org/d/1", link.format("in?to=http://b.org/"), "a.org/d/in?to=http://b.org/"),
        ("http://a.org/d/1", link.format("/x/../y/"), "a.org/y/"),
        ("http://a.org/d/1", link.format("mailto:a@b.org"), None),
        ("http://a.org/d/1", refresh.format("http://b.org/2"), "b.org/2"),
        ("http://a.org/d/1", refresh.format("2"), "a.org/d/2"),
        ("http://a.org/d/1", base.format("//b.org/x/", "2"), "b.org/x/2"),
        ("http://a.org/d/1", base.format("/x/", "2"), "a.org/x/2"),
        ("http://a.org/d/../1", None, "a.org/1"),
    ]  # invented pages
    frame = spark.createDataFrame([(str(i), *p[:2]) for i, p in enumerate(pages)], "page_id string, url string, html string")
    found = sorted((row.address, row.target) for row in url_filter.page_links(frame).collect())
    assert found == sorted((page[7:].split("#")[0], target) for page, _, target in pages if target)
    page = [(1, "http://b.net/y/1", link.format("../x/1"))]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(spark, spark.createDataFrame(page, "page_id long, url string, html string"), rules)
    assert judged.first().verdict == "block"
