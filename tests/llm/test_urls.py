"""URL rules against a plain evaluation, and decisions carried over links."""

from __future__ import annotations

import random
import re

from hourlens.llm.components import connected_components
from hourlens.llm.urls import RULES, judge_urls, page_links, page_verdicts


def expected(url):
    rest = (url or "").partition("://")[2]
    found = re.match(r"([^/?#]*)([^?#]*)", rest)
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1])
    fits = [(len(h + p), h + p, a) for h, p, a in RULES
            if ("." + host).endswith("." + h) and found[2].startswith(p)]
    best = max(fits, default=(0, None, None))
    return host, found[2], best[1], best[2]


def test_every_page_gets_its_longest_rule(spark, tables_dir):
    urls = {r["page_id"]: r["url"] for r in
            spark.read.parquet(f"{tables_dir}/pages.parquet").collect()}
    rows = page_verdicts(spark, tables_dir).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule, action = expected(urls[row["page_id"]])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == (action or "allow")


def test_aliases_inherit_and_allow_wins(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("good.org", "/", "allow")],
                                  "host string, path string, action string")
    page = lambda i, url, html: (i, url, html)
    canonical = lambda url: f'<html><LINK href="{url}" rel=canonical></html>'
    pages = spark.createDataFrame([
        page(1, "http://alias.org/a", canonical("https://BAD.org/x")),
        page(2, "http://far.org/b", '<meta http-equiv="refresh" content="0; url=http://alias.org/a#top">'),
        page(3, "http://both.org/c", canonical("http://bad.org/y")),
        page(4, "https://both.org/c/", canonical("http://good.org/y")),
        page(5, "http://alone.org/", None), page(6, None, canonical("http://bad.org/x")),
        page(7, "no url", ""), page(7, "http://bad.org/z?q=1", canonical("/relative")),
    ], "page_id int, url string, html string")
    got = {(r["page_id"], r["host"]): r["verdict"]
           for r in judge_urls(pages, rules, page_links(pages)).collect()}
    assert got == {(1, "alias.org"): "block", (2, "far.org"): "block", (3, "both.org"): "allow",
                   (4, "both.org"): "allow", (5, "alone.org"): "allow", (6, ""): "allow",
                   (7, ""): "allow", (7, "bad.org"): "block"}
    empty = judge_urls(pages.limit(0), rules.limit(0), page_links(pages.limit(0)))
    assert empty.count() == 0


def test_relative_targets(spark):
    page = "https://Site.org/a/b/page?q=1"
    want = {"/es/x": "https://site.org/es/x", "//bad.org/y": "https://bad.org/y", "next?p=2": "https://site.org/a/b/next?p=2",
            "../up/./z": "https://site.org/a/up/z", "../../../..": "https://site.org/", "?p=3": "https://site.org/a/b/page?p=3",
            "/in?to=http://bad.org/": "https://site.org/in?to=http://bad.org/", "http://bad.org/v": "http://bad.org/v",
            "#top": page, "mailto:a@site.org": None}
    link = '<link rel="canonical" href="{}">'
    rows = [(page, link.format(target)) for target in want]
    rows += [(page, '<base href="/c/d">' + link.format("e")), ("http://bare.org", link.format("f")),
             (None, link.format("/g")), ("no url", link.format("/h"))]
    got = sorted(r["target"] for r in page_links(spark.createDataFrame(rows, "url string, html string")).collect())
    assert got == sorted([*filter(None, want.values()), "https://site.org/c/e", "http://bare.org/f"])


def test_decisions_reach_relative_aliases(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block")], "host string, path string, action string")
    pages = spark.createDataFrame([
        (1, "http://alias.org/a", '<link rel="canonical" href="//bad.org/x">'),
        (2, "http://alias.org/b", '<meta http-equiv="refresh" content="0; url=/a">'),
    ], "page_id int, url string, html string")
    assert {r["verdict"] for r in judge_urls(pages, rules, page_links(pages)).collect()} == {"block"}


def test_pages_without_a_full_url_share_no_decision(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block")], "host string, path string, action string")
    pages = spark.createDataFrame([
        (1, "no url", '<link rel="canonical" href="http://bad.org/x">'), (2, "none either", None), (3, "", None),
        (4, None, '<link rel="canonical" href="http://bad.org/x">'), (5, "http://bad.org/x", None),
    ], "page_id int, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages, rules, page_links(pages)).collect()}
    assert got == {1: "allow", 2: "allow", 3: "allow", 4: "allow", 5: "block"}


def test_components_equal_union_find(spark):
    pick = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1300)]
    links += [(pick.randrange(2000, 2600), pick.randrange(2000, 2600)) for _ in range(350)]
    links += [(7, 7), (None, 3), (4, None), (3, 4), (4, 3)]
    parent: dict[int, int] = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {x: root(x) for x in parent}
