"""Decide which URLs may be crawled, and carry decisions over to their aliases.

Rules name a host and the start of a path; a rule fits its host, every
subdomain, and the longest fitting rule decides.  A URL that no rule fits takes
the decision of its aliases: URLs that redirect to each other or name each
other as canonical form one component of a distributed graph.  A component
with an explicitly allowed URL is allowed; one with only blocked URLs among
those decided is blocked; all else is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlens.llm.components import connected_components
from hourlens.llm.tables import stored
from hourlens.sources.tables import read_table

# host, start of path, action
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
_CANONICAL = (r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)"
              r"[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)")
_REFRESH = (r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)"
            r"[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)")
_BASE = r"(?is)<base\b[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.-]*:)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """Text between the first ``://`` and the path, A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(found, _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def alias_key(url: Column) -> Column:
    """One name for spellings of a URL that always serve the same page.

    The scheme, letter case of the host, fragment and a trailing slash of the
    path don't count; the query does.  What isn't a full URL has no name.
    """
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host(url), F.regexp_replace(path(url), "/+$", ""), query))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    taken = F.aggregate(
        F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    return F.concat(F.lit("/"), F.array_join(taken, "/"))


def resolved(target: Column, base: Column) -> Column:
    """The absolute URL that ``target`` means on a page at ``base``; NULL if it names no page."""
    scheme = F.regexp_extract(base, _SCHEME + "//", 1)
    here = F.when(path(base) == "", F.lit("/")).otherwise(path(base))
    there = F.regexp_extract(target, r"^[^?#]*", 0)
    query = F.regexp_extract(target, r"^[^?#]*(.*)", 1)
    full = (F.when(there == "", here).when(there.startswith("/"), _without_dots(there))
            .otherwise(_without_dots(F.concat(F.regexp_replace(here, "[^/]*$", ""), there))))
    return (F.when(target.rlike(_SCHEME + "//"), target)
            .when(target.rlike(_SCHEME) | (scheme == ""), F.lit(None))
            .when(target.startswith("//"), F.concat(scheme, target))
            .when(target.startswith("#"), base)
            .otherwise(F.concat(scheme, F.lit("//"), host(base), full, query)))


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target`` of each page's canonical links and refresh redirects.

    Relative targets are resolved against the page's ``base`` element, if it
    has one, and its URL.  A page without a URL has absolute targets only, one
    without HTML none.
    """
    html = F.col("html")
    targets = F.concat(F.regexp_extract_all(html, F.lit(_CANONICAL), 1),
                       F.regexp_extract_all(html, F.lit(_REFRESH), 1))
    return (pages.where(html.rlike(r"(?i)\b(canonical|refresh)\b"))
            .select("url", F.regexp_extract(html, _BASE, 1).alias("base"), F.explode(targets).alias("target"))
            .withColumn("base", F.when(F.col("base") == "", F.col("url"))
                        .otherwise(F.coalesce(resolved(F.col("base"), F.col("url")), "url")))
            .select("url", resolved(F.col("target"), F.col("base")).alias("target"))
            .where(F.col("target").isNotNull()))


def rule_decisions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, action`` of the longest rule for each distinct host and path.

    Every dot-separated suffix of the host is looked up among the rules' hosts.
    """
    labels = F.split("host", r"\.")
    suffix = F.transform(F.sequence(F.lit(1), F.size(labels)),
                         lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"),
                         F.col("action"))
    rank = F.struct(F.length(F.concat("suffix", "start")).alias("size"),
                    F.length("suffix").alias("host_size"),
                    F.concat("suffix", "start").alias("rule"), F.col("action"))
    return (urls.select("host", "path").distinct()
            .select("host", "path", F.explode(suffix).alias("suffix"))
            .join(named, "suffix").where(F.col("path").startswith(F.col("start")))
            .groupBy("host", "path").agg(F.max(rank).alias("best"))
            .select("host", "path", "best.rule", "best.action"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``links`` (``url, target``) are redirects and canonical links.  A NULL or
    unreadable URL has an empty host and path and is allowed.  Repeated rows
    and repeated page ids are judged one by one.
    """
    seen = stored(pages.select("page_id", host(F.col("url")).alias("host"),
                               path(F.col("url")).alias("path"),
                               alias_key(F.col("url")).alias("key")), "urls")
    ends = stored(links.select(alias_key(F.col("url")).alias("a"),
                               alias_key(F.col("target")).alias("b"),
                               F.array("url", "target").alias("urls")), "aliases")
    linked = ends.select(F.explode("urls").alias("url")).select(
        host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
        alias_key(F.col("url")).alias("key"))
    decided = stored(rule_decisions(seen.select("host", "path").union(linked.select("host", "path")),
                                    rules), "decided")

    group = stored(connected_components(ends), "groups").withColumnRenamed("node", "key")
    # Decisions of every URL in a group, crawled or only linked to.
    known = (seen.select("host", "path", "key").union(linked).distinct()
             .join(group, "key").join(decided, ["host", "path"]))
    carried = (known.groupBy("component")
               .agg(F.min("action").alias("inherited")))  # allow sorts before block
    inherited = group.join(carried, "component").select("key", "inherited")
    return (seen.join(decided, ["host", "path"], "left").join(inherited, "key", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("action", "inherited", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page's URL parts, deciding rule and verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    rule = F.explode(F.array(*(F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"),
                                        F.lit(a).alias("action")) for h, p, a in RULES)))
    rules = spark.range(1).select(rule.alias("r")).select("r.*")
    return judge_urls(pages, rules, page_links(pages))
