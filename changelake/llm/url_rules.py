"""Block and allow rules for web addresses, carried over to other addresses of a page."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import small_side, stored

#: Parameters that count visits and do not choose a page.
TRACKING = r"(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_address(url: Column) -> Column:
    """Address without scheme, fragment, tracking parameters and final slash; null if the
    url has no host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, rf"(^|&){TRACKING}(?=&|$)", "")
    query = F.regexp_replace(query, "^&", "")
    path = F.regexp_replace(path_of(url), "/+$", "")
    address = F.concat(host_of(url), path, F.when(query != "", F.concat(F.lit("?"), query))
                       .otherwise(""))
    return F.when(host_of(url) != "", address)


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/", -1)
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step)))))
    return F.when(path.contains("/."), F.array_join(taken, "/")).otherwise(path)


def resolved(link: Column, url: Column) -> Column:
    """Absolute web address of a link on the page ``url``; null for an empty link and for
    other schemes."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    origin, path = F.concat(scheme, F.lit("://"), host_of(url)), path_of(url)
    folder = F.when(path == "", "/").otherwise(F.regexp_replace(path, "[^/]*$", ""))
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    full = (F.when(link.rlike("(?i)^https?://"), link)
            .when((link == "") | link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .when(link.startswith("/"), F.concat(origin, link))
            .when(link.startswith("?"), F.concat(origin, path, link))
            .when(link.startswith("#"), F.concat(origin, path, query, link))
            .otherwise(F.concat(origin, folder, link)))
    return F.concat(F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)", 1), _without_dots(path_of(full)),
                    F.regexp_extract(full, r"(?s)^[^?#]*(.*)$", 1))


def _target(html: Column, url: Column, tag: str) -> Column:
    """Absolute link that ``tag`` extracts from a page, if it names one."""
    link = F.regexp_replace(F.trim(F.regexp_extract(html, tag, 1)), "(?i)&(amp|#0*38|#x0*26);", "&")
    return resolved(link, url)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(source, target)``: canonical links and redirects that pages declare in their head."""
    url, html = F.col(url_col), F.col(html_col)
    rel, href = r"""rel\s*=\s*["']?canonical["']?""", r"""href\s*=\s*["']?([^"'\s>]+)"""
    canonical = F.coalesce(*[_target(html, url, rf"(?is)<link\b[^>]*?\b{a}[^>]*?\b{b}")
                             for a, b in ((rel, href), (href + r"""["']?""", rel))])
    refresh = _target(html, url, r"""(?is)<meta\b[^>]*?http-equiv\s*=\s*["']?refresh\b"""
                                 r"""[^>]*?url\s*=\s*["']?([^"'\s>]+)""")
    return (pages.where(html.rlike(r"(?i)\b(canonical|refresh)\b") & (host_of(url) != ""))
            .select(url.alias("source"), F.explode(F.array(canonical, refresh)).alias("target"))
            .where("target IS NOT NULL"))


def matching_rule(host: Column, path: Column,
                  rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule's text and its action, or nulls.

    A rule ``(action, host, path)`` fits its host and all subdomains where the path starts
    with the rule's.  Rules are part of the plan; they are meant to be a configured list.
    """
    found = [(F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                     F.struct(F.lit(name + start).alias("rule"), F.lit(action).alias("action"))))
             for action, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    chosen = F.coalesce(*found, F.lit(None).cast("struct<rule:string,action:string>"))
    return chosen["rule"], chosen["action"]


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]],
                redirects: DataFrame | None = None, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    A url with a rule gets the rule's action.  Another url gets that of its aliases, which
    canonical links, declared redirects, ``redirects(source, target)`` and equal canonical
    addresses connect: ``allow`` if any alias is allowed by a rule, else ``block`` if any is
    blocked, else ``allow``.  Urls without a host (null ones too) have no alias.
    """
    url = F.col(url_col)
    node = lambda c: F.xxhash64(F.coalesce(canonical_address(c), c))
    rule, action = matching_rule(F.col("host"), F.col("path"), rules)
    judged = stored(
        pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"),
                     path_of(url).alias("path"), F.xxhash64(url).alias("own"),
                     F.when(host_of(url) != "", node(url)).alias("address"))
        .withColumns({"rule": rule, "action": action}), "judged-pages")

    links = page_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    edges = (judged.where("address IS NOT NULL").select(F.col("own").alias("a"), F.col("address").alias("b"))
             .union(links.select(node(F.col("source")), node(F.col("target"))))).distinct()
    groups = connected_components(edges)
    aliases = judged.select("own", "action").distinct().join(groups, F.col("own") == F.col("node"))
    verdicts = aliases.groupBy("component").agg(
        F.when(F.bool_or(F.col("action") == "allow"), "allow")
        .when(F.bool_or(F.col("action") == "block"), "block").alias("inherited"))
    blocked = stored(groups.join(verdicts.where("inherited = 'block'"), "component")
                     .select(F.col("node").alias("own"), "inherited"), "blocked-aliases")
    return judged.join(small_side(blocked), "own", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("action", "inherited", F.lit("allow")).alias("verdict"))
