"""Allow and block URLs by rules, and carry block decisions over to the other addresses of a page.

A rule names a host and the start of a path, as in ``example.org/shop/``; it holds for the host and all
its subdomains.  The longest rule that fits a URL decides.

Redirects and canonical links say that two URLs are one page.  Such URLs form groups, the connected
components of all links.  A URL that no rule fits is blocked if a rule blocks another URL of its group,
unless a rule allows one of them explicitly.

All steps are joins, groupings and column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distsim.llm.components import connected_components
from distsim.session import SavedStages

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, with small letters for A to Z; '' if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), CAPITALS, CAPITALS.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null; of equally long ones, ``allow`` wins.

    ``rules`` holds pairs such as ``("block", "example.org/shop/")``.  All become one expression, so keep to some hundred.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow", r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _resolve(base: Column, link: Column) -> Column:
    """``link`` as found on the page ``base``: a whole URL, or relative to the scheme, host or folder."""
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*(?:[^?#]*/)?)", 1)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(base, "(?s)^(.*?:)//", 1), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(F.regexp_replace(folder, "/$", ""), F.lit("/"), link))
    )


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url, target`` of the canonical links and immediate redirects that pages declare in their HTML."""
    html = F.col(html_col)
    links = F.array(*(F.regexp_extract(html, pattern, 1) for pattern in (_CANONICAL, _REFRESH)))
    found = pages.where(html.rlike(r"(?i)canonical|http-equiv")).select(F.col(url_col).alias("url"), F.explode(links).alias("link"))
    target = _resolve(F.col("url"), F.replace("link", F.lit("&amp;"), F.lit("&")))
    return found.where("link != '' and url is not null").select("url", target.alias("target"))


def _node(url: Column) -> Column:
    """A 128-bit key of the URL without its fragment, with the host in small letters."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.unhex(F.md5(F.concat(F.lower(F.regexp_extract(url, "(?s)^(.*?)://", 1)), F.lit("://"), url_host(url), rest)))


def blocked_aliases(links: DataFrame, rules: Sequence[tuple[str, str]], stages: SavedStages) -> DataFrame:
    """``node`` of every linked URL whose group has a blocked URL and no explicitly allowed one."""
    ends = links.where("url like '%://%' and target like '%://%'").select(
        _node(F.col("url")).alias("a"), _node(F.col("target")).alias("b"),
        *(deciding_rule(url_host(F.col(c)), url_path(F.col(c)), rules)["verdict"].alias(f"{c}_verdict") for c in ("url", "target")),
    )
    saved = stages.save("links", ends)
    verdicts = saved.select(F.col("a").alias("node"), F.col("url_verdict").alias("verdict")).unionByName(
        saved.select(F.col("b").alias("node"), F.col("target_verdict").alias("verdict"))
    )
    nodes = verdicts.groupBy("node").agg(F.max(F.expr("verdict <=> 'allow'")).alias("allow"), F.max(F.expr("verdict <=> 'block'")).alias("block"))
    groups = connected_components(saved.select("a", "b"), stages, "groups").withColumnsRenamed({"a": "node", "b": "first"})
    members = stages.save("members", nodes.join(groups, "node", "left").withColumn("first", F.coalesce("first", "node")))
    blocked = members.groupBy("first").agg(F.max("allow").alias("allow"), F.max("block").alias("block")).where("block and not allow")
    return members.join(blocked.select("first"), "first", "left_semi").select("node")


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], redirects: DataFrame | None = None,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Per row of ``pages``: id, host, path, the deciding rule or null, and the verdict, ``allow`` or ``block``.

    ``redirects`` adds observed redirects (columns url and target) to the links that the pages declare.  URLs that no
    rule decides, directly or through an alias, are allowed.  So are null URLs and those without ``://``, whose host and
    path are ''.  Repeated rows and URLs are judged alike; an empty table gives an empty result.  Other columns are ignored.
    """
    stages = SavedStages(pages.sparkSession, "url_rules")
    links = page_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    blocked = stages.save("blocked", blocked_aliases(links, rules, stages))
    stages.keep_only("blocked")
    url = F.col(url_col)
    parts = pages.select(id_col, url_host(url).alias("host"), url_path(url).alias("path"), _node(url).alias("node"))
    judged = parts.withColumn("found", deciding_rule(F.col("host"), F.col("path"), rules))
    by_alias = F.when(F.col("alias").isNotNull(), F.lit("block")).otherwise("allow")
    return judged.join(blocked.select("node", F.lit(True).alias("alias")), "node", "left").select(
        id_col, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_alias).alias("verdict")
    )
