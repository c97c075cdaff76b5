"""URL rules, carried over to aliases by redirects and canonical links.

A page that redirects to a blocked address, or names it as its canonical one, is
the same page under another name.  Redirect and canonical-link edges join
addresses into components.  A page with a rule of its own follows that rule;
any other page is allowed if a rule allows one of its aliases, else blocked if a
rule blocks one, else allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.rows import cut_lineage


class Rule(NamedTuple):
    """A verdict on a host, all its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")


def url_parts() -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a column ``url``; both are empty if it is null or has no ``://``."""
    rest = F.coalesce(_after_scheme(F.col("url")), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_column(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as a struct ``verdict, rule``; null if none fits."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, host, path in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.verdict == "allow")):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(host + path).alias("rule"))).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """Edges ``url, target`` that the ``html`` of ``pages`` states: its canonical link and its redirect.

    Relative addresses are resolved and character references decoded; fragments do not count.
    """
    value = r"""\s*=\s*["']?"""
    tags = F.regexp_extract_all("html", F.lit(r"(?is)(<(?:link|meta)\s[^>]*>)"), 1)
    tag = F.col("tag")
    canonical = F.when(tag.rlike(rf"(?i)\srel{value}canonical\b"), F.regexp_extract(tag, rf"""(?i)\shref{value}([^"'\s>]+)""", 1))
    refresh = F.when(tag.rlike(rf"(?i)\shttp-equiv{value}refresh\b"), F.regexp_extract(tag, r"""(?i);\s*url\s*=\s*["']?([^"'\s>]+)""", 1))
    resolve = F.udf(_resolve, "string", useArrow=True)
    linked = pages.where(F.col("html").rlike("(?i)canonical|refresh") & F.col("url").isNotNull())
    return (
        linked.select("url", F.explode(tags).alias("tag"))
        .select("url", F.coalesce(canonical, refresh).alias("target"))
        .where("target != ''")
        .select("url", resolve("url", "target").alias("target"))
        .where("target is not null")
    )


def _resolve(url: str, target: str) -> str | None:
    try:
        return urljoin(url, unescape(target))
    except ValueError:
        return None


def judge_urls(pages: DataFrame, rules: Sequence[Rule], links: DataFrame | None = None) -> DataFrame:
    """Verdict on the address of every page.

    ``pages`` holds ``page_id, url``, and ``html`` unless ``links`` (``url,
    target``) is given; other columns are ignored.  Returns one row per row of
    ``pages``: ``page_id, host, path, rule`` (null if no rule fits) and
    ``verdict`` (``allow`` or ``block``).  A null address has no alias.  Repeated
    rows get equal answers; no rows give no rows.
    """
    links = page_links(pages) if links is None else links
    named = [F.regexp_replace(c, "#.*$", "").alias(c) for c in links.columns]
    edges = cut_lineage(links.select(*named).distinct())
    host, path = url_parts()

    def judged(urls: DataFrame) -> DataFrame:
        return urls.withColumns({"host": host, "path": path}).withColumn("found", rule_column(rules))

    groups = connected_components(edges)
    members = groups.union(groups.select("component", "component")).distinct().toDF("url", "component")
    allows = F.max(F.when(F.col("found.verdict") == "allow", 2).when(F.col("found.verdict") == "block", 1).otherwise(0))
    blocked = judged(members).groupBy("component").agg(allows.alias("word")).where("word = 1")
    aliases = members.join(blocked, "component").select(F.col("url").alias("alias"))
    own = judged(pages.select("page_id", "url"))
    return own.join(aliases, F.regexp_replace("url", "#.*$", "") == F.col("alias"), "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("alias").isNotNull(), "block").otherwise("allow")).alias("verdict"),
    )
