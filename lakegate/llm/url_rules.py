"""Allow and block rules for web addresses, passed on to addresses of the same page.

A rule names a host and the beginning of a path; the longest that fits decides.
An address without a rule takes the verdict of its aliases, those that redirects
and canonical links connect with it: allowed if any is allowed by a rule, else
blocked if any is blocked, else allowed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators.components import connected_components
from lakegate.session import stored

#: Verdict, host and beginning of the path.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """The host, with A to Z in lower case; empty for a null url or one without ``://``."""
    found = F.regexp_extract(url, _PARTS, 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    rows = [F.struct(*(F.lit(x).alias(n) for x, n in zip(r, ("verdict", "host", "path"), strict=True))) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` of each of the distinct ``urls`` that a rule fits; allow wins a tie."""
    names = F.split(host(F.col("url")), r"\.")
    # A host and all domains that it belongs to: each end of its list of names.
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda k: F.array_join(F.slice(names, k, F.size(names)), "."))
    asked = urls.select("url", path(F.col("url")).alias("url_path"), F.explode(domains).alias("host"))
    fits = asked.join(rules, "host").where(F.col("url_path").startswith(F.col("path")))
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule")))
    return fits.groupBy("url").agg(best.alias("best")).select(
        "url", F.col("best.rule").alias("rule"), F.when(F.col("best.allow"), "allow").otherwise("block").alias("verdict")
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each row of ``pages``.

    ``links`` has the columns ``source_url`` and ``target_url``: redirects and
    canonical links, where null ends are ignored. ``rule`` is null where no rule
    fits. Null urls have an empty host and path and no aliases. Each row is judged,
    repeated ones too.
    """
    linked = stored(links.select("source_url", "target_url").dropna().distinct(), "url-links")
    ends = linked.select(F.explode(F.array("source_url", "target_url")).alias("url"))
    urls = pages.select("url").where("url IS NOT NULL").unionAll(ends).distinct()
    explicit = stored(ruled(urls, rules), "url-rules")

    aliases = stored(connected_components(linked, "source_url", "target_url"), "url-aliases")
    decided = aliases.join(explicit, aliases["node"] == explicit["url"]).groupBy("component")
    decided = decided.agg(F.min("verdict").alias("passed_on"))  # "allow" comes before "block"
    passed_on = aliases.join(decided, "component").select(F.col("node").alias("url"), "passed_on")

    known = explicit.join(passed_on, "url", "full")
    judged = pages.select("page_id", "url").join(known, "url", "left")
    verdict = F.coalesce("verdict", "passed_on", F.lit("allow"))
    return judged.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule", verdict.alias("verdict"))
