"""URL filters: allow and block rules, carried over to addresses that lead to the same page.

A page can be reached under many addresses: redirects lead to it, and copies name it as canonical.
Such links make addresses equivalent. An address that no rule fits takes the decision of its
equivalents; if these disagree, an explicit allow wins. Addresses are compared without scheme and
fragment, neither of which names another page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketry.llm.components import connected_components
from ticketry.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """Host, path and query of a URL; null if it has no host."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(url_host(url), url_path(url), query))


def canonical_links(pages: DataFrame) -> DataFrame:
    """Links ``from_url``, ``to_url`` that pages declare in their HTML: canonical links and refreshes."""
    tag = F.regexp_extract("html", r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    href = F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract("html", r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*\burl\s*=\s*([^\"'\s>]+)", 1)
    return pages.select(F.col("url").alias("from_url"), F.explode(F.array(href, refresh)).alias("to_url")).where("to_url <> ''")


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host the rules of it and of the domains above it, longest first."""
    split = rules.select(
        F.substring_index("rule", "/", 1).alias("domain"), F.expr("substring(rule, instr(rule, '/'))").alias("start"),
        "rule", "verdict", F.length("rule").alias("size"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    found = hosts.select("host", F.explode(domains).alias("domain")).join(split, "domain")
    return found.groupBy("host").agg(F.sort_array(F.collect_set(F.struct("size", "rule", "start", "verdict")), asc=False).alias("rules"))


def _judged(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (with host and path) and the longest rule that fits, with its verdict, or nulls."""
    by_host = materialize(_rules_by_host(urls.select("host").distinct(), rules), urls.sparkSession, "host_rules")
    fits = F.try_element_at(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])), F.lit(1))
    return urls.join(by_host, "host", "left").withColumn("_fit", fits).drop("rules").withColumns(
        {"rule": F.col("_fit.rule"), "rule_verdict": F.col("_fit.verdict")}).drop("_fit")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, default: str = "allow") -> DataFrame:
    """Columns page_id, host, path, rule, verdict and ``inherited`` for every row of ``pages``.

    ``rules`` has ``rule`` (a domain, ``/`` and the beginning of a path, as in ``example.org/es/``) and
    ``verdict`` (allow or block). A rule fits its domain and all below it; the longest wins. ``links``
    has ``from_url`` and ``to_url``. Without a fitting rule the verdict is inherited from equivalent
    addresses: allow if a rule allows one, else block if a rule blocks one, else ``default``.
    Null URLs and those without ``://`` have an empty host and path, and no equivalents. Repeated rows stay.
    """
    spark = pages.sparkSession
    ends = links.select(F.col("from_url").alias("url"), F.col("to_url").alias("other"))
    edges = materialize(ends.select(address(F.col("url")).alias("a"), address(F.col("other")).alias("b")).where("a is not null and b is not null").distinct(), spark, "url_links")
    nodes = connected_components(edges)
    # An address has no scheme; with one, it is taken apart like any URL.
    full = F.concat(F.lit("://"), F.col("node"))
    known = _judged(nodes.select("node", "component", url_host(full).alias("host"), url_path(full).alias("path")), rules)
    known = materialize(known.select("node", "component", "rule_verdict"), spark, "url_nodes")
    decided = known.where("rule_verdict is not null").groupBy("component").agg(
        F.when(F.max(F.col("rule_verdict") == "allow"), "allow").otherwise("block").alias("inherited"))
    aliases = materialize(known.where("rule_verdict is null").join(decided, "component").select(F.col("node").alias("address"), "inherited"), spark, "url_aliases")
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), address(F.col("url")).alias("address"))
    judged = _judged(urls, rules).join(aliases, "address", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", "inherited", F.lit(default)).alias("verdict"), "inherited")
