"""Block and allow decisions for page URLs, carried over to their aliases.

A URL that a rule covers follows that rule. Other URLs follow their aliases:
pages joined by redirects, canonical links or the plain form of their URL make
up one component, found by distributed connected components. In a component
an explicitly allowed URL outweighs blocked ones; without either, the URL is
allowed. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.components import connected_components
from txrisk.sources.tables import read_table, scratch_path

# (host, path prefix, verdict); a host stands for itself and all its subdomains.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased;
    empty without `://` or for NULL."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to `?`, `#` or the end; empty without `://` or for NULL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_url(url: Column) -> Column:
    """The form that copies of one page share: https, no `www.` or `m.`, no
    fragment and no tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)=")), "&")
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    return F.concat(F.lit("https://"), host, url_path(url), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def page_links(pages: DataFrame) -> DataFrame:
    """Alias edges (src, dst) between URLs: canonical links, immediate
    redirects in the page head, and the plain form of each URL."""
    url = F.col("url")

    def target(pattern: str) -> Column:
        link = F.trim(F.regexp_replace(F.regexp_extract("html", pattern, 2), "&amp;", "&"))
        scheme, host = F.regexp_extract(url, "(?s)^(.*?)://", 1), url_host(url)
        folder = F.regexp_extract(url_path(url), "(?s)^(.*/)", 1)
        return (
            F.when(F.coalesce(link, F.lit("")) == "", None)
            .when(link.contains("://"), link)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .when(link.startswith("/"), F.concat(scheme, F.lit("://"), host, link))
            .otherwise(F.concat(scheme, F.lit("://"), host, F.when(folder == "", "/").otherwise(folder), link))
        )

    canonical = target(r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*(["']?)([^"'\s>]+)""")
    redirect = target(
        r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*(["']?)\s*\d+\s*;\s*url\s*=\s*([^"'\s>]+)"""
    )
    return (
        pages.where(url.contains("://"))
        .select(url.alias("src"), F.explode(F.array_compact(F.array(plain_url(url), canonical, redirect))).alias("dst"))
        .where("src <> dst")
        .distinct()
    )


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) of each distinct URL that a rule covers: the longest
    rule wins, and a block wins over an allow of the same text.

    `rules` holds host, path and verdict and may be large: each URL is joined
    with the rules of its host's suffixes, no longer than the longest rule host."""
    named = rules.select(
        F.col("host").alias("suffix"),
        F.col("path").alias("prefix"),
        "verdict",
        F.concat("host", "path").alias("rule"),
    )
    labels = named.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 0
    parts = F.split(url_host(F.col("url")), r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )
    return (
        urls.select("url", url_path(F.col("url")).alias("path"), F.explode(suffixes).alias("suffix"))
        .join(named, "suffix")
        .where(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("n"), F.col("verdict").alias("verdict"), "rule")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per page: page_id, url, host, path, rule, verdict.

    `pages` needs page_id, url and html; other columns are ignored. Repeated
    rows are all returned. A URL that is NULL or has no `://` has no host,
    rule or alias and is allowed. An empty table gives no rows."""
    path = scratch_path(spark, "url-links")
    page_links(pages).write.parquet(path)
    links = spark.read.parquet(path)
    members = connected_components(spark, links)
    nodes = pages.select("url").union(links.select("dst")).where("url IS NOT NULL").distinct()
    ruled = matched_rules(nodes, rules)
    decided = (
        ruled.join(members, F.col("url") == F.col("node"))
        .groupBy("component")
        .agg(F.min("verdict").alias("alias_verdict"))  # "allow" sorts before "block"
    )
    aliases = members.join(decided, "component").select(F.col("node").alias("url"), "alias_verdict")
    return (
        pages.select("page_id", "url")
        .join(ruled, "url", "left")
        .join(aliases, "url", "left")
        .select(
            "page_id",
            "url",
            url_host(F.col("url")).alias("host"),
            url_path(F.col("url")).alias("path"),
            "rule",
            F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
        )
    )


def url_verdicts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page URL under `RULES`."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = judge_urls(spark, read_table(spark, tables_dir, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url")
