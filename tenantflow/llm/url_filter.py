"""URL rules whose block decisions reach every alias of a page."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.llm.components import connected_components
from tenantflow.llm.tables import table

#: Host, path and verdict. A rule holds for the host and its subdomains.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Query parameters that tell where a visitor came from.
CAMPAIGN = r"(^|&)(utm_[a-z]+|gclid|fbclid)=[^&]*"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Addresses ``b`` as the markup of page ``a`` means them: relative ones start at ``base``, or else at the page."""
    for batch in batches:
        found = []
        for page, base, target in zip(*(c.to_pylist() for c in batch.columns)):
            try:
                found.append(urljoin(urljoin(page, unescape(base)), unescape(target)))
            except ValueError:  # no address, such as http://[
                found.append(None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["a", "b"])


def page_links(pages: DataFrame) -> DataFrame:
    """Equivalences ``a``, ``b`` between URLs: redirects and canonical addresses.

    The markup names them by a refresh redirect or a canonical link, in full or
    relative to the page. Besides, a fragment, closing slash or ``.html``
    ending, scheme, ``www.`` or ``m.`` host name and the parameters of
    advertising campaigns don't change the page, so each URL, of a page or named
    by one, is tied to its address without them. Any other query names a page of its own.
    That address has no scheme: it only joins URLs and fits no rule itself.
    """
    tag = F.regexp_extract("html", r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0)
    canonical = F.regexp_extract(tag, r"(?i)\bhref=[\"']?([^\"'\s>]+)", 1)
    redirect = F.regexp_extract("html", r"(?i)<meta\b[^>]*http-equiv=[\"']?refresh\b[^>]*url=['\"]?([^\"'\s>]+)", 1)
    base = F.regexp_extract("html", r"(?i)<base\b[^>]*\bhref=[\"']?([^\"'\s>]+)", 1)
    pages = pages.where(F.instr("url", "://") > 0)
    named = pages.select(F.col("url").alias("a"), F.explode(F.array(canonical, redirect)).alias("b"), "html").where("b <> ''") \
        .select("a", base.alias("base"), "b").mapInArrow(resolved, "a string, b string").where(F.instr("b", "://") > 0)
    host, path = host_and_path(F.col("a"))
    query = F.regexp_replace(F.regexp_extract("a", r"^[^?#]*\?([^#]*)", 1), CAMPAIGN, "")
    plain = F.concat(F.lit("//"), F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(/|\.html?|/index\.html?)$", ""),
                     F.regexp_replace(query, r"^&*(?=.)", "?"))
    urls = pages.select(F.col("url").alias("a")).unionByName(named.select(F.col("b").alias("a")))
    return named.unionByName(urls.select("a", plain.alias("b")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge every page: ``page_id, host, path, rule, verdict, inherited``.

    The longest rule that fits a URL decides. A page without one takes the
    decision of its aliases, which are all URLs joined to it by ``links``
    (``a``, ``b``) directly or not, pages or not: one explicit allow outweighs
    any block, and without either the page is allowed. URLs that are null or have no ``://``
    fit no rule, have no aliases and are allowed. Repeated pages are judged
    alike, each in its own row.
    """
    table_of = pages.sparkSession.createDataFrame([(h, p, h + p, v) for h, p, v in rules],
                                                  "suffix string, start string, rule string, verdict string")
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))

    def with_rule(urls: DataFrame) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        split = urls.withColumns({"host": host, "path": path})
        fitting = split.select("host").where("host <> ''").distinct() \
            .select("host", F.explode(suffixes).alias("suffix")).join(table_of, "suffix") \
            .groupBy("host").agg(F.collect_list(F.struct(F.length("rule").alias("n"), (F.col("verdict") == "allow").alias("ok"),
                                                         "start", "rule", "verdict")).alias("rules"))
        best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])))
        return split.join(fitting, "host", "left").withColumn("best", best) \
            .select(*urls.columns, "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("own"))

    ruled = with_rule(pages.select("page_id", "url"))
    same = connected_components(links).withColumnRenamed("node", "url")
    decided = with_rule(same).where("own IS NOT NULL").groupBy("component").agg(F.min("own").alias("inherited"))  # allow comes before block
    aliases = same.join(decided, "component").select("url", "inherited")
    return ruled.join(aliases, "url", "left") \
        .select("page_id", "host", "path", "rule", F.coalesce("own", "inherited", F.lit("allow")).alias("verdict"),
                F.when(F.col("own").isNull(), F.col("inherited")).alias("inherited"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the URL rules and by the decisions on its aliases."""
    pages = table(spark, folder, "pages")
    return judge_urls(pages, page_links(pages))
