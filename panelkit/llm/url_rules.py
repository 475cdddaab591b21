"""URL allow and block rules, matched through hashed host and path expressions.

A rule (host, path) fits its host and all subdomains if the URL's path starts
with the rule's.  Every distinct address is expanded into its host suffixes, each
with its path prefixes; expressions meet rules on the first bytes of their
digests, full digests confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL, both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, UPPER.lower()), path


def expressions(host: Column, path: Column, lengths: list[int]) -> Column:
    """All host suffixes joined with all path prefixes of the given lengths."""
    labels = F.split(host, r"\.", -1)
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(fitting, lambda n: F.concat(h, F.substr(path, F.lit(1), n)))))


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """(id, host, path, rule, verdict) of every row of ``pages``.

    ``rules`` holds (host, path, verdict); paths start with ``/``.  Of the rules that
    fit, the longest wins, then the one with the longer host, then ``block`` before
    ``allow``.  A URL that no rule fits gets the ``default`` verdict and a NULL rule,
    as do NULL URLs and those without ``://``.  Repeated rows and NULL ids are kept;
    other columns are not read.
    """
    parts = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col), parts[0].alias("host"), parts[1].alias("path"))
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None]
    if not lengths:
        return rows.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    digest = F.sha2(F.col("rule"), 256)
    known = (
        rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_size"), "verdict")
        .where("rule IS NOT NULL AND verdict IS NOT NULL")
        .select("*", digest.alias("known"), F.substring(digest, 1, PREFIX_DIGITS).alias("short"))
    )
    met = (
        rows.where("host <> '' AND path <> ''")
        .select("host", "path")
        .distinct()
        .select("host", "path", F.explode(expressions(F.col("host"), F.col("path"), sorted(lengths))).alias("rule"))
        .select("host", "path", digest.alias("digest"))
        .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
        .join(known, "short")
        .where("digest = known")
    )
    order = F.struct(F.length("rule"), "host_size", (F.col("verdict") == "block").alias("blocks"))
    best = met.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    return rows.join(best, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
