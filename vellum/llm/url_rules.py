"""Allow and block rules for URLs, looked up by hash.

A rule names a host and the start of a path. Each URL is expanded into the host suffixes
and path starts that a rule could name. Expressions are joined with the rules on a short
hash prefix, a match is confirmed by the full digest, and the longest rule decides.
Everything is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"
#: Hexadecimal digits of the digest that are joined on.
PREFIX_DIGITS = 8


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    # A host has no slash and a path begins with one, so the pair can be told from the text.
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` (host and path of the deciding rule, or null) and ``verdict``.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. Among fitting rules the longest
    wins, then the one with the longer host; where the same rule is given twice with
    different verdicts, "block" wins. Rules with a null host or path fit nothing. URLs
    without a fitting rule get ``default``; a null URL has an empty host and path.
    Columns of ``pages`` with the names of the new ones are replaced.
    """
    kept = pages.drop(*({"host", "path", "rule", "verdict"} - {url}))
    located = kept.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))

    known = (rules.select(F.translate("host", CAPITALS, SMALL).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
             .where("rule_host <> '' AND rule_path IS NOT NULL")
             .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))  # "block" sorts after "allow"
             .withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
             .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)))
    # Only path starts as long as some rule's path can match: at most as many lengths as a URL has characters.
    lengths = F.array(*[F.lit(r[0]) for r in known.select(F.length("rule_path")).distinct().collect()]).cast("array<int>")

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substr("path", F.lit(1), n))
    expressions = (located.where("host <> ''").select("host", "path").distinct()
                   .withColumn("suffix", F.explode(suffixes))
                   .withColumn("start", F.explode(starts))
                   .withColumn("full", _digest(F.col("suffix"), F.col("start")))
                   .select("host", "path", "full", F.substring("full", 1, PREFIX_DIGITS).alias("prefix")))
    fitting = expressions.join(known, "prefix").where("full = digest")
    rule = F.concat("rule_host", "rule_path")
    decided = fitting.groupBy("host", "path").agg(F.max(F.struct(
        F.length(rule).alias("long"), F.length("rule_host").alias("host_long"),
        rule.alias("rule"), "verdict")).alias("best")).select("host", "path", "best.rule", "best.verdict")
    return (located.join(decided, ["host", "path"], "left")
            .select(*located.columns, "rule",
                    F.coalesce("verdict", F.lit(default)).alias("verdict")))
