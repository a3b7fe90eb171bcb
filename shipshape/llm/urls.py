"""URL filtering by host and path rules, matched through hashed expressions.

A URL is expanded into the expressions that a rule could name: every suffix of
its host with every prefix of its path. Expressions and rules meet in an
equi-join on a short prefix of their digests, the full digest confirms a match,
and the longest matching rule decides. Rule lists can hold millions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_HEX = 8

# verdict, host, path
EXAMPLE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """Rules given in code as a frame of verdict, host and path."""
    rows = [F.struct(*[F.lit(v).alias(n) for v, n in zip(rule, ("verdict", "host", "path"))])
            for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for a null or a URL without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; may be empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (column url; columns of the
    added names are replaced).

    A rule (verdict, host, path) fits its host and all subdomains when the URL's
    path starts with the rule's. The longest rule wins; of equally long ones the
    longer host, then ``block``. Without a fitting rule ``rule`` is null and the
    verdict is ``default``. Rules with a null host, path or verdict are ignored.
    Each distinct host and path is judged once, however many pages share it.
    """
    rules = (rules.dropna(subset=["verdict", "host", "path"])
             .select("verdict", "host", "path", F.concat("host", "path").alias("rule")))
    # Only depths and lengths that some rule has can match; there are at most as
    # many as a host has labels and a path has characters.
    shape = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("depths"),
                      F.collect_set(F.length("path")).alias("lengths")).first()
    depths, lengths = F.lit(sorted(shape.depths) or [0]), F.lit(sorted(shape.lengths) or [0])

    places = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.filter(depths, lambda n: (n > 0) & (n <= F.size(labels))),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    named = (places.select("host", "path").distinct()
             .withColumn("suffix", F.explode(suffixes))
             .withColumn("prefix", F.explode(prefixes))
             .withColumn("digest", F.sha2(F.concat("suffix", "prefix"), 256))
             .select("host", "path", "digest", F.left("digest", F.lit(PREFIX_HEX)).alias("short")))
    listed = rules.select(
        F.sha2("rule", 256).alias("rule_digest"),
        F.left(F.sha2("rule", 256), F.lit(PREFIX_HEX)).alias("short"),
        F.struct(F.length("rule").alias("length"), F.length("host").alias("host_length"),
                 (F.col("verdict") == "block").alias("blocks"), "rule", "verdict").alias("fit"))
    best = (named.join(listed, "short").where(F.col("digest") == F.col("rule_digest"))
            .groupBy("host", "path").agg(F.max("fit").alias("fit")))
    # Joined as a whole, so that no column of the pages meets one of the rules.
    kept = [c for c in places.columns if c not in ("rule", "verdict")]
    paired = places.select("host", "path", F.struct(*kept).alias("page")).join(best, ["host", "path"], "left")
    return paired.select("page.*", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))
