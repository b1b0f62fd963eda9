"""URL filtering by host-suffix and path-prefix rules.

A rule names a host and the start of a path and covers all subdomains.  Each URL
is expanded into the host-suffix and path-prefix expressions that a rule could
have written, these meet the rules in an equi-join on a short digest prefix, and
the full digest confirms the match.  Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import lower_ascii, read_table

DIGEST_PREFIX = 8
"""Hex digits of a digest that take part in the join."""

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
"""(host, path start, verdict) of the rules that :func:`url_verdicts` applies."""

NO_RULE = "allow"
"""Verdict of a URL that no rule covers."""


def _digests(df: DataFrame, expression: str) -> DataFrame:
    return (df.withColumn("digest", F.sha2(F.col(expression), 256))
            .withColumn("short", F.substring("digest", 1, DIGEST_PREFIX)))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has string columns ``host``, ``path`` and ``verdict``.  The longest
    matching rule wins (host and path together); of equally long ones the longer
    host, and of two verdicts for one rule ``block``.  A null URL or one without
    ``://`` has an empty host and path and gets :data:`NO_RULE`.  Repeated rows
    stay; columns of ``pages`` named like an added one are replaced.
    """
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    located = pages.drop(*{"host", "path", "rule", "verdict"} - {url}).withColumns({
        "host": F.coalesce(lower_ascii(F.regexp_extract(url, parts, 1)), F.lit("")),
        "path": F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))})

    # Which cuts a rule can need: so many host labels, so many path characters.  Their number
    # is bounded by how long hosts and paths are, not by how many rules there are.
    known = (_digests(rules.where("host is not null and path is not null")
                      .withColumn("rule", F.concat("host", "path")), "rule")
             .groupBy("short", "digest", "rule", F.length("host").alias("host_length"))
             .agg(F.max("verdict").alias("verdict")))
    cuts = [tuple(r) for r in rules.where("host is not null and path is not null").select(
        F.size(F.split("host", r"\.", -1)), F.length("path")).distinct().collect()]

    places = located.select("host", "path").distinct()
    expressions = places.withColumn("cut", F.explode(F.array(*[
        F.struct(F.lit(labels).alias("labels"), F.lit(chars).alias("chars"))
        for labels, chars in sorted(cuts)] or [F.struct(F.lit(1).alias("labels"), F.lit(-1).alias("chars"))])))
    expressions = expressions.where(
        (F.length("path") >= F.col("cut.chars")) & (F.col("cut.chars") >= 0)
        & (F.size(F.split("host", r"\.", -1)) >= F.col("cut.labels")))
    expressions = _digests(expressions.withColumn("expression", F.concat(
        F.array_join(F.slice(F.split("host", r"\.", -1), -F.col("cut.labels"), F.col("cut.labels")), "."),
        F.expr("substring(path, 1, cut.chars)"))), "expression").withColumnRenamed("digest", "full")

    order = F.struct(F.length("rule"), F.col("host_length"), F.col("verdict"))
    matched = (expressions.join(known, "short").where(F.col("full") == F.col("digest"))
               .groupBy("host", "path")
               .agg(F.max_by(F.struct("rule", "verdict"), order).alias("best")))
    # The columns of a page travel as one, so that none of their names meets one used here.
    page = located.select("host", "path", F.struct(*[f"`{c}`" for c in located.columns]).alias("page"))
    return page.join(matched, ["host", "path"], "left").select(
        "page.*", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(NO_RULE)).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of :data:`RULES` on every page's URL."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
