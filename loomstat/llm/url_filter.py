"""Decide for each URL whether to fetch or keep it, from a list of URL rules.

Running every rule's regular expression on every URL costs rules x URLs.
Instead each rule is filed under one literal token that any URL it fits must
contain, and of its tokens the one that the fewest URLs contain.  The tokens of
a URL look up its candidate rules, and only those run their expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rule lists up to this length (a few MB) are sent to every executor; longer ones are joined by shuffle.
BROADCAST_RULES = 20_000


class Rule(NamedTuple):
    """`text` of a site rule is ``host/path-prefix`` and fits the host and its subdomains.

    Other rules are searched anywhere in ``.host/path?query``; ``*`` stands for any characters.
    """

    text: str
    verdict: str
    site: bool = True


SITE_RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)
#: Consulted for URLs that no site rule fits.
PATTERN_RULES = (
    Rule(".spam-farm.", "block", False),
    Rule(".casino.", "block", False),
    Rule("/login/", "block", False),
    Rule("/cart/*checkout/", "block", False),
    Rule("/tag/*/page/", "block", False),
)


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    """Rules with their regular expression and the literal tokens that a fitting URL must contain."""
    if not rules:
        return spark.sql("SELECT '' rule, '' verdict, true site, '' regex, '' token LIMIT 0")
    rows = F.array(*[F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"), F.lit(r.site).alias("site")) for r in rules])
    text = F.concat(F.when(F.col("site"), F.lit(".")).otherwise(F.lit("")), F.col("rule"))
    escaped = F.regexp_replace(F.regexp_replace(text, r"([^A-Za-z0-9*/_-])", r"\\$1"), r"\*", ".*")
    # A token counts only with a separator on both sides: at an open end the URL's token may go on.
    tokens = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), F.lit(0))
    return (
        spark.range(1)
        .select(F.inline(rows))
        .withColumn("regex", F.concat(F.when(F.col("site"), F.lit("^[^/?#]*")).otherwise(F.lit("")), escaped))
        .withColumn("token", F.explode(F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit("")))))
    )


def filter_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + PATTERN_RULES, default: str = "allow",
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """One row per row of `pages`: id, url, host, path, the deciding rule and the verdict.

    Site rules come before pattern rules, then the longest rule wins (of equally
    long ones the last in text order).  Without a fitting rule `rule` is null and
    the verdict is `default`; so it is for null URLs and those without ``://``.
    Repeated rows stay.  Other columns of `pages` are not read.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    rest = F.regexp_extract("url", r"^(?s:.*?)://[^?#]*((?s:.*))", 1)
    urls = (
        pages.select("url").where(F.contains("url", F.lit("://"))).distinct()
        .withColumn("subject", F.concat(F.lit("."), url_host(F.col("url")), url_path(F.col("url")), rest))
    )
    words = F.array_distinct(F.regexp_extract_all(F.translate("subject", UPPER, LOWER), F.lit("[a-z0-9]+"), F.lit(0)))
    tokens = urls.withColumn("token", F.explode(F.array_append(words, F.lit(""))))

    table = _rule_table(spark, rules)
    small = F.broadcast if len(rules) <= BROADCAST_RULES else lambda df: df
    uses = tokens.join(small(table.select("token").distinct()), "token", "left_semi").groupBy("token").agg(F.count("*").alias("uses"))
    index = (
        table.join(small(uses), "token", "left")
        .groupBy("rule", "verdict", "site", "regex")
        .agg(F.min_by("token", F.struct(F.coalesce("uses", F.lit(0)), "token")).alias("token"))
    )
    best = F.max(F.struct("site", F.length("rule").alias("size"), "rule", "verdict")).alias("best")
    decided = tokens.join(small(index), "token").where("subject rlike regex").groupBy("url").agg(best)
    return pages.join(decided, "url", "left").select(
        id_col, "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"), F.col("best.site").alias("by_site_rule"),
    )
