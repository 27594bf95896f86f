"""URL filtering with rules found by their rarest literal token.

A rule names a host and the start of a path.  Its pattern is only tried on URLs
that contain the one token of the rule which is rarest among all URLs, so the
work per URL hardly grows with the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefield.session import broadcast_if_small
from rarefield.sources.tables import table

#: (verdict, host and start of the path)
EXAMPLE_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]
#: Verdict on a URL that no rule fits.
DEFAULT_VERDICT = "allow"
_NOT_TOKEN = "[^a-z0-9]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, in small letters."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _CAPITALS, _CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_rows(rules: Sequence[tuple[str, str]]) -> list[tuple[str, str, str, list[str]]]:
    """(rule, verdict, pattern, tokens) of each rule.

    The last token of a path may go on in a URL, so only tokens that are closed
    on both sides can be looked up.  Subdomains end where the path begins, so a
    host named further on in a path fits no rule.
    """
    rows = []
    for verdict, rule in rules:
        host, _, path = rule.partition("/")
        closed = re.split(_NOT_TOKEN, host.lower()) + re.split(_NOT_TOKEN, f"/{path.lower()}")[:-1]
        pattern = rf"^([^/]*\.)?{re.escape(host.lower())}/{re.escape(path)}"
        rows.append((rule, verdict, pattern, sorted({t for t in closed if t})))
    return rows


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """Judge every distinct URL, as (url, host, path, rule, verdict).

    A rule fits its host and all subdomains if the URL's path begins with the
    rule's path.  The longest fitting rule wins, then the first in
    alphabetical order.  ``rule`` is null where none fits.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(url).alias("url")).distinct()
    urls = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    address = F.concat("host", "path")
    tokens = urls.select("url", address.alias("address")).select(
        "url", "address", F.explode(F.array_distinct(F.split(F.lower("address"), _NOT_TOKEN))).alias("token")
    )
    listed = spark.createDataFrame(
        _rule_rows(rules), "rule string, verdict string, pattern string, tokens array<string>"
    )
    wanted = listed.select("rule", "verdict", "pattern", F.explode("tokens").alias("token"))
    known = broadcast_if_small(wanted.select("token").distinct(), len(rules) * 8)
    counts = tokens.join(known, "token").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = F.min_by("token", F.struct("urls", "token")).alias("token")
    index = (
        wanted.join(counts, "token")
        .groupBy("rule", "verdict", "pattern")
        .agg(rarest, F.count("*").alias("_found"))
        .join(listed.select("rule", F.size("tokens").alias("_all")), "rule")
        .where("_found = _all")  # a token that no URL has rules the whole rule out
    )
    fitting = (
        tokens.join(broadcast_if_small(index, len(rules)), "token")
        .where(F.expr("address rlike pattern"))
        .groupBy("url")
        .agg(
            F.min_by(
                F.struct("rule", "verdict"), F.struct(-F.length("rule"), F.col("rule"))
            ).alias("best")
        )
    )
    return urls.join(fitting, "url", "left").select(
        "url",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )


def page_verdicts(
    spark: SparkSession, tables_dir: str, rules: Sequence[tuple[str, str]] = EXAMPLE_RULES
) -> DataFrame:
    """Judge the URL of every page: page_id, host, path, rule and verdict.

    A null URL and one without "://" have an empty host and path, and no rule
    fits them.
    """
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages.where(F.col("url").isNotNull()), rules)
    return pages.join(judged, "url", "left").select(
        "page_id",
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )


PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages
), rules (rule, verdict) AS (
    VALUES ('example.net/en/', 'allow'), ('example.com/de/', 'block'), ('org/fr/', 'allow'),
           ('net/', 'block')
), fitting AS (
    SELECT host, path, max_by(rule, length(rule)) AS rule, max_by(verdict, length(rule)) AS verdict
    FROM (SELECT DISTINCT host, path FROM parts) AS p, rules
    WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
      AND starts_with(path, substr(rule, instr(rule, '/')))
    GROUP BY host, path
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN fitting USING (host, path)
"""
