"""Judge URLs by a list of host and path rules, the way safe-browsing lists are searched.

Each URL is expanded into its host's suffixes, and for those that rules know, into
its path's prefixes.  An expression meets a rule by an equi-join on four bytes of
its SHA-256 digest; the full digest and the rule's path then confirm the match.  The
longest fitting rule wins.  No URL is ever compared with the whole list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.tables import read_table

#: Rules that ``page_verdicts`` applies: host and path prefix, and what becomes of a page that fits.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), LETTERS, LETTERS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(host: Column, most: Column) -> Column:
    """The host's last 1, 2, ... labels, ``most`` at most."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), most)),
                       lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _prefixes(path: Column, most: Column) -> Column:
    """The path up to its 1st, 2nd, ... slash, ``most`` at most; the empty prefix comes first."""
    parts = F.split(path, "/", -1)
    return F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, most)),
                       lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.when(n > 0, "/").otherwise("")))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def apply_rules(urls: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule (host and path of the winning rule, or null) and verdict to ``urls``.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains
    if the URL's path starts with the rule's.  The longest rule (host and path
    together) wins; among equally long ones the one that sorts last, and for the
    same rule given twice, ``block``.  A URL without ``://``, or null, has an empty
    host and path and gets ``otherwise``, as does one that no rule fits.  Columns
    of ``urls`` that have the name of a new one are replaced.
    """
    rules = rules.select(
        F.translate("host", LETTERS, LETTERS.lower()).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"),
        F.col("verdict").alias("rule_verdict")).where("rule_host IS NOT NULL")
    # A path need not end in a slash: the join finds it by its last slash, the comparison below confirms the rest.
    rules = rules.withColumn("up_to_slash", F.regexp_extract("rule_path", r"(?s)\A(.*/)?", 0))
    depth = rules.agg(F.max(F.size(F.split("rule_host", r"\.", -1))).alias("labels"),
                      F.max(F.size(F.split("up_to_slash", "/", -1)) - 1).alias("slashes")).first()
    key = _digest(F.concat("rule_host", F.lit(" "), "up_to_slash"))
    rules = rules.select("rule_host", "rule_path", "rule_verdict", key.alias("rule_digest"), F.substring(key, 1, 4).alias("short"))

    url = F.col(url_col)
    pages = (urls.drop("host", "path", "rule", "verdict")
             .withColumn("host", url_host(url)).withColumn("path", url_path(url)))
    judged = pages.select("host", "path").distinct()
    hosts = judged.select("host", "path", F.explode(_suffixes(F.col("host"), F.lit(depth.labels or 1))).alias("suffix"))
    expressions = hosts.select("host", "path", F.explode(F.transform(
        _prefixes(F.col("path"), F.lit(depth.slashes or 0)),
        lambda prefix: _digest(F.concat("suffix", F.lit(" "), prefix)))).alias("digest"))
    found = (expressions.withColumn("short", F.substring("digest", 1, 4)).join(rules, "short")
             .where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    best = (found.groupBy("host", "path")
            .agg(F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best"))
            .select(F.col("host").alias("best_host"), F.col("path").alias("best_path"), "best.rule", "best.verdict"))
    return (pages.join(best, (F.col("host") == F.col("best_host")) & (F.col("path") == F.col("best_path")), "left")
            .drop("best_host", "best_path").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise))))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by ``PAGE_RULES``; pages that no rule fits are allowed."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return apply_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")


#: What ``page_verdicts`` returns, stated without expressions or digests.
PAGE_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES
  ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
fitting AS (
  SELECT p.*, rule_host || rule_path AS rule, verdict
  FROM parts p LEFT JOIN rules ON ('.' || host) LIKE ('%.' || rule_host) AND starts_with(path, rule_path))
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM fitting
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC NULLS LAST) = 1
"""
