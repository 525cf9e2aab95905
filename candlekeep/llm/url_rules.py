"""Allowing and blocking pages by rules on host and path.

A rule names a host and the start of a path. It fits a URL if the URL's host is the rule's or a
subdomain of it, and the URL's path starts with the rule's. Of the rules that fit, the longest
(host and path together) decides; among equally long ones the one with the longer host, then
``block``. A URL that no rule fits gets the default verdict.

1. Each URL is expanded into expressions: every suffix of its host with every directory that its
   path starts with, as deep as some rule goes.
2. Expressions are joined with the rules on the first characters of their SHA-256 digests, so the
   join key is short however long the rules are.
3. A candidate counts if the full digests are equal and the URL's path starts with the rule's.
4. What decides is one number per rule (its lengths and verdict), so the largest one per URL is
   found by partial sums before anything is shuffled.

A list of at most ``BROADCAST_RULES`` rules is sent to all tasks. A longer one is joined by
shuffling, with each rule copied to ``SALTS`` partitions, because expressions such as ``com/`` are
part of most URLs.

Defined cases: a null URL, or one without ``://``, has an empty host and path, which no rule fits.
The host is taken as written, with port and user name, except that A to Z become lower case. Rules
without a host or verdict are ignored, a null path counts as empty. Repeated URLs each get their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.llm.texts import materialize

ALLOW, BLOCK = "allow", "block"
#: Hex digits of a digest that serve as join key.
SHORT = 8
BROADCAST_RULES = 200_000
SALTS = 32

#: The rules of the pages job: host, path, verdict.
PAGE_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to a slash, query or fragment; and from there the path."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def _parts(text: Column, separator: str) -> Column:
    """How often ``separator`` occurs."""
    return F.length(text) - F.length(F.replace(text, F.lit(separator), F.lit("")))


def _directory(path: Column) -> Column:
    """The path up to its last slash, that one included."""
    return F.regexp_extract(path, r"^((?s:.*)/)", 1)


def prepared_rules(rules: DataFrame) -> DataFrame:
    """short, digest, path and precedence of each rule, with its numbers of host labels and directories."""
    path = F.coalesce("path", F.lit(""))
    host = lower_ascii(F.col("host"))
    plain = rules.where("host != '' and verdict is not null").select(host.alias("host"), path.alias("path"), "verdict")
    digest = F.sha2(F.concat("host", _directory(F.col("path"))), 256)
    blocks = F.when(F.col("verdict") == BLOCK, 1).otherwise(0)
    length = (F.length("host") + F.length("path")).cast("long")
    precedence = F.shiftleft(length, 32) + F.shiftleft(F.length("host").cast("long"), 1) + blocks
    return plain.select(
        F.substring(digest, 1, SHORT).alias("short"),
        digest.alias("digest"),
        F.col("path").alias("start"),
        precedence.alias("precedence"),
        (_parts(F.col("host"), ".") + 1).alias("labels"),
        _parts(F.col("path"), "/").alias("directories"),
    )


def expressions(labels: int, directories: int) -> Column:
    """Host suffixes joined with directories, for the columns host and path."""
    hosts = F.transform(F.sequence(F.lit(1), F.least(_parts(F.col("host"), ".") + 1, F.lit(labels))), lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k))
    depth = F.least(_parts(F.col("path"), "/"), F.lit(directories))
    starts = F.transform(F.sequence(F.lit(0), depth), lambda k: F.when(k == 0, F.lit("")).otherwise(F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), k), F.lit("/"))))
    every = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda s: F.concat(h, s))))
    return F.when(F.col("host") != "", every).otherwise(F.array().cast("array<string>"))


def judge(urls: DataFrame, rules: DataFrame, key: str, url: str = "url", default: str = ALLOW, broadcast_rules: int = BROADCAST_RULES) -> DataFrame:
    """Per row of ``urls``: its ``key``, host, path, the deciding rule (null without one) and the verdict.
    ``rules`` has the columns host, path and verdict."""
    rules = materialize(prepared_rules(rules))
    size = rules.agg(F.count(F.lit(1)).alias("n"), F.max("labels").alias("labels"), F.max("directories").alias("directories")).first()
    host, path = host_and_path(F.col(url))
    # Written first, so that a row keeps its number when a task is repeated.
    rows = materialize(urls.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), host.alias("host"), path.alias("path")))
    # A null stands for the URL itself, which stays without any rule.
    own = F.concat(F.array(F.lit(None).cast("string")), expressions(size["labels"] or 0, size["directories"] or 0) if size["n"] else F.array().cast("array<string>"))
    expanded = rows.withColumn("expression", F.explode(own)).withColumn("full", F.sha2("expression", 256))
    # Without an expression the key is the row's number, so that these rows don't meet in one task.
    expanded = expanded.withColumn("short", F.coalesce(F.substring("full", 1, SHORT), F.col("row").cast("string")))
    rules = rules.select("short", "digest", "start", "precedence")
    if size["n"] <= broadcast_rules:
        joined = expanded.join(F.broadcast(rules), "short", "left")
    else:
        copies = rules.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = expanded.withColumn("salt", F.col("row") % SALTS).join(copies, ["short", "salt"], "left")
    fits = (F.col("full") == F.col("digest")) & F.startswith("path", "start")
    best = joined.groupBy("row", "key", "host", "path").agg(F.max(F.when(fits, F.col("precedence"))).alias("best"))
    of_host = F.shiftright(F.col("best").bitwiseAND((1 << 32) - 1), 1).cast("int")
    of_path = F.shiftright("best", 32).cast("int") - of_host
    verdict = F.when(F.col("best").bitwiseAND(1) == 1, BLOCK).when(F.col("best").isNotNull(), ALLOW).otherwise(default)
    return best.select(
        F.col("key").alias(key),
        "host",
        "path",
        F.when(F.col("best").isNotNull(), F.concat(F.right("host", of_host), F.left("path", of_path))).alias("rule"),
        verdict.alias("verdict"),
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page with the rule of PAGE_RULES that decides on its URL, and the verdict."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    return judge(pages, spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string"), "page_id")


#: The same verdicts in DuckDB's SQL, by comparing every URL with every rule.
JUDGED_PAGES_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), cut AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(rest, ''), '^([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(rest, ''), '^[^/?#]*([^?#]*)', 1) AS path
    FROM cut
)
SELECT p.page_id, p.host, p.path,
       max_by(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(max_by(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY p.page_id, p.host, p.path
"""
