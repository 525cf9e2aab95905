"""URL rules against a comparison of every URL with every rule."""

from __future__ import annotations

import random

from candlekeep.llm import url_rules
from tests.compare import assert_same_rows, duckdb_result

RULE_SCHEMA = "host string, path string, verdict string"


def _expected(url: str | None, rules: list[tuple]) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [
        (len(h) + len(p or ""), len(h), v == "block", h + (p or ""), v)
        for h, p, v in rules
        if h and v and (host == h or host.endswith("." + h)) and path.startswith(p or "")
    ]
    return (host, path, max(fits)[3], max(fits)[4]) if fits else (host, path, None, "allow")


def test_pages_match_sql(spark, small_root):
    assert_same_rows(url_rules.judged_pages(spark, small_root), duckdb_result(small_root, url_rules.JUDGED_PAGES_SQL))


def test_random_rules_and_odd_urls(spark):
    pick = random.Random(5)
    host = lambda: ".".join(pick.choices(["a", "b", "com", "x-y"], k=pick.randint(1, 4)))
    path = lambda: "".join(pick.choices(["/", "en", "e", "/a/", "."], k=pick.randint(0, 4)))
    rules = [(host(), p if not p or p[0] == "/" else "/" + p, pick.choice(["allow", "block"])) for p in (path() for _ in range(60))]
    rules += [("com", None, "block"), ("", "/", "block"), (None, "/", "block"), ("a", "/", None)]
    urls = [f"http://{host()}/{path()}{pick.choice(['', '?q=/en/', '#x'])}" for _ in range(300)]
    urls += [None, "", "no scheme/en/", "http://", "http:///en/", "HTTP://A.Com/en/\n/x", "http://É.com/en/", "http://a.com?x=http://b/", "x" * 5000 + "://a.b.com/en/" + "/a" * 3000]
    urls += urls[:20]
    rows = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page long, url string, host string")
    expected = {i: (i, *_expected(u, rules)) for i, u in enumerate(urls)}
    table = spark.createDataFrame(rules, RULE_SCHEMA)
    for most in (url_rules.BROADCAST_RULES, 0):
        found = {r["page"]: tuple(r) for r in url_rules.judge(rows, table, "page", broadcast_rules=most).collect()}
        assert found == expected


def test_empty_tables(spark):
    rules = spark.createDataFrame([], RULE_SCHEMA)
    urls = spark.createDataFrame([(1, "http://a.com/")], "id long, url string")
    assert [tuple(r) for r in url_rules.judge(urls, rules, "id").collect()] == [(1, "a.com", "/", None, "allow")]
    some = spark.createDataFrame([("com", "/", "block")], RULE_SCHEMA)
    assert url_rules.judge(urls.limit(0), some, "id").count() == 0
