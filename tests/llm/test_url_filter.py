"""Listed rules, url parts and mined rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from obslake.llm.url_filter import judge_urls, mine_rules, parts

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Made-up urls with host, path, rule and verdict where nothing is mined.
CASES = [
    ("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
    ("https://m.example.com/de/1", "m.example.com", "/de/1", "example.com/de/", "block"),
    ("x://b.org/fr/?a://c.net/", "b.org", "/fr/", "org/fr/", "allow"),
    ("http://b.net?x", "b.net", "", None, "allow"),
    ("http://b.net#/x", "b.net", "", None, "allow"),
    ("http://ÄB.org/\n/fr/", "Äb.org", "/\n/fr/", None, "allow"),
    ("no url/net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_listed_rules(spark):
    none = mine_rules(spark.createDataFrame([], "url string, bad boolean"))
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)] * 2, "page_id int, url string, host string")
    for r in judge_urls(pages, RULES, none).collect():
        assert (r.url, r.host, r.path, r.rule, r.verdict) == CASES[r.page_id]
    assert judge_urls(pages, RULES, none).count() == 2 * len(CASES)


def test_against_every_rule_and_url(spark):
    # Made-up urls and mined rules; one rule has a part that all urls share.
    urls = [f"http://s{i % 4}.x.com/{'ab'[i % 2]}/{i % 5}?q={i % 3}" for i in range(60)]
    rules = [["host com", "path a"], ["path 3", "query q=1"], ["host s2.x.com", "path b", "path 4"], ["path none"]]
    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, _blocked string")
    got = judge_urls(pages, {}, spark.createDataFrame([(r,) for r in rules], "when array<string>")).select("*", parts(F.col("url")).alias("p")).collect()
    assert all((r.verdict == "block") == any(set(rule) <= set(r.p) for rule in rules) and r._blocked == "mine" for r in got)
    assert {r.verdict for r in got} == {"allow", "block"} and len(got) == 60


def test_mined_rules(spark):
    urls = [(f"http://s{i % 9}.{'pills' if i % 3 == 0 else 'news'}.com/{'buy' if i % 2 else 'read'}/{i}", i % 6 == 3) for i in range(600)]
    labelled = spark.createDataFrame([*urls, (None, True), ("http://x.org/", None)], "url string, bad boolean")
    mined = mine_rules(labelled, min_rows=20, min_confidence=0.95)
    got = judge_urls(labelled, {}, mined).where("url IS NOT NULL AND bad IS NOT NULL")
    assert got.where((F.col("verdict") == "block") != F.col("bad")).count() == 0
    assert judge_urls(labelled.limit(0), {}, mined).collect() == []
