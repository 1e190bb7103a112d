"""Verdicts for urls against a plain loop over the rules, and the exactness of the filter cascade."""

import re

from pyspark.sql import functions as F

from tablewright.llm.queries import URL_RULES
from tablewright.llm.url_filter import build_cascade, in_cascade, judge_urls

URLS = [
    None, "", "example.org/es/", "https://example.org/es/a?x=/en/1#y", "http://WWW.Example.ORG/en/12", "http://example.org", "https://notexample.org/es/1",
    "https://shop.example.com/de/x", "https://example.com/de", "https://com/fr/", "https://a.org#://b.com/de/", "ftp://x.org/EN/1", "https://x.net/://y.org/",
    "https://user@x.org:80/en/1", "https://ÄÖ.org/ß?", "://org/", "http:///de/", "https://example.org/en/1", "http://x.com/fr/é", "http://org.com/", "a\nb://q.org/x\ny",
]


def judged(url, rules, otherwise="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.key), default=None)
    return host, path, best and best.key, best.verdict if best else otherwise


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "k", "r") for i, u in enumerate(URLS * 3)], "page_id long, url string, key string, rule string")
    found = judge_urls(pages, URL_RULES).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found} == {i: judged(u, URL_RULES) for i, u in enumerate(URLS * 3)}


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0
    assert [tuple(r) for r in judge_urls(pages, []).collect()] == [(1, "a.org", "/", None, "allow")]


def test_cascade_is_exact_over_the_corpus(spark):
    keys = spark.range(30_000).select(F.concat(F.lit("key-"), "id").alias("key"), (F.col("id") % 97 == 0).alias("listed"))
    levels = build_cascade(keys.where("listed").select("key"), keys.select("key"))
    assert len(levels) > 1
    assert keys.where(in_cascade(levels, F.col("key")) != F.col("listed")).count() == 0
