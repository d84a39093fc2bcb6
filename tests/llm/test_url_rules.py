"""URL rules against a plain-Python match of every URL with every rule."""

from __future__ import annotations

import re

import pytest

from checkpost.llm.columns import literal_rows
from checkpost.llm.url_rules import judge_urls

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("example.com", "/en/a", "allow"),
    ("example.com", "/en/ab", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
]
URLS = [
    None,
    "",
    "no scheme.com/en/",
    "http://",
    "http://example.com",
    "http://example.com/",
    "HTTP://EXAMPLE.com/en/",
    "http://example.com/en/a?x=/en/ab",
    "http://example.com/en/ab#t",
    "http://example.com/en/abc",
    "http://example.com/en/b",
    "http://m.www.example.com/en/b",
    "http://myexample.com/en/b",
    "http://a.net/es/é",
    "http://a.net/ES/",
    "http://net/es/\nx",
    "a\n://www.example.com/en/x://y",
    "http://É.Com/x",
    "http://..com//",
    "http://com." + "a." * 300 + "com/" + "z" * 5000,
]


def plain(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_same_as_plain_match(spark):
    rules = literal_rows(spark, RULES, ["host", "path", "verdict"])
    rows = [(i, u, "kept") for i, u in enumerate(URLS)] * 2
    pages = spark.createDataFrame(rows, "page_id int, url string, rule string").withColumnRenamed("rule", "verdict")
    got = judge_urls(pages, rules, slices=3).collect()
    assert len(got) == len(rows)
    assert {tuple(r)[2:] for r in got} == {plain(u) for u in URLS}
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain(URLS[r.page_id])


@pytest.mark.parametrize("rules", [RULES, RULES[:1]])
def test_empty_table(spark, rules):
    pages = spark.createDataFrame([], "page_id int, url string")
    assert judge_urls(pages, literal_rows(spark, rules, ["host", "path", "verdict"])).count() == 0


def test_no_rules(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id int, url string")
    assert [r.verdict for r in judge_urls(pages, none, default="block").collect()] == ["block"]
