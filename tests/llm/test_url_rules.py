"""URL rules against a plain version that tries every rule on every address."""

import itertools

import pytest

from forumflow.llm.url_rules import RULES, apply_url_rules

URLS = [
    None, "", "no address", "http://", "http:///en/x", "https://Example.NET/en/7?x=/de/", "https://a.b.example.net/en", "http://example.net",
    "http://example.net?q=1", "http://example.net/", "http://badexample.net/en/1", "ftp://x.example.com/de/a/b#c", "http://example.com/DE/1",
    "http://w.org/fr/", "http://w.org/fr", "http://org/fr/a//b", "http://net/x://y", "http://Ä.NET/ü/", "http://example.com:80/de/", "x://a.net./",
    "http://" + "a." * 300 + "net/" + "p/" * 300,
]


def plain(url, rules, default="allow"):
    rest = (url or "").partition("://")[2]
    at = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:at])
    path = rest[at:].partition("?")[0].partition("#")[0]
    fits = [(len(h), len(p), v, h + p) for h, p, v in rules if None not in (h, p, v) and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *((max(fits)[3], max(fits)[2]) if fits else (None, default)))


@pytest.mark.parametrize("rules", [
    RULES, [], [("example.net", "/e", "block"), ("net", "", "allow"), ("net", "", "block"), ("b.example.net", "/en", "allow"), (None, "/", "block"), ("", "", "block")]])
def test_verdicts_match_plain_version(spark, rules):
    rows = [(i, u, "clash") for i, u in enumerate(itertools.chain(URLS, URLS[5:7]))]
    out = apply_url_rules(spark.createDataFrame(rows, "page_id long, url string, rule string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert out.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {r.page_id: tuple(r)[2:] for r in out.collect()} == {i: plain(u, rules) for i, u, _ in rows}


def test_empty_table(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert apply_url_rules(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_columns_with_the_names_of_steps_stay(spark):
    pages = spark.createDataFrame([("https://a.example.net/x", "mine", 1)], "url string, best string, digest int")
    found = apply_url_rules(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).first()
    assert (found.best, found.digest, found.rule) == ("mine", 1, "net/")
