"""Address rules against a plain loop; all pages, hosts and rules are made up."""

from __future__ import annotations

import re

from matchday.llm.url_rules import RULES, judge_pages

SCHEMA = "page_id long, url string, html string, rule string"


def _rules(spark, rows=RULES):
    return spark.createDataFrame(list(rows), "host string, path string, verdict string")


def _own_rule(url):
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_longest_rule_of_host_and_subdomains(spark):
    urls = ["http://a.net/x", "https://EXAMPLE.net/en/1?q#f", "https://www.example.net/de/1", "http://m.example.com/de/",
            "http://example.com/d", "http://myexample.com/de/9", "http://x.org/fr/1#t", "http://x.org/fr?/fr/", "http://net/",
            "no address", "", None, "http://", "http://a.net?x=/", "ftp://b.a.net//", "http://a.net/x"]
    rows = spark.createDataFrame([(i, u, None, "clash") for i, u in enumerate(urls)], SCHEMA)
    got = {r["page_id"]: r for r in judge_pages(rows, _rules(spark)).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = _own_rule(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule), url
        if verdict:
            assert got[i]["verdict"] == verdict, url
    assert got[13]["verdict"] == "block"  # without a path it leads to the blocked address with one
    assert {got[i]["verdict"] for i in (4, 5, 7, 9, 10, 11, 12)} == {"allow"}


def test_decisions_reach_aliases_and_explicit_allow_comes_first(spark):
    def canonical(link):
        return f"<html><head><link href='{link}' rel=canonical></head><p>text</p>"
    pages = [
        (1, "http://short.com/1", canonical("https://bad.net/a?x=1&amp;y=2")),
        (2, "http://other.com/2", '<meta http-equiv="Refresh" content="0; URL=http://short.com/1">'),
        (3, "http://third.com/3/", None),
        (4, "http://copy.com/4", canonical("//www.example.net/en/4")),
        (5, "http://copy.com/5", canonical("http://copy.com/4")),
        (6, "http://mirror.net/4", canonical("http://copy.com/4")),
        (7, "http://x.org/fr/7", canonical("http://bad.net/a?x=1&y=2")),
        (8, "http://free.com/a/8", canonical("9")),
        (9, "http://free.com/a/9?utm_source=feed", "<link rel='stylesheet' href='http://bad.net/'>"),
        (10, "http://away.com/", ""),
    ]
    rows = spark.createDataFrame([(*p, None) for p in pages], SCHEMA)
    redirects = spark.createDataFrame([("http://third.com/3", "http://gone.net/"), (None, "http://bad.net/"),
                                       ("http://away.com", "http://away.com/")], "source string, target string")
    got = {r["page_id"]: r["verdict"] for r in judge_pages(rows, _rules(spark), redirects).collect()}
    # 7 is allowed by its own rule, and through it all that lead to the same page, unless a rule blocks them.
    assert got == {1: "allow", 2: "allow", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "allow", 8: "allow",
                   9: "allow", 10: "allow"}
    got = {r["page_id"]: r["verdict"] for r in judge_pages(rows.where("page_id <> 7"), _rules(spark), redirects).collect()}
    assert (got[1], got[2]) == ("block", "block")


def test_no_pages_no_rules_and_a_chain_of_redirects(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert judge_pages(empty, _rules(spark)).count() == 0
    chain = spark.createDataFrame([(i, f"http://s.com/{i}", f"<link rel=canonical href='/{i + 1}'>", None) for i in range(40)]
                                  + [(40, "http://s.com/40", "<link rel=canonical href=http://end.net/>", None)] * 2, SCHEMA)
    assert {r["verdict"] for r in judge_pages(chain, _rules(spark)).collect()} == {"block"}
    free = judge_pages(chain, _rules(spark).limit(0))
    assert free.count() == 42 and free.where("verdict <> 'allow' or rule is not null").count() == 0
