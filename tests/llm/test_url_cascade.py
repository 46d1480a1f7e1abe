"""Address verdicts against a plain search through all rules. All addresses are made up."""

import random

import pytest

from relgate.llm import url_cascade

RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.a.net", "/", "block"), ("com", "/x", "allow"), ("q.com", "", "block")]
ODD = [
    None, "", "no scheme.net/", "http://", "http:///path", "http://NET/", "http://net", "x://y://a.net/en/1", "http://a.net/en",
    "http://a.net/en/?q#f", "http://a.net?/en/", "http://xa.net/en/", "http://É.A.NET/en/é", "http://net\n.a.net/en/a\nb",
    "http://a.net:80/en/", "http://" + "a." * 3000 + "net/" + "en/" * 3000, "http://ads-x.com/x", "http://ads-x.com/", "http://..com/x",
]


def expected(url, listed):
    host, path = "", ""
    if url and "://" in url:
        address = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, _, path = address.partition("/")
        path = "/" + path if "/" in address else ""
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    if fits:
        return (host, path, *max(fits)[2:])
    return host, path, None, "block" if any(f".{host}".endswith(f".{h}") for h in listed) else "allow"


@pytest.fixture(scope="module")
def urls():
    draw = random.Random(4)
    parts = ["a", "b", "q", "net", "com", "org", "ads-x", "n1"]
    made = [
        f"http{draw.choice(['', 's'])}://{'.'.join(draw.choices(parts, k=draw.randint(1, 4)))}{draw.choice(['', '/', '/en/', '/x/y', '/xen?a'])}"
        for _ in range(3000)
    ]
    return ODD + made + made[:50]


def test_verdicts_equal_plain_search(spark, urls):
    pages = spark.createDataFrame([(i, u, "kept", "old") for i, u in enumerate(urls)], "page_id int, url string, keys string, host string")
    listed = ["ads-x.com", "b.q.org", "n1.org", "unseen.example"]
    hosts = spark.createDataFrame([(h,) for h in [*listed, listed[0], None, ""]], "host string")
    found = url_cascade.judge_pages(pages, url_cascade.rule_table(spark, RULES), hosts)
    assert found.columns == ["page_id", "url", "keys", "host", "path", "rule", "verdict"]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {i: expected(u, listed) for i, u in enumerate(urls)}


def test_cascade_is_exact_for_its_universe(spark):
    # With a tenth of the keys listed, the first filter alone is wrong about thousands of them.
    keys = spark.range(60_000).selectExpr("xxhash64(id) as first", "xxhash64(id, 1) as second", "id % 10 = 0 as listed").cache()
    cascade = url_cascade.build_cascade(keys)
    rows = keys.toArrow()
    answers = cascade.listed(rows["first"].to_numpy(), rows["second"].to_numpy())
    assert len(cascade.levels) > 2
    assert (answers == rows["listed"].to_numpy()).all()
    with pytest.raises(ValueError, match="bytes"):
        url_cascade.build_cascade(keys, max_bytes=1000)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.net/en/"), (2, None)], "page_id int, url string")
    rules, hosts = url_cascade.rule_table(spark), spark.createDataFrame([], "host string")
    assert url_cascade.judge_pages(pages.limit(0), rules, hosts).count() == 0
    assert {(r.rule, r.verdict) for r in url_cascade.judge_pages(pages, rules.limit(0), hosts).collect()} == {(None, "allow")}


def test_suspect_hosts(spark):
    names = ["www.cheap-pills.shop.example", "adults.example", "x.ads", "a.spam.b.casino2.org", "ADS.com", "", "plain.org"]
    pages = spark.createDataFrame([(f"http://{n}/a",) for n in names] + [(None,)], "url string")
    assert sorted(r.host for r in url_cascade.suspect_hosts(pages).collect()) == ["ads.com", "casino2.org", "cheap-pills.shop.example"]
