"""URL rules against a search of every rule for every URL."""

import random

from trilex.llm.url_rules import UrlRule, judge_urls, open_rules

RULES = [
    UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"), UrlRule("example.net", "/en/x", "block"),
    UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"), UrlRule("a.b.example.net", "/", "allow"),
]


def expected(url):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = min(fits, key=lambda r: (-len(r.name), r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_judge_urls_matches_search(spark):
    rng = random.Random(3)
    hosts = ["net", "example.net", "Example.NET", "xexample.net", "a.b.example.net", "b.example.net", "example.com",
             "www.example.com", "wiki.org", "org", "net.", ".net", "example.net:80", "", "é.org", "example.network"]
    paths = ["", "/", "/en/", "/en/x", "/en", "/de/1?q=/en/", "?x=/", "#/de/", "/fr/ü", "//en/"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    urls += [None, "", "no scheme", "a://b://net/", "http://net/\nline"]
    rows = [(i, u, "h") for i, u in enumerate(urls)] + [(None, "http://x.net/", "h"), (1, urls[1], "h")]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()
    assert len(got) == len(rows)
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, *expected(u))) for i, u, _ in rows)


def test_no_pages_and_no_rules(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
    page = spark.createDataFrame([(1, "http://net/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(page, []).collect()] == [(1, "net", "/", None, "allow")]


def test_nested_rules_stay_open():
    states = dict(open_rules(RULES))
    assert [name for _, name, _ in states["net.example."]] == ["example.net/en/x", "example.net/en/", "net/"]
    assert [name for _, name, _ in states["net.example/"]] == ["net/"]
    assert states["net/"] == []
