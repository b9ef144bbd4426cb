"""URL rules against a check of every rule for every URL."""

import random

from alertlens.llm.url_rules import judged

PAGES, RULES = "page_id long, url string, host string, start string", "host string, path string, verdict string"


def expected(url, rules, otherwise="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    at = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:at]), rest[at:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p or ""), len(h), h.lower() + (p or ""), v) for h, p, v in rules
            if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, otherwise)


def test_rules_nest_in_hosts_and_paths(spark):
    draw = random.Random(5)
    labels = ["net", "org", "a", "b", "a-b", "ab", "é", ""]
    host = lambda most: ".".join(draw.choice(labels) for _ in range(draw.randint(1, most)))
    path = lambda: "".join(draw.choice(["/", "a", "b/", "/a"]) for _ in range(draw.randint(0, 4)))
    rules = [(host(3), path() or None, draw.choice(["allow", "block"])) for _ in range(150)] + [(None, "/", "block"), ("B.Net", "/A", "block")]
    urls = [f"http://{host(5)}/{path()}{draw.choice(['', '?q=/a', '#x'])}" for _ in range(1500)]
    urls += [None, "", "a.net/b", "http://", "HTTP://A.Net", "x://b.net?u=http://org/", "s://q.b.net/A\n/b", "http://a.net./", "http://a.net:80/"]
    urls += ["http://hot.net/a"] * 500
    frame = spark.createDataFrame([(i // 2, u, "own", "own") for i, u in enumerate(urls)], PAGES)
    got = judged(frame.repartition(5), spark.createDataFrame(rules, RULES)).collect()
    want = [(i // 2, *expected(u, rules)) for i, u in enumerate(urls)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_no_rules_and_no_pages(spark):
    frame, rules = spark.createDataFrame([(None, "http://a.net/x", "", "")], PAGES), spark.createDataFrame([("net", "", "block")], RULES)
    assert judged(frame, rules.limit(0), otherwise="block").collect() == [(None, "a.net", "/x", None, "block")]
    assert judged(frame.limit(0), rules).count() == 0
