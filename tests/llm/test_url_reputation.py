"""URL parts, rules and host reputation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from placestats.llm.url_reputation import Rule, domain_of, judge, reputation, suffix_of
from pyspark.sql import functions as F

RULES = [Rule("allow", "org/"), Rule("block", "bad.org/x/"), Rule("block", "com/de/"), Rule("allow", "com/fr/")]


def test_parts_and_longest_rule(spark):
    rows = [
        (1, "HTTP://A.Bad.ORG/x/1?q#f", "a.bad.org", "/x/1", "bad.org/x/", "block"),
        (2, "http://bad.org/y", "bad.org", "/y", "org/", "allow"),
        (3, "http://notbad.org?x=/x/", "notbad.org", "", None, "allow"),
        (4, None, "", "", None, "allow"),
        (5, "no scheme/x", "", "", None, "allow"),
        (6, "a://b.net/c://d", "b.net", "/c://d", None, "allow"),
        (6, "a://b.net/c://d", "b.net", "/c://d", None, "allow"),
        (None, "x://org/\n", "org", "/\n", "org/", "allow"),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string").selectExpr("*", "1 AS host", "2 AS row", "3 AS rule")
    got = judge(df, RULES).select("page_id", "url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, rows))
    assert judge(df.limit(0), RULES).collect() == []


def test_hosts_inherit_from_their_domain(spark):
    pages = [(f"http://{h}.junk.com/de/{i}",) for h in ("a", "b", "c") for i in range(30)]
    pages += [(f"http://{h}.fine.com/fr/{i}",) for h in ("a", "b", "c") for i in range(30)]
    pages += [("http://a.junk.com/en/",), ("http://new.junk.com/en/",), ("http://new.fine.com/en/",), ("http://new.other.com/en/",)]
    got = {r.url: r.verdict for r in judge(spark.createDataFrame(pages, "url string"), RULES).where("rule IS NULL").collect()}
    assert got == {
        "http://a.junk.com/en/": "block", "http://new.junk.com/en/": "block",
        "http://new.fine.com/en/": "allow", "http://new.other.com/en/": "allow",
    }


def _posteriors(counts, z=1.645):
    """{level: {name: (mean, bound)}} from {(host, domain, suffix): (pages, blocked)}."""
    pages, blocked = (sum(c[i] for c in counts.values()) for i in (0, 1))
    above, out = defaultdict(lambda: (blocked + 0.5) / (pages + 1)), {}
    for level in (2, 1, 0):
        rates, parent = defaultdict(lambda: [0, 0]), {}
        for names, (n, b) in counts.items():
            rates[names[level]][0] += n
            rates[names[level]][1] += b
            parent[names[level]] = names[level + 1] if level < 2 else None
        centre = {x: above[parent[x]] for x in rates}
        excess = sum((n - 1) * centre[x] * (1 - centre[x]) for x, (n, _) in rates.items())
        varies = sum(n * (b / n - centre[x]) ** 2 - centre[x] * (1 - centre[x]) for x, (n, b) in rates.items())
        share = varies / excess if excess else 0
        prior = min(1000, 1 / share - 1) if share > 0.001 else 1000
        above = {x: (centre[x] * prior + b) / (n + prior) for x, (n, b) in rates.items()}
        out[("host", "domain", "suffix")[level]] = {x: (m, m - z * (m * (1 - m) / (rates[x][0] + prior + 1)) ** 0.5) for x, m in above.items()}
    return out


def test_posteriors_equal_plain_ones(spark):
    rng = random.Random(2)
    counts = {}
    for suffix in ("com", "net", "co.uk"):
        for d in range(6):
            bad = rng.random()
            for h in range(rng.randint(1, 5)):
                n = rng.choice([1, 3, 50])
                counts[f"h{h}.d{d}.{suffix}", f"d{d}.{suffix}", suffix] = (n, sum(rng.random() < bad for _ in range(n)))
    df = spark.createDataFrame([(names[0], *c) for names, c in counts.items()], "host string, pages long, blocked long")
    want = _posteriors(counts)
    for level, table in reputation(df).items():
        got = {r.name: (r.mean, r.bound) for r in table.collect()}
        assert got.keys() == want[level].keys()
        assert all(got[x] == pytest.approx(want[level][x], rel=1e-9) for x in got)


def test_registered_domains(spark):
    hosts = {"www.a.co.uk": ("a.co.uk", "co.uk"), "a.com": ("a.com", "com"), "x.y.de": ("y.de", "de"), "org": ("org", "org"), "": ("", "")}
    df = spark.createDataFrame([(h,) for h in hosts], "h string")
    got = {r.h: (r.d, r.s) for r in df.select("h", domain_of(F.col("h")).alias("d"), suffix_of(F.col("h")).alias("s")).collect()}
    assert got == hosts
