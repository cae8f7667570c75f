"""Street name corrections against a comparison of all names."""

from __future__ import annotations

import re
from collections import Counter

from placestats.operators.address_join import range_join
from placestats.operators.segments import segment_intervals
from placestats.operators.spelling import nearest_names
from placestats.plans import segments
from placestats.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest_by_comparing(texts, names):
    out = set()
    for group, text in set(texts) - set(names):
        near = {
            n: d
            for g, n in set(names)
            if g == group and re.sub("[^0-9]", "", n) == re.sub("[^0-9]", "", text) and (d := edits(text, n)) <= 2
        }
        out |= {(group, text, n, d) for n, d in near.items() if d == min(near.values())}
    return out


def test_short_long_and_accented_names(spark):
    names = ["a", "ab", "broadway", "9 st", "90 st", "peña av", "x" * 200, "west 34 street", "main st", "maine st"]
    texts = ["", "b", "abc", "broadway ", "roadwa", "91 st", "pena av", "peñ av", "x" * 198, "x" * 203, "est 34 streett", "mains st", "ab"]
    t, n = [(g, x) for g in (1, 2) for x in texts], [(1, x) for x in names] + [(2, "broadwax")]
    got = nearest_names(spark.createDataFrame(t, "borough int, street string"), spark.createDataFrame(n, "borough int, name string"), "borough")
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == nearest_by_comparing(t, n)


def test_corrections_match_a_comparison_of_all_names(spark, sf001):
    cleaned = segments.clean_tickets(spark, sf001)
    intervals = segment_intervals(read_table(spark, sf001, "street_segments"))
    tickets = [(r.borough, r.street) for r in cleaned.select("borough", "street").collect()]
    names = [(r.borough, r.name) for r in intervals.select("borough", "name").collect() if r.borough and r.name]
    want = nearest_by_comparing(tickets, names)
    rows = segments.street_name_corrections(spark, sf001).collect()
    assert {(r.borough, r.street, r.name, r.distance) for r in rows} == want and len(rows) == len(want)
    n = Counter(tickets)
    assert all(r.tickets == n[r.borough, r.street] for r in rows)
    for r in rows[:3]:
        renamed = cleaned.where((cleaned.borough == r.borough) & (cleaned.street == r.street))
        renamed = renamed.selectExpr("monotonically_increasing_id() AS row", "borough", f"'{r.name}' AS street", "side", "house_key")
        assert r.recovered == range_join(renamed, intervals).select("row").distinct().count()
