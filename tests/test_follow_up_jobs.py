"""Follow-up jobs against plain searches over the collected tables."""

from __future__ import annotations

import datetime
import itertools
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from placestats.operators.change_points import best_cuts
from placestats.operators.phrases import frequent_phrases
from placestats.operators.posts import parse_posts
from placestats.operators.tickets import clean_tickets
from placestats.plans import segments, words, zones
from placestats.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def _terms(spark, folder):
    return {r.term for r in read_table(spark, folder, "watch_terms").collect() if r.term}


def test_street_rewrites(spark, folder):
    opposite = defaultdict(Counter)
    for r in read_table(spark, folder, "street_segments").collect():
        full, label = ([w for w in (n or "").lower().split(" ") if w] for n in (r.full_name, r.label))
        if len(full) == len(label):
            for a, b in zip(full, label, strict=True):
                opposite[a][b] += 1
    rules = {a: c.most_common(1)[0][0] for a, c in opposite.items() if 2 * c.most_common(1)[0][1] > sum(c.values())}

    def standard(name):
        return " ".join(rules.get(w, w) for w in name.lower().split(" ") if w)

    by_name, by_form = defaultdict(set), defaultdict(set)
    for r in segments.segment_intervals(spark, folder).collect():
        if None not in (r.borough, r.name, r.low, r.high):
            by_name[r.borough, r.name, r.side].add((tuple(r.low), tuple(r.high)))
            if standard(r.name):
                by_form[r.borough, standard(r.name), r.side].add((tuple(r.low), tuple(r.high)))
    lost, found = Counter(), Counter()
    for r in segments.clean_tickets(spark, folder).collect():
        key = tuple(r.house_key)
        if not any(a <= key <= b for a, b in by_name[r.borough, r.street, r.side]):
            lost[r.borough, r.street] += 1
            found[r.borough, r.street] += any(a <= key <= b for a, b in by_form[r.borough, standard(r.street), r.side])
    want = {(b, s, standard(s), lost[b, s], n) for (b, s), n in found.items() if n}
    got = segments.street_rewrites(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def _worth(counts, cuts):
    ends = [0, *cuts, len(counts)]
    runs = [(sum(counts[a:b]), b - a) for a, b in itertools.pairwise(ends)]
    return sum(s * math.log(s / n) for s, n in runs if s) - math.log(len(counts)) * len(cuts)


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(4)
    rows = np.concatenate([rng.poisson(rng.choice([0, 1, 5, 20], size=(60, 3)).repeat(3, axis=1)), np.zeros((1, 9), int), np.full((1, 9), 4), [[0, 9] * 4 + [0]]])
    for row, got in zip(rows, best_cuts(rows.astype(float)), strict=True):
        every = [c for n in range(9) for c in itertools.combinations(range(1, 9), n)]
        most = max(_worth(row, c) for c in every)
        assert tuple(got) == next(c for c in every if _worth(row, c) >= most - 1e-9)


def test_segment_change_points(spark, folder):
    intervals = defaultdict(list)
    for r in segments.segment_intervals(spark, folder).collect():
        if None not in (r.borough, r.name, r.low, r.high):
            intervals[r.borough, r.name, r.side].append((tuple(r.low), tuple(r.high), r.segment_id))
    series = defaultdict(lambda: [0] * 60)
    for r in clean_tickets(read_table(spark, folder, "tickets"), read_table(spark, folder, "county_codes")).collect():
        month = re.match("([0-9]{1,2})/", r.issue_date)
        if month and 1 <= int(month[1]) <= 12:
            for low, high, segment in intervals[r.borough, r.street, r.side]:
                if low <= tuple(r.house_key) <= high:
                    series[segment][(r.year - 2015) * 12 + int(month[1]) - 1] += 1
    want = set()
    for (segment, counts), cuts in zip(series.items(), best_cuts(np.array(list(series.values()), float)), strict=True):
        ends = [0, *cuts, 60]
        for a, cut, b in zip(ends, ends[1:], ends[2:], strict=False):
            want.add((segment, datetime.date(2015 + cut // 12, cut % 12 + 1, 1), sum(counts[a:cut]) / (cut - a), sum(counts[cut:b]) / (b - cut)))
    assert {tuple(r) for r in segments.segment_change_points(spark, folder).collect()} == want


def test_home_zone_rate(spark, folder):
    terms = _terms(spark, folder)
    zone_of = {r.line_id: r.zone_id for r in zones.point_zone_first(spark, folder).collect()}
    posts, hits = defaultdict(Counter), set()
    for r in parse_posts(read_table(spark, folder, "post_lines")).collect():
        if r.user:
            if r.line_id in zone_of:
                posts[r.user][zone_of[r.line_id]] += 1
            if any(t in r.text for t in terms):
                hits.add(r.user)
    homes = {u: min((-n, z) for z, n in c.items())[1] for u, c in posts.items()}
    people = {r.zone_id: r.population for r in read_table(spark, folder, "zones").collect()}
    users, matching = Counter(homes.values()), Counter(z for u, z in homes.items() if u in hits)
    got = {tuple(r) for r in zones.home_zone_rate(spark, folder).collect()}
    assert got == {(z, n, matching[z], matching[z] / people[z] if people[z] else None) for z, n in users.items()} and got


def _phrases(posts, least, one_in):
    """(phrase, matching, other) of all runs that qualify, found one by one."""
    count = (Counter(), Counter())
    for text, hit in set(posts):
        w = [x for x in text.replace(",", "").split(" ") if x]
        count[not hit].update({" ".join(w[i : i + n]) for n in range(2, 8) for i in range(len(w) - n + 1)})
    a, b = (sum(h == hit for _, h in set(posts)) for hit in (True, False))
    found = {p: n for p, n in count[0].items() if n >= least and n * one_in >= a}
    longer = {(" ".join(part), n) for p, n in found.items() for w in [p.split(" ")] for k in range(2, len(w)) for i in range(len(w) - k + 1) for part in [w[i : i + k]]}
    return {(p, n, count[1][p]) for p, n in found.items() if (p, n) not in longer and n / a > (count[1][p] / b if b else 0)}


def test_frequent_phrases(spark, folder):
    terms = _terms(spark, folder)
    posts = [(r.text, any(t in r.text for t in terms)) for r in parse_posts(read_table(spark, folder, "post_lines")).collect()]
    want = {p for p in _phrases(posts, 5, 1000) if not any(t in p[0] for t in terms)}
    got = words.frequent_phrases(spark, folder).collect()
    assert {tuple(r)[:3] for r in got} == want and len(got) == len(want)
    assert all((r.lift is None) == (r.other == 0) and (r.lift is None or r.lift > 1) for r in got)


def test_phrases_of_made_up_posts(spark):
    texts = ["the blue haze of dawn", "the blue haze, of noon", "a blue haze", "blue  haze of dawn", "the old town", "", "one"]
    posts = [(f"{t} {i}", h) for t in texts for i in range(3) for h in ([True, False] if "old" in t else [True])]
    df = spark.createDataFrame(posts * 2, "text string, hit boolean")
    got = {tuple(r)[:3] for r in frequent_phrases(df, least=3, one_in=4).collect()}
    assert got == _phrases(posts, 3, 4) and ("blue haze of", 9, 0) in got
    assert frequent_phrases(df.limit(0)).collect() == []
