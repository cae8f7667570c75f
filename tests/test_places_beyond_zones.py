"""Clusters, nearest zones and overlaps against plain searches.
All shapes and points that are not read from tables are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from placestats.operators.clusters import density_clusters
from placestats.operators.nearest import nearest_zone
from placestats.operators.overlaps import points_in_both, shared_area, zone_overlaps
from placestats.operators.zones import prepare_zones
from placestats.plans import zones as jobs
from placestats.sources.tables import read_table

SCHEMA = "zone_id string, population bigint, geometry array<array<array<array<double>>>>"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def _clusters(points, radius, least):
    """{cluster: (posts, x, y)} by comparing all points."""
    at = np.array([p[1:] for p in points], float).reshape(-1, 2)
    away = ((at[:, None] - at[None]) ** 2).sum(axis=2)
    near = away <= radius * radius
    dense = near.sum(axis=1) >= least
    number = {}
    for i in np.argsort([p[0] for p in points], kind="stable"):
        if dense[i] and i not in number:
            number[i], todo = points[i][0], [i]
            while todo:
                for j in np.nonzero(near[todo.pop()] & dense)[0]:
                    if j not in number:
                        number[j] = points[i][0]
                        todo.append(j)
    members = defaultdict(list)
    for i in range(len(points)):
        if i in number:
            members[number[i]].append(at[i])
        elif (near[i] & dense).any():
            members[min((away[i, j], number[j]) for j in np.nonzero(near[i] & dense)[0])[1]].append(at[i])
    return {c: (len(m), *np.mean(m, axis=0)) for c, m in members.items()}


def _same_clusters(got, want):
    assert len(got) == len(want)
    for r in got:
        assert tuple(r)[1:] == pytest.approx(want[r.cluster], rel=1e-12)


def test_post_clusters(spark, folder):
    posts = jobs.term_posts(read_table(spark, folder, "post_lines"), read_table(spark, folder, "watch_terms"))
    points = [(r.line_id, r.x, r.y) for r in posts.collect()]
    _same_clusters(jobs.post_clusters(spark, folder).collect(), _clusters(points, 500, 5))


def test_clusters_of_made_up_points(spark):
    rng = random.Random(3)
    at = [(rng.uniform(-20, 20), rng.uniform(-20, 20)) for _ in range(500)]
    at += [(rng.gauss(30, 0.6), rng.gauss(0, 0.6)) for _ in range(300)]
    # Two straight rows exactly one radius apart, and two a little farther.
    at += [(x, 40.0 + i / 50) for x in (0.0, 2.0) for i in range(100)] + [(x, 60.0 + i / 50) for x in (0.0, 2.0 + 1e-9) for i in range(100)]
    at += [(-40.0, -40.0)] * 5 + [(-42.0, -40.0), (-50.0, 50.0)]
    rng.shuffle(at)
    points = [(i, *p) for i, p in enumerate(at)]
    df = spark.createDataFrame([*points, (9999, None, 1.0)], "line_id long, x double, y double")
    want = _clusters(points, 2, 5)
    _same_clusters(density_clusters(df, 2.0, 5).collect(), want)
    assert len(want) > 8
    assert density_clusters(df.limit(0)).collect() == []


def _edges(zone):
    return np.array([[e.x1, e.y1, e.x2, e.y2] for p in zone.parts for e in p.edges], float)


def _distance(edges, x, y):
    a, d = edges[:, :2], edges[:, 2:] - edges[:, :2]
    p = np.array([x, y]) - a
    whole = (d * d).sum(axis=1)
    t = np.clip((p * d).sum(axis=1) / np.where(whole > 0, whole, 1), 0, 1)
    return np.hypot(*(p - t[:, None] * d).T).min()


def _nearest(points, zones):
    edges = {z.zone_id: _edges(z) for z in zones}
    for i, x, y in points:
        away = {z: _distance(e, x, y) for z, e in edges.items()}
        least = min(away.values())
        yield i, min(z for z, d in away.items() if d <= least + 0.001), least


def test_nearest_zones(spark, folder):
    inside = {r.line_id for r in jobs.point_zone_first(spark, folder).collect()}
    points = [(r.line_id, r.x, r.y) for r in jobs.post_points(spark, folder).collect() if r.line_id not in inside]
    want = {i: (z, d) for i, z, d in _nearest(points, prepare_zones(read_table(spark, folder, "zones")).collect())}
    got = jobs.nearest_zones(spark, folder).collect()
    assert len(got) == len(points) > 0
    for r in got:
        assert r.zone_id == want[r.line_id][0] and r.distance == pytest.approx(want[r.line_id][1], abs=1e-4, rel=1e-9)


def test_nearest_of_detailed_and_far_zones(spark):
    rng = random.Random(5)
    rows = []
    for i in range(30):
        x, y, size, n = rng.uniform(0, 900), rng.uniform(0, 900), rng.choice([3, 20, 90]), rng.choice([3, 5, 200])
        rows.append((f"z{i:02}", 1, [[[[x + size * math.cos(math.tau * k / n), y + size * math.sin(math.tau * k / n)] for k in range(n)]]]))
    rows.append(("far", 1, [[[[1e6, 1e6], [1e6 + 9, 1e6], [1e6, 1e6 + 9]]]]))
    # A zone and its twin with a later id: the first is taken.
    rows.append(("z99", 1, rows[0][2]))
    layer = prepare_zones(spark.createDataFrame(rows, SCHEMA), projected=False)
    at = [(rng.uniform(-200, 1100), rng.uniform(-200, 1100)) for _ in range(300)] + [(5e5, 5e5), (-1e9, 3.0)] + [tuple(rows[1][2][0][0][0])] * 3
    points = [(i, *p) for i, p in enumerate(at)]
    df = spark.createDataFrame([*points, (9999, None, None)], "line_id long, x double, y double")
    want = {i: (z, d) for i, z, d in _nearest(points, layer.collect())}
    got = nearest_zone(df, layer).collect()
    assert len(got) == len(points)
    for r in got:
        assert r.zone_id == want[r.line_id][0] and r.distance == pytest.approx(want[r.line_id][1], abs=1e-9, rel=1e-9)
    assert [r.distance for r in got if r.line_id >= len(points) - 3] == [0.0] * 3
    assert nearest_zone(df, layer.limit(0)).collect() == []


def _ring(*corners):
    return np.array([[*a, *b] for a, b in zip(corners, [*corners[1:], corners[0]], strict=True)], float)


def _box(x0, y0, x1, y1):
    return _ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def _cut(polygon, by):
    """A convex polygon cut by each side of another, both counter-clockwise."""
    for (ax, ay), (bx, by_) in zip(by, [*by[1:], by[0]], strict=True):
        side = [(bx - ax) * (y - ay) - (by_ - ay) * (x - ax) for x, y in polygon]
        kept = []
        for (p, s), (q, t) in zip(zip(polygon, side, strict=True), [*zip(polygon[1:], side[1:], strict=True), *([(polygon[0], side[0])] if polygon else [])], strict=True):
            if s >= 0:
                kept.append(p)
            if s * t < 0:
                kept.append(tuple(u + (v - u) * s / (s - t) for u, v in zip(p, q, strict=True)))
        polygon = kept
    return polygon


def _size(polygon):
    return sum(a[0] * b[1] - a[1] * b[0] for a, b in zip(polygon, [*polygon[1:], *polygon[:1]], strict=True)) / 2


def test_shared_area_of_known_shapes():
    square, hole = _box(0, 0, 4, 4), _box(1, 1, 2, 2)
    assert shared_area([square], [square]) == pytest.approx(16)
    assert shared_area([np.concatenate([square, hole])], [_box(0, 0, 2, 2)]) == pytest.approx(3)
    assert shared_area([square, _box(2, 2, 6, 6)], [_box(0, 0, 9, 9)]) == pytest.approx(28)
    assert shared_area([_ring((0, 0), (2, 2), (2, 0), (0, 2))], [_box(0, 0, 9, 9)]) == pytest.approx(2)
    assert shared_area([square], [_box(4, 0, 8, 4)]) == shared_area([square], []) == shared_area([square], [_box(5, 5, 6, 6)]) == 0
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([(rng.uniform(0, 3) + r * math.cos(t), r * math.sin(t)) for r in [rng.uniform(1, 3)] for t in sorted(rng.uniform(0, math.tau) for _ in range(3))] for _ in range(2))
        a, b = (p if _size(p) > 0 else p[::-1] for p in (a, b))
        assert shared_area([_ring(*a)], [_ring(*b)]) == pytest.approx(_size(_cut(a, b)), abs=1e-9)


def test_overlaps_of_zones_of_all_sizes(spark):
    rng = random.Random(9)
    boxes = {f"b{i:02}": (x, y, x + s, y + s) for i in range(60) for s in [rng.choice([1, 3, 30, 200])] for x in [rng.uniform(0, 90)] for y in [rng.uniform(0, 90)]}
    rows = [(z, 1, [[[[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]]]) for z, (x0, y0, x1, y1) in boxes.items()]
    layer = prepare_zones(spark.createDataFrame(rows, SCHEMA), projected=False)
    at = [(rng.uniform(0, 90), rng.uniform(0, 90)) for _ in range(200)] * 2
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(at)], "line_id long, x double, y double")
    want = {}
    for a, (ax, ay, au, av) in boxes.items():
        for b, (bx, by, bu, bv) in boxes.items():
            w, h = min(au, bu) - max(ax, bx), min(av, bv) - max(ay, by)
            share = w * h / min(au - ax, bu - bx) ** 2
            if a < b and w > 0 and h > 0 and share >= 0.01:
                want[a, b] = (w * h, share, sum(max(ax, bx) < x < min(au, bu) and max(ay, by) < y < min(av, bv) for x, y in at))
    got = points_in_both(df, layer, zone_overlaps(layer)).collect()
    assert {(r.zone_a, r.zone_b) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert (r.area, r.share, r.posts) == pytest.approx(want[r.zone_a, r.zone_b], rel=1e-9)
    assert zone_overlaps(layer.limit(0)).collect() == []


@pytest.mark.parametrize("tables, overlapping", [("sf0.1", 9), ("sf0.001", 0)])
def test_zone_overlaps(spark, data_root, tables, overlapping):
    folder = os.path.join(data_root, tables)
    got = jobs.zone_overlaps(spark, folder).collect()
    first, last = ({r.line_id: r.zone_id for r in job(spark, folder).collect()} for job in (jobs.point_zone_first, jobs.point_zone_last))
    moved = Counter((first[i], last[i]) for i in first if first[i] != last[i])
    posts = {(r.zone_a, r.zone_b): r.posts for r in got}
    assert len(posts) == len(got) == overlapping
    assert all(r.zone_a < r.zone_b and r.area > 0 and 0.01 <= r.share <= 1 + 1e-9 for r in got)
    assert all(posts.get(pair, n) >= n for pair, n in moved.items())
    assert sum(posts.values()) >= sum(moved.values()) and (moved or not overlapping)
