"""Polygons clipped to grid cells decide as the whole polygons do.
All shapes are made up for the tests."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from placestats.functions.geo import zone_contains
from placestats.operators.zones import containing_zones, prepare_zones, zone_index

SCHEMA = "zone_id string, population bigint, geometry array<array<array<array<double>>>>"


def star(x: float, y: float, size: float, corners: int, rng: random.Random) -> list[list[float]]:
    at = [(math.tau * i / corners, size * rng.uniform(0.5, 1)) for i in range(corners)]
    ring = [[x + r * math.cos(a), y + r * math.sin(a)] for a, r in at]
    return [*ring, ring[0]]


def test_equals_whole_polygons_also_on_corners_and_cell_borders(spark):
    rng = random.Random(6)
    rows = []
    for i in range(40):
        x, y, size = rng.uniform(0, 50), rng.uniform(0, 50), rng.choice([1, 2, 9, 25])
        shell, hole = star(x, y, size, rng.choice([3, 7, 60]), rng), star(x, y, size / 3, 5, rng)
        far = [[v[0] + 3 * size, v[1]] for v in shell]
        rows.append((f"S{i:02}", 1, [[shell, hole], [far]][: rng.choice([1, 2])]))
    rows.append(("grid", 1, [[[[8.0, 8.0], [24.0, 8.0], [24.0, 24.0], [16.0, 16.0], [8.0, 24.0]]]]))
    rows.append(("dot", 1, [[[[4.0, 4.0], [12.0, 4.0], [12.0, 12.0], [4.0, 12.0]], [[9.0, 9.0], [9.0, 9.0]]]]))
    zones = prepare_zones(spark.createDataFrame(rows, SCHEMA), projected=False)
    base = zone_index(zones)[0]
    corners = [(v[0], v[1]) for r in rows for part in r[2] for ring in part for v in ring]
    borders = [(base * i, rng.uniform(0, 60)) for i in range(40)] + [(rng.uniform(0, 60), base * i) for i in range(40)]
    whole = [(float(a), float(b)) for a in range(0, 30, 2) for b in range(0, 30, 2)] + [(9.0, 9.0)]
    points = corners + borders + whole + [(rng.uniform(-5, 80), rng.uniform(-5, 80)) for _ in range(4000)]
    pts = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "line_id long, x double, y double")
    got = {(r.line_id, r.zone_id) for r in containing_zones(pts, zones).collect()}
    every = pts.crossJoin(zones).where(zone_contains(F.col("parts"), F.col("x"), F.col("y")))
    want = {(r.line_id, r.zone_id) for r in every.select("line_id", "zone_id").collect()}
    assert got == want and len(want) > 1000


def test_each_edge_is_listed_about_once(spark):
    rng = random.Random(7)
    small = [(f"s{i}", 1, [[star(i * 10.0, 0, 4, 4, rng)]]) for i in range(9)]
    detailed = ("big", 1, [[[[30 * math.cos(math.tau * i / 4000), 30 * math.sin(math.tau * i / 4000)] for i in range(4000)]]])
    _, _, index, _ = zone_index(prepare_zones(spark.createDataFrame([*small, detailed], SCHEMA), projected=False))
    big = index.where("zone_id = 'big'").select(F.explode("pieces").alias("p")).select(F.size("p.edges").alias("edges"), "p.odd").collect()
    assert sum(r.edges for r in big) < 4400
    assert sum(r.edges == 0 for r in big) >= 10
