"""Zones (polygons) and the point-in-zone join.

Spark has no spatial join, so the join is a grid equi-join followed by an
exact test:

1. every zone gets a bounding box and a *level*: the coarsest grid on which
   its box spans at most ``CELLS_PER_SIDE`` cells per axis, the finest grid
   having cells the size of the median zone;
2. each zone is listed once per grid cell it touches, at its level, with its
   polygon clipped to the cell: a cell wholly inside needs only the zone's
   id, another one the edges that pass through it;
3. each point computes its one cell on every level in use, and is
   equi-joined with the zone cells on (level, cell);
4. candidates pass the exact even-odd containment test.

``box_candidates`` uses the same grid for the cheap box test alone.

A point lies in exactly one cell per level and a zone sits on exactly one
level, so no (point, zone) pair appears twice, and no zone is capped: a huge
zone simply sits on a coarse level.  The zone-cell table grows with the zone
layer, not with the points; its exact row count follows from the zone boxes
(computed in the same pass that finds the levels), and it is broadcast only
below a fixed bound, so the points -- including a hot cluster -- stay where
they are.  Above the bound the join shuffles on (level, cell), and adaptive
execution splits a cell that holds a hot cluster of points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestats.functions.geo import clipped, clipped_contains, part_edges, with_part_boxes
from placestats.operators import common

CELLS_PER_SIDE = 8
# The zone-cell table is broadcast up to this size.
MAX_BROADCAST_BYTES = 64 << 20
BYTES_PER_ZONE, BYTES_PER_EDGE = 100, 50
# How far beyond a cell its clipped polygons are exact, as a share of the cell
# and of the coordinates, so that rounding never matters.
MARGIN, ROUNDING = 1e-6, 1e-12


def prepare_zones(zones: DataFrame, projected: bool = True) -> DataFrame:
    """zone_id, population, parts (edges with boxes) and the zone box
    (minx, miny, maxx, maxy), in the projected plane when ``projected``."""
    z = zones.select(
        "zone_id",
        "population",
        with_part_boxes(part_edges("geometry", projected)).alias("parts"),
    )
    return z.select(
        "zone_id",
        "population",
        "parts",
        F.array_min(F.transform("parts", lambda p: p["minx"])).alias("minx"),
        F.array_min(F.transform("parts", lambda p: p["miny"])).alias("miny"),
        F.array_max(F.transform("parts", lambda p: p["maxx"])).alias("maxx"),
        F.array_max(F.transform("parts", lambda p: p["maxy"])).alias("maxy"),
    ).where(F.col("minx").isNotNull())


def zone_bounds(zones: DataFrame) -> DataFrame:
    """Bounding box of every zone over all vertices, in its own degrees."""
    v = F.flatten(F.flatten("geometry"))
    return zones.select(
        "zone_id",
        F.array_min(F.transform(v, lambda p: p[0])).alias("min_lon"),
        F.array_min(F.transform(v, lambda p: p[1])).alias("min_lat"),
        F.array_max(F.transform(v, lambda p: p[0])).alias("max_lon"),
        F.array_max(F.transform(v, lambda p: p[1])).alias("max_lat"),
    )


def _grid(boxed: DataFrame) -> tuple[float, list[int], DataFrame, int, int]:
    """Base cell size, the levels in use, the zone-cell table, its number of
    rows, and the edges that it has as long as every cell holds whole polygons."""
    extent = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"))
    base = boxed.select(F.percentile_approx(extent, 0.5)).first()[0]
    if base is None or not base > 0 or not math.isfinite(base):
        base = 1.0
    level = F.greatest(
        F.lit(0),
        F.ceil(F.log2(F.greatest(extent, F.lit(base)) / F.lit(CELLS_PER_SIDE * base))),
    ).cast("int")
    leveled = (
        boxed.withColumn("level", level)
        .withColumn("cell", F.lit(base) * F.pow(F.lit(2.0), F.col("level")))
        .withColumn("_x0", F.floor(F.col("minx") / F.col("cell")))
        .withColumn("_x1", F.floor(F.col("maxx") / F.col("cell")))
        .withColumn("_y0", F.floor(F.col("miny") / F.col("cell")))
        .withColumn("_y1", F.floor(F.col("maxy") / F.col("cell")))
    )
    per_zone = (F.col("_x1") - F.col("_x0") + 1) * (F.col("_y1") - F.col("_y0") + 1)
    edges = F.aggregate("parts", F.lit(0), lambda n, p: n + F.size(p["edges"])) if "parts" in boxed.columns else F.lit(0)
    stats = leveled.agg(
        F.array_sort(F.collect_set("level")).alias("levels"), F.sum(per_zone).alias("n"), F.sum(per_zone * edges).alias("edges")
    ).first()
    cells = (
        leveled.withColumn("cx", F.explode(F.sequence("_x0", "_x1")))
        .withColumn("cy", F.explode(F.sequence("_y0", "_y1")))
        .drop("_x0", "_x1", "_y0", "_y1")
    )
    return base, list(stats["levels"] or []), cells, stats["n"] or 0, stats["edges"] or 0


def zone_grid(boxed: DataFrame) -> tuple[float, list[int], DataFrame]:
    """Base cell size, the levels in use, and each zone once for every cell
    (level, cx, cy) that its box touches at its level."""
    return _grid(boxed)[:3]


def clip_to_cells(cells: DataFrame) -> DataFrame:
    """(level, cx, cy, zone_id, pieces) from a zone-cell table whose zones
    carry their parts; cells that a zone's box touches but not the zone
    itself are left out."""
    size = F.col("cell")
    far = F.abs("minx") + F.abs("maxx") + F.abs("miny") + F.abs("maxy")
    margin = size * MARGIN + far * ROUNDING
    corners = [F.col("cx") * size - margin, F.col("cy") * size - margin, (F.col("cx") + 1) * size + margin, (F.col("cy") + 1) * size + margin]
    pieces = clipped(F.col("parts"), *corners)
    return cells.select("level", "cx", "cy", "zone_id", F.explode(F.array(pieces)).alias("pieces")).where(F.size("pieces") > 0)


def _broadcastable(rows: int, edges: int) -> bool:
    return rows <= common.MAX_BROADCAST_ROWS and rows * BYTES_PER_ZONE + edges * BYTES_PER_EDGE <= MAX_BROADCAST_BYTES


def zone_index(zones: DataFrame) -> tuple[float, list[int], DataFrame, bool]:
    """Base cell size, levels in use, clipped zone cells and whether they are
    small enough to broadcast.  The clipped edges are counted only if the
    whole polygons would be too many."""
    base, levels, cells, n, edges = _grid(zones.select("zone_id", "parts", "minx", "miny", "maxx", "maxy"))
    index = clip_to_cells(cells)
    if _broadcastable(n, edges):
        return base, levels, index, True
    clipped_edges = F.aggregate("pieces", F.lit(0), lambda n, p: n + F.size(p["edges"]) + F.size(p["turns"]))
    size = index.agg(F.count(F.lit(1)).alias("n"), F.sum(clipped_edges).alias("edges")).first()
    return base, levels, index, _broadcastable(size["n"], size["edges"] or 0)


def _point_cells(x: Column, y: Column, base: float, levels: list[int]) -> Column:
    return F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(lv).alias("level"),
                    F.floor(x / F.lit(base * 2.0**lv)).alias("cx"),
                    F.floor(y / F.lit(base * 2.0**lv)).alias("cy"),
                )
                for lv in levels
            ]
        ).cast("array<struct<level:int,cx:bigint,cy:bigint>>")
    )


def _at_cells(points: DataFrame, cells: DataFrame, base: float, levels: list[int], small: bool, x: str, y: str) -> DataFrame:
    """Points joined with the zones listed at their cells."""
    pc = points.select("*", _point_cells(F.col(x), F.col(y), base, levels).alias("_pc"))
    zc = F.broadcast(cells) if small else cells
    return pc.join(zc, (F.col("_pc.level") == zc["level"]) & (F.col("_pc.cx") == zc["cx"]) & (F.col("_pc.cy") == zc["cy"]))


def box_candidates(points: DataFrame, boxed: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Points joined with every zone whose box covers them, edges included.

    ``boxed`` needs zone_id, minx, miny, maxx, maxy (plus any payload);
    the result keeps all point columns and all zone columns.
    """
    base, levels, cells, n, _ = _grid(boxed)
    joined = _at_cells(points, cells, base, levels, n <= common.MAX_BROADCAST_ROWS, x, y)
    inside_box = F.col(x).between(F.col("minx"), F.col("maxx")) & F.col(y).between(F.col("miny"), F.col("maxy"))
    return joined.where(inside_box).select(*points.columns, *boxed.columns)


def containing_zones(points: DataFrame, zones: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """(point columns, zone_id) for every zone that strictly contains the
    point; ``zones`` as made by ``prepare_zones``."""
    base, levels, index, small = zone_index(zones)
    joined = _at_cells(points, index, base, levels, small, x, y)
    return joined.where(clipped_contains(F.col("pieces"), F.col(x), F.col(y))).select(*points.columns, "zone_id")


def pick_zone(points: DataFrame, zones: DataFrame, pick: str = "first", x: str = "x", y: str = "y") -> DataFrame:
    """Points that lie in a zone, with that zone as chosen by ``with_zone``;
    without x and y."""
    return with_zone(points, zones, pick, x, y).where(F.col("zone_id").isNotNull()).drop(x, y)


def with_zone(points: DataFrame, zones: DataFrame, pick: str = "first", x: str = "x", y: str = "y") -> DataFrame:
    """All points with ``zone_id``, the lowest (``first``) or the highest
    (``last``) id in string order of the zones that strictly contain them.
    Points in no zone, and those without coordinates, get none.

    The zones of a cell are one array, looked up once on every grid level, and
    the choice is made inside the row.  So points are shuffled only when the
    zone layer is too large to broadcast.
    """
    base, levels, index, small = zone_index(zones)
    out = points.withColumn("zone_id", F.lit(None).cast("string"))
    smallest = pick == "first"
    for level in levels:
        here = index.where(F.col("level") == level).groupBy("cx", "cy").agg(F.collect_list(F.struct("zone_id", "pieces")).alias("_zones"))
        size = F.lit(base * 2.0**level)
        out = out.withColumn("cx", F.floor(F.col(x) / size)).withColumn("cy", F.floor(F.col(y) / size))
        out = out.join(F.broadcast(here) if small else here, ["cx", "cy"], "left")
        inside = F.filter("_zones", lambda z: clipped_contains(z["pieces"], F.col(x), F.col(y)))
        ids = F.transform(inside, lambda z: z["zone_id"])
        best = F.least("zone_id", F.array_min(ids)) if smallest else F.greatest("zone_id", F.array_max(ids))
        out = out.withColumn("zone_id", best).drop("_zones", "cx", "cy")
    return out


def rate_per_zone(counts: DataFrame, zones: DataFrame, n: str = "posts") -> DataFrame:
    """Attach population and ``rate = n / population`` (NULL for 0 or NULL)."""
    pop = zones.select("zone_id", "population")
    return counts.join(pop, "zone_id", "left").withColumn(
        "rate", F.try_divide(F.col(n).cast("double"), F.col("population").cast("double"))
    )


def zone_neighbours(zones: DataFrame) -> DataFrame:
    """(zone_id, neighbour): zones that share a vertex with exactly equal
    coordinates, each zone with itself too."""
    corner = F.explode(F.array_distinct(F.flatten(F.flatten("geometry"))))
    at = zones.select("zone_id", corner.alias("v")).select("zone_id", F.get("v", 0).alias("lon"), F.get("v", 1).alias("lat"))
    met = at.join(at.withColumnRenamed("zone_id", "neighbour"), ["lon", "lat"]).where("zone_id != neighbour")
    own = zones.select("zone_id", F.col("zone_id").alias("neighbour"))
    return met.select("zone_id", "neighbour").distinct().union(own)


def hotspots(rates: DataFrame, neighbours: DataFrame) -> DataFrame:
    """(zone_id, rate, neighbours, score) from (zone_id, rate) and pairs as
    made by ``zone_neighbours``.

    ``score`` is the Getis-Ord Gi* statistic with equal weights: how far the
    rates of a zone and its neighbours lie above what zones drawn at random
    would have, in standard deviations.  It is NULL where that is undefined.
    """
    of_all = rates.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rate").alias("mean"),
        F.when(F.min("rate") < F.max("rate"), F.stddev_pop("rate")).alias("sd"),
    )
    every = of_all.select(F.struct("*")).scalar()
    near = neighbours.join(rates.withColumnRenamed("zone_id", "neighbour"), "neighbour")
    own = F.max(F.when(F.col("zone_id") == F.col("neighbour"), F.col("rate")))
    sums = near.groupBy("zone_id").agg(own.alias("rate"), F.count(F.lit(1)).alias("k"), F.sum("rate").alias("total"))
    sums = sums.withColumn("_all", every)
    n, k = F.col("_all.n"), F.col("k")
    width = F.col("_all.sd") * F.sqrt(F.try_divide((n * k - k * k).cast("double"), (n - 1).cast("double")))
    return sums.select(
        "zone_id", "rate", (k - 1).alias("neighbours"), F.try_divide(F.col("total") - k * F.col("_all.mean"), width).alias("score")
    )
