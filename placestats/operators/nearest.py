"""The nearest zone of points, however far away, by searching a tree of boxes.

All edges of all zones are gathered in boxes, those in larger ones, and so on
up to a few.  Every point starts with the largest boxes.  At each step a box
gives two bounds: no edge in it is nearer than the box, and one of its corners
is an edge's end at a known distance.  Boxes that lie farther away than the
nearest known end are dropped and the others opened, so a point meets only the
edges that may be the nearest.

Points at the same place are searched for once.  The boxes grow with the zone
layer, not with the points, and are broadcast only if a count allows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placestats.operators.common import broadcast_if_small, new_shared_path
from placestats.sources.files import store_table

# A box is split into SPLIT x SPLIT until one holds about EDGES_PER_BOX edges.
SPLIT, EDGES_PER_BOX = 4, 8
# Zones at most this much farther away than the nearest count as equally near.
TOLERANCE = 0.001


def zone_edges(zones: DataFrame) -> DataFrame:
    """(zone_id, x1, y1, x2, y2) of every edge; ``zones`` as made by
    ``prepare_zones``."""
    edges = F.flatten(F.transform("parts", lambda p: p["edges"]))
    return zones.select("zone_id", F.explode(edges).alias("e")).select("zone_id", "e.*")


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def edge_distance(x: Column, y: Column) -> Column:
    """Shortest distance from a point to the edge x1, y1, x2, y2: exactly 0 on it."""
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    px, py = x - F.col("x1"), y - F.col("y1")
    along, whole = px * dx + py * dy, dx * dx + dy * dy
    return (
        F.when((along <= 0) | (whole == 0), _length(px, py))
        .when(along >= whole, _length(x - F.col("x2"), y - F.col("y2")))
        .otherwise(F.abs(dx * py - px * dy) / F.sqrt(whole))
    )


def _within(found: DataFrame, low: Column, high: Column) -> DataFrame:
    """Rows whose ``low`` bound does not exceed the place's least ``high`` one,
    with room for ties and rounding."""
    least = F.min(high).over(Window.partitionBy("x", "y"))
    return found.withColumn("_least", least).where(low <= F.col("_least") * (1 + 1e-9) + 2 * TOLERANCE).drop("_least")


def nearest_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """All points with ``zone_id`` and ``distance``, the least distance to an
    edge of any zone.

    Of zones at most 0.001 farther away than the nearest, the one with the
    lowest id in string order is taken.  Points without coordinates are left
    out, and so are all if there is no zone.
    """
    spark = points.sparkSession
    edges = store_table(zone_edges(zones), new_shared_path(spark, "zone-edges"))
    x0, y0, x1, y1, n = edges.agg(F.min("x1"), F.min("y1"), F.max("x1"), F.max("y1"), F.count(F.lit(1))).first()
    found = points.where("x IS NOT NULL AND y IS NOT NULL").select("x", "y").distinct()
    if n:
        levels = max(1, math.ceil(math.log(max(1.0, n / EDGES_PER_BOX), SPLIT * SPLIT)))
        side = max(x1 - x0, y1 - y0) * (1 + 1e-9) or 1.0
    else:
        levels, side, x0, y0 = 1, 1.0, 0.0, 0.0

    def box(level: int) -> Column:
        # Finer boxes nest in coarser ones, as SPLIT is a power of two.
        return F.struct(*[F.floor((F.col(c) - low) / side * SPLIT**level).alias(c[0]) for c, low in (("x1", x0), ("y1", y0))])

    for level in range(1, levels + 1):
        bounds = [f(g(f"{c}1", f"{c}2")).alias(f"{name}_{c}") for c in "xy" for f, g, name in ((F.min, F.least, "low"), (F.max, F.greatest, "high"))]
        boxes = edges.groupBy(box(level - 1).alias("up"), box(level).alias("own")).agg(*bounds, F.min(F.struct("x1", "y1")).alias("end"))
        if level == 1:
            # Every point meets all of the largest boxes, at most SPLIT x SPLIT of them.
            largest = boxes.agg(F.collect_list(F.struct(*boxes.columns))).scalar()
            found = found.withColumn("_boxes", largest).select("x", "y", F.explode("_boxes").alias("_b")).select("x", "y", "_b.*")
        else:
            found = found.join(broadcast_if_small(boxes), "up")
        gaps = [F.greatest(F.lit(0.0), F.col(f"low_{c}") - F.col(c), F.col(c) - F.col(f"high_{c}")) for c in "xy"]
        ends = [F.col(f"end.{c}1") - F.col(c) for c in "xy"]
        found = _within(found, _length(*gaps), _length(*ends)).select("x", "y", F.col("own").alias("up"))
    leaves = broadcast_if_small(edges.withColumn("up", box(levels)))
    away = found.join(leaves, "up").withColumn("away", edge_distance(F.col("x"), F.col("y")))
    nearest = away.groupBy("x", "y", "zone_id").agg(F.min("away").alias("away"))
    least = F.min("away").over(Window.partitionBy("x", "y"))
    ties = nearest.withColumn("distance", least).where(F.col("away") <= F.col("distance") + TOLERANCE)
    best = ties.groupBy("x", "y").agg(F.min("zone_id").alias("zone_id"), F.first("distance").alias("distance"))
    best = store_table(best, new_shared_path(spark, "nearest-zones"))
    return points.join(broadcast_if_small(best), ["x", "y"]).select(*points.columns, "zone_id", "distance")
