"""Zones that overlap: shared area and the points that lie in both.

Pairs of zones are found by their boxes on the grid of ``zones``: the smaller
zone of a pair looks up the cells at the larger one's level.  Areas are measured
by sweeping upwards.  Between two heights at which an edge ends or crosses
another, the width of what lies in both zones changes evenly, so its value
halfway times the height is the exact area there.  Nothing is assumed of the
rings: holes, parts that overlap and rings that cross themselves count as they
do when points are placed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from placestats.operators.common import broadcast_if_small, new_shared_path
from placestats.operators.zones import containing_zones, zone_grid
from placestats.sources.files import store_table

# Numbers held at once while edges are compared.
AT_ONCE = 1 << 20


def _chunks(rows: int, width: int) -> list[slice]:
    step = max(1, AT_ONCE // max(1, width))
    return [slice(i, i + step) for i in range(0, rows, step)]


def _crossing_heights(e: np.ndarray) -> np.ndarray:
    """Heights at which edges (x1, y1, x2, y2) cross each other."""
    found = [e[:0, 0]]
    d = e[:, 2:] - e[:, :2]
    for part in _chunks(len(e), len(e)):
        a, da = e[part, None], d[part, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            turn = da[..., 0] * d[:, 1] - da[..., 1] * d[:, 0]
            gx, gy = e[:, 0] - a[..., 0], e[:, 1] - a[..., 1]
            t, u = (gx * d[:, 1] - gy * d[:, 0]) / turn, (gx * da[..., 1] - gy * da[..., 0]) / turn
            height = a[..., 1] + t * da[..., 1]
        found.append(height[(t > 0) & (t < 1) & (u > 0) & (u < 1)])
    return np.concatenate(found)


def shared_area(a: Sequence[np.ndarray], b: Sequence[np.ndarray]) -> float:
    """Area that lies in a part of ``a`` and in a part of ``b``; a part is an
    array of edges (x1, y1, x2, y2), with its inside by the even-odd rule."""
    parts = [p for p in [*a, *b] if len(p)]
    if not any(len(p) for p in a) or not any(len(p) for p in b):
        return 0.0
    edges = np.concatenate(parts)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    n_a = sum(len(p) > 0 for p in a)
    spans = [(z[:, [0, 2]].min(), z[:, [0, 2]].max(), z[:, [1, 3]].min(), z[:, [1, 3]].max()) for z in (edges[owner < n_a], edges[owner >= n_a])]
    (left, right), (low, high) = ((max(s[i] for s in spans), min(s[i + 1] for s in spans)) for i in (0, 2))
    if left >= right or low >= high:
        return 0.0
    # Coordinates from the shared box's corner keep more digits.
    edges = edges - np.array([left, low, left, low])
    high -= low
    keep = (edges[:, 1] != edges[:, 3]) & (edges[:, [1, 3]].min(axis=1) < high) & (edges[:, [1, 3]].max(axis=1) > 0)
    edges, owner = edges[keep], owner[keep]
    heights = np.unique(np.clip(np.concatenate([edges[:, 1], edges[:, 3], _crossing_heights(edges), [0.0, high]]), 0.0, high))
    middle, height = (heights[1:] + heights[:-1]) / 2, np.diff(heights)
    slope = (edges[:, 2] - edges[:, 0]) / (edges[:, 3] - edges[:, 1])
    bottom, top = edges[:, [1, 3]].min(axis=1), edges[:, [1, 3]].max(axis=1)
    total = 0.0
    for part in _chunks(len(middle), len(edges)):
        row, edge = np.nonzero((bottom <= middle[part, None]) & (middle[part, None] < top))
        x = edges[edge, 0] + (middle[part][row] - edges[edge, 1]) * slope[edge]
        order = np.lexsort((x, row))
        row, x, of = row[order], x[order], owner[edge][order]
        within = np.zeros((2, len(x)), bool)
        for p in range(len(parts)):
            # Every row crosses a closed part an even number of times, so counts need no restart.
            within[int(p >= n_a)] |= np.cumsum(of == p) % 2 == 1
        both = (within[0] & within[1])[:-1] & (row[1:] == row[:-1])
        total += float(np.sum((np.diff(x) * height[part][row[:-1]])[both]))
    return total


@F.pandas_udf(DoubleType())
def _shared_area(a: pd.Series, b: pd.Series) -> pd.Series:
    def parts(zone) -> list[np.ndarray]:
        return [np.asarray(p, float).reshape(-1, 4) for p in zone]

    return pd.Series([shared_area(parts(u), parts(v)) for u, v in zip(a, b, strict=True)], dtype=float)


def box_pairs(boxed: DataFrame) -> DataFrame:
    """(zone_a, zone_b), zone_a < zone_b, of zones whose boxes overlap;
    ``boxed`` has zone_id, minx, miny, maxx, maxy."""
    base, levels, cells = zone_grid(boxed)
    large = cells.select("level", "cx", "cy", F.struct("zone_id", "minx", "miny", "maxx", "maxy").alias("b"))
    own = cells.groupBy("zone_id").agg(F.first("level").alias("own"), *[F.first(c).alias(c) for c in ("minx", "miny", "maxx", "maxy")])
    small = own.withColumn("level", F.explode(F.array(*[F.lit(lv) for lv in levels]).cast("array<int>"))).where("level >= own")
    size = F.lit(base) * F.pow(F.lit(2.0), F.col("level"))
    for c, low, high in (("cx", "minx", "maxx"), ("cy", "miny", "maxy")):
        small = small.withColumn(c, F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size))))
    met = small.join(large, ["level", "cx", "cy"]).where((F.col("own") < F.col("level")) | (F.col("zone_id") < F.col("b.zone_id")))
    left, low = F.greatest("minx", "b.minx"), F.greatest("miny", "b.miny")
    overlap = (left < F.least("maxx", "b.maxx")) & (low < F.least("maxy", "b.maxy"))
    # The pair is taken in the one cell that holds the corner of what both boxes share.
    once = (F.floor(left / size) == F.col("cx")) & (F.floor(low / size) == F.col("cy"))
    return met.where(overlap & once).select(F.least("zone_id", "b.zone_id").alias("zone_a"), F.greatest("zone_id", "b.zone_id").alias("zone_b"))


def zone_overlaps(zones: DataFrame, least_share: float = 0.01) -> DataFrame:
    """(zone_a, zone_b, area, share) of zones that share at least
    ``least_share`` of the smaller one's area; ``zones`` as made by
    ``prepare_zones``."""
    spark = zones.sparkSession
    rings = F.transform("parts", lambda p: F.flatten(F.transform(p["edges"], lambda e: F.array(e["x1"], e["y1"], e["x2"], e["y2"]))))
    sized = zones.select("zone_id", rings.alias("rings")).withColumn("size", _shared_area("rings", "rings"))
    sized = store_table(sized, new_shared_path(spark, "zone-areas"))
    pairs = box_pairs(zones.select("zone_id", "minx", "miny", "maxx", "maxy"))
    for side in ("a", "b"):
        pairs = pairs.join(sized.select(F.col("zone_id").alias(f"zone_{side}"), F.col("rings").alias(side), F.col("size").alias(f"size_{side}")), f"zone_{side}")
    pairs = pairs.withColumn("area", _shared_area("a", "b"))
    share = F.try_divide("area", F.least("size_a", "size_b"))
    shared = pairs.select("zone_a", "zone_b", "area", share.alias("share")).where((F.col("area") > 0) & (F.col("share") >= least_share))
    return store_table(shared, new_shared_path(spark, "zone-overlaps"))


def points_in_both(points: DataFrame, zones: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (zone_a, zone_b, ...) with ``posts``, the number of points
    strictly inside both zones.  Points at the same place are placed once."""
    sides = pairs.select(F.explode(F.array("zone_a", "zone_b")).alias("zone_id")).distinct()
    places = points.where("x IS NOT NULL AND y IS NOT NULL").groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
    placed = containing_zones(places, zones.join(broadcast_if_small(sides), "zone_id", "left_semi"))
    here = placed.groupBy("x", "y", "n").agg(F.collect_set("zone_id").alias("zones")).where(F.size("zones") > 1)
    first = here.select("n", "zones", F.explode("zones").alias("zone_a"))
    both = first.select("n", "zone_a", F.explode("zones").alias("zone_b")).where("zone_a < zone_b")
    counts = both.groupBy("zone_a", "zone_b").agg(F.sum("n").alias("posts"))
    return pairs.join(counts, ["zone_a", "zone_b"], "left").fillna(0, ["posts"])
