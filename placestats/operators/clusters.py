"""Density clusters of points (DBSCAN) by merging grid cells.

Cells are just small enough that any two points in one are neighbours.  So
all points of a cell with enough of them are dense and share a cluster, and
only the few points of other cells have their neighbours counted.  Clusters
are then connected components of cells, not of points.

Whether two cells hold dense points near each other is decided without
comparing all of them.  Each cell is split into ever smaller boxes, and a pair
of boxes is split further only while it could still hold neighbours and none
has been found in its cells.  Points at the same place are one row with a
count throughout, so a place that holds most points costs no more than another.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestats.operators.common import broadcast_if_small, new_shared_path
from placestats.operators.components import connected_components
from placestats.sources.files import store_table

# Cells around a point's own that its neighbours may lie in.
REACH = 2
# A box is split into SPLIT x SPLIT; after SPLITS times it is split into places.
SPLIT, SPLITS = 4, 6


def _gap(a: str, b: str, axis: str) -> Column:
    """How far two boxes lie apart along an axis."""
    return F.greatest(F.lit(0.0), F.col(f"{b}.min{axis}") - F.col(f"{a}.max{axis}"), F.col(f"{a}.min{axis}") - F.col(f"{b}.max{axis}"))


def _around(whole: bool) -> Column:
    """Offsets to the cells in reach, or to one half of them."""
    steps = range(-REACH, REACH + 1)
    at = [(i, j) for i in steps for j in steps if whole or (i, j) > (0, 0)]
    return F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in at]))


def _boxes(dense: DataFrame, size: float, level: int) -> DataFrame:
    """(cell, up, own, box): each cell's boxes with dense places, one place of
    each, and the box that each was split from."""
    parts = SPLIT**level

    def part(axis: str, n: int) -> Column:
        return F.floor((F.col(axis) / size - F.floor(F.col(axis) / size)) * n)

    if level <= SPLITS:
        own = F.struct(part("x", parts).alias("x"), part("y", parts).alias("y"))
    else:
        own = F.struct("x", "y")
    up = F.struct(part("x", parts // SPLIT).alias("x"), part("y", parts // SPLIT).alias("y"))
    box = F.struct(*[f(a).alias(f"{name}{a}") for a in ("x", "y") for f, name in ((F.min, "min"), (F.max, "max"))], F.min(F.struct("x", "y")).alias("one"))
    return dense.groupBy("cell", up.alias("up"), own.alias("own")).agg(box.alias("box"))


def _linked_cells(dense: DataFrame, size: float, radius: float) -> DataFrame:
    """(a, b): cells in reach of each other with dense places at most
    ``radius`` apart."""
    spark = dense.sparkSession
    cells = dense.select("cell").distinct()
    near = cells.select(F.col("cell").alias("a"), _around(False).alias("_o"))
    near = near.select("a", F.struct((F.col("a.cx") + F.col("_o.i")).alias("cx"), (F.col("a.cy") + F.col("_o.j")).alias("cy")).alias("b"))
    open_pairs = near.join(cells.select(F.col("cell").alias("b")), "b")
    first = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    open_pairs = open_pairs.select("a", "b", first.alias("in_a"), first.alias("in_b"))
    links = cells.select(F.col("cell").alias("a"), F.col("cell").alias("b"))
    for level in range(1, SPLITS + 2):
        boxes = _boxes(dense, size, level)
        of_a, of_b = (boxes.select(F.col("cell").alias(c), F.col("up").alias(f"in_{c}"), F.col("own").alias(f"own_{c}"), F.col("box").alias(f"box_{c}")) for c in "ab")
        pairs = open_pairs.join(of_a, ["a", "in_a"]).join(of_b, ["b", "in_b"])
        apart = [F.col(f"box_a.one.{axis}") - F.col(f"box_b.one.{axis}") for axis in ("x", "y")]
        gaps = [_gap("box_a", "box_b", axis) for axis in ("x", "y")]
        met, may_meet = (u * u + v * v <= radius * radius for u, v in (apart, gaps))
        pairs = pairs.where(may_meet).select("a", "b", F.col("own_a").alias("in_a"), F.col("own_b").alias("in_b"), met.alias("met"))
        pairs = store_table(pairs, new_shared_path(spark, f"cell-pairs-{level}"))
        found = pairs.where("met").select("a", "b").distinct()
        links = links.union(found)
        open_pairs = pairs.join(found, ["a", "b"], "left_anti").drop("met")
        if open_pairs.isEmpty():
            break
    return links


def density_clusters(points: DataFrame, radius: float = 500.0, least: int = 5, id_col: str = "line_id") -> DataFrame:
    """(cluster, posts, x, y) from points with x, y and an id.

    A point is dense when at least ``least`` points, itself included, lie at
    most ``radius`` from it.  Dense points within ``radius`` of each other
    share a cluster, directly or through others; another point within
    ``radius`` of a dense one joins the cluster of the nearest, the smaller
    cluster number if several are as near.  ``cluster`` is the smallest id of
    the cluster's dense points, ``posts`` the number of all its points, and
    x and y are the means of their coordinates.  Points without coordinates
    take no part.
    """
    spark = points.sparkSession
    size = radius / math.sqrt(2) * (1 - 1e-9)
    cell = F.struct(F.floor(F.col("x") / size).alias("cx"), F.floor(F.col("y") / size).alias("cy"))
    places = points.where("x IS NOT NULL AND y IS NOT NULL").groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("id"))
    places = store_table(places.withColumn("cell", cell), new_shared_path(spark, "places"))
    full = broadcast_if_small(places.groupBy("cell").agg(F.sum("n").alias("_n")).where(F.col("_n") >= least).select("cell"))

    # Fewer than ``least`` places of any cell are looked up around it.
    lone = places.join(full, "cell", "left_anti")
    asked = lone.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("n").alias("pn"), "cell", _around(True).alias("_o"))
    asked = asked.withColumn("cell", F.struct((F.col("cell.cx") + F.col("_o.i")).alias("cx"), (F.col("cell.cy") + F.col("_o.j")).alias("cy"))).drop("_o")
    away = (F.col("x") - F.col("px")) * (F.col("x") - F.col("px")) + (F.col("y") - F.col("py")) * (F.col("y") - F.col("py"))

    def neighbours(of: DataFrame) -> DataFrame:
        return of.join(asked, "cell").withColumn("away", away).where(F.col("away") <= radius * radius)

    crowded = neighbours(places).groupBy("px", "py").agg(F.sum("n").alias("_n")).where(F.col("_n") >= least)
    crowded = lone.join(crowded.select(F.col("px").alias("x"), F.col("py").alias("y")), ["x", "y"], "left_semi")
    dense = places.join(full, "cell", "left_semi").unionByName(crowded.select(places.columns))
    dense = store_table(dense, new_shared_path(spark, "dense-places"))

    groups = connected_components(_linked_cells(dense, size, radius), "a", "b")
    alone = dense.select(F.col("cell").alias("node")).distinct().join(groups, "node", "left").select(F.col("node").alias("cell"), F.coalesce("component", "node").alias("component"))
    ids = dense.groupBy("cell").agg(F.min("id").alias("id")).join(alone, "cell")
    number = ids.groupBy("component").agg(F.min("id").alias("cluster"))
    clusters = broadcast_if_small(store_table(ids.join(number, "component").select("cell", "cluster"), new_shared_path(spark, "cell-clusters")))

    inside = dense.join(clusters, "cell").select("cluster", "x", "y", "n")
    nearest = neighbours(dense.join(clusters, "cell")).join(dense.select(F.col("x").alias("px"), F.col("y").alias("py")), ["px", "py"], "left_anti")
    joining = nearest.groupBy("px", "py").agg(F.first("pn").alias("n"), F.min(F.struct("away", "cluster")).alias("to"))
    every = inside.unionByName(joining.select("to.cluster", F.col("px").alias("x"), F.col("py").alias("y"), "n"))
    mean_x, mean_y = (F.sum(F.col(c) * F.col("n")) / F.sum("n") for c in ("x", "y"))
    return every.groupBy("cluster").agg(F.sum("n").alias("posts"), mean_x.alias("x"), mean_y.alias("y"))
