"""Planar geometry as column arithmetic: projection and point in polygon.

Projection
    EPSG:2263, NAD83 / New York Long Island in US survey feet, a Lambert
    conformal conic with two standard parallels on the GRS80 ellipsoid
    (Snyder, *Map Projections: A Working Manual*, USGS PP 1395, ch. 15).
    The cone constants are computed once here; each point costs a handful of
    JVM math functions.

Containment
    Zones are ``array<array<array<array<double>>>>``: part, ring, vertex,
    [lon, lat].  A part contains a point when the even-odd rule over all of
    its rings says inside (so holes are outside whichever way rings wind), and
    the point lies on none of its edges.  The crossing test is written with a
    cross product, so nothing is divided and no tolerance is needed.

Clipping
    ``clipped`` cuts a zone's parts down to a rectangle.  Edges that a point in
    the rectangle may lie near are kept as they are.  Of edges wholly to the
    right only the heights matter at which the number of crossings turns from
    even to odd, and where edges follow each other those cancel out.  So the
    test of a point in the rectangle gives what the whole polygon gives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from placestats.functions.text import bind

# EPSG:2263 parameters: standard parallels 41 deg 02 min and 40 deg 40 min N,
# latitude of origin 40 deg 10 min N, central meridian 74 deg W, false easting
# 300,000 m, false northing 0; GRS80 semi-major axis and inverse flattening;
# US survey foot = 1200/3937 m.
LAT_1 = 41.0 + 2.0 / 60.0
LAT_2 = 40.0 + 40.0 / 60.0
LAT_0 = 40.0 + 10.0 / 60.0
LON_0 = -74.0
FALSE_EASTING_M = 300000.0
FALSE_NORTHING_M = 0.0
SEMI_MAJOR_M = 6378137.0
INV_FLATTENING = 298.257222101
FEET_PER_METRE = 3937.0 / 1200.0

_f = 1.0 / INV_FLATTENING
E = math.sqrt(2 * _f - _f * _f)


def _m(phi: float) -> float:
    return math.cos(phi) / math.sqrt(1 - (E * math.sin(phi)) ** 2)


def _t(phi: float) -> float:
    es = E * math.sin(phi)
    return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (E / 2)


_p1, _p2, _p0 = (math.radians(v) for v in (LAT_1, LAT_2, LAT_0))
CONE_N = (math.log(_m(_p1)) - math.log(_m(_p2))) / (math.log(_t(_p1)) - math.log(_t(_p2)))
CONE_F = _m(_p1) / (CONE_N * _t(_p1) ** CONE_N)
RHO_0 = SEMI_MAJOR_M * CONE_F * _t(_p0) ** CONE_N


# Degrees to radians, applied as one multiplication so that any engine
# computes the same double.
DEG = math.pi / 180.0


def _rho_theta(lon: Column, lat: Column) -> tuple[Column, Column]:
    phi = lat * F.lit(DEG)
    es = F.lit(E) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(E / 2))
    rho = F.lit(SEMI_MAJOR_M * CONE_F) * F.pow(t, F.lit(CONE_N))
    theta = F.lit(CONE_N) * ((lon - F.lit(LON_0)) * F.lit(DEG))
    return rho, theta


def project_x(lon, lat) -> Column:
    """Easting in US survey feet."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    rho, theta = _rho_theta(lon, lat)
    return (rho * F.sin(theta) + F.lit(FALSE_EASTING_M)) * F.lit(FEET_PER_METRE)


def project_y(lon, lat) -> Column:
    """Northing in US survey feet."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    rho, theta = _rho_theta(lon, lat)
    return (F.lit(RHO_0) - rho * F.cos(theta) + F.lit(FALSE_NORTHING_M)) * F.lit(FEET_PER_METRE)


# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent.  No spaces, no 'nan' or 'inf'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_coordinate(c, low: float, high: float) -> Column:
    """The value as a double when it is a decimal number within [low, high]."""
    c = F.col(c) if isinstance(c, str) else c
    v = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(v.between(F.lit(low), F.lit(high)), v)


def part_edges(geometry, projected: bool = True) -> Column:
    """array<struct<minx, miny, maxx, maxy, edges>> per part of a zone, where
    edges is every ring edge (x1, y1, x2, y2) of that part, holes included.

    The edge from the last vertex back to the first is always added, so an
    unclosed ring is closed; for a closed ring it is a point, which crosses
    nothing and only touches a vertex.
    """
    geometry = F.col(geometry) if isinstance(geometry, str) else geometry

    def px(v):
        return project_x(v[0], v[1]) if projected else v[0]

    def py(v):
        return project_y(v[0], v[1]) if projected else v[1]

    def ring_edges(ring):
        n = F.size(ring)
        return F.when(
            n > 0,
            F.transform(
                F.sequence(F.lit(0), n - 1),
                lambda i: F.struct(
                    px(F.get(ring, i)).alias("x1"),
                    py(F.get(ring, i)).alias("y1"),
                    px(F.get(ring, (i + 1) % n)).alias("x2"),
                    py(F.get(ring, (i + 1) % n)).alias("y2"),
                ),
            ),
        ).otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))

    def part_struct(part):
        edges = F.flatten(F.transform(part, ring_edges))
        return F.struct(edges.alias("edges"))

    return F.transform(geometry, part_struct)


def with_part_boxes(parts: Column) -> Column:
    """Add each part's bounding box to the structs made by ``part_edges``."""

    def box(p):
        e = p["edges"]
        return F.struct(
            F.array_min(F.transform(e, lambda s: s["x1"])).alias("minx"),
            F.array_min(F.transform(e, lambda s: s["y1"])).alias("miny"),
            F.array_max(F.transform(e, lambda s: s["x1"])).alias("maxx"),
            F.array_max(F.transform(e, lambda s: s["y1"])).alias("maxy"),
            e.alias("edges"),
        )

    return F.transform(parts, box)


def _on_edge(e, x: Column, y: Column) -> Column:
    cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])
    return (
        (cross == F.lit(0.0))
        & (x >= F.least(e["x1"], e["x2"]))
        & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"]))
        & (y <= F.greatest(e["y1"], e["y2"]))
    )


def _crosses(e, x: Column, y: Column) -> Column:
    cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])
    return ((e["y1"] > y) != (e["y2"] > y)) & ((cross > F.lit(0.0)) == (e["y2"] > e["y1"]))


def zone_contains(parts: Column, x: Column, y: Column) -> Column:
    """True when some part strictly contains (x, y) by the even-odd rule."""

    def test(pt):
        px, py = pt["x"], pt["y"]

        def part_inside(p):
            in_box = (px >= p["minx"]) & (px <= p["maxx"]) & (py >= p["miny"]) & (py <= p["maxy"])
            on_edge = F.exists(p["edges"], lambda e: _on_edge(e, px, py))
            crossings = F.size(F.filter(p["edges"], lambda e: _crosses(e, px, py)))
            return in_box & ~on_edge & (crossings % 2 == 1)

        return F.exists(parts, part_inside)

    # The point is bound once so its (projected) coordinates are not
    # recomputed for every edge.
    return F.get(F.transform(F.array(F.struct(x.alias("x"), y.alias("y"))), test), 0)


def _left_of(e, x: Column, y: Column) -> Column:
    """1 when the point is left of the edge's line, -1 when right, else 0."""
    cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])
    return F.signum(cross) * F.signum(e["y2"] - e["y1"])


def _odd_times(values: Column) -> Column:
    """The values that occur an odd number of times, in order."""
    return F.aggregate(
        F.array_sort(values),
        F.array().cast("array<double>"),
        lambda kept, v: F.when(F.get(kept, F.size(kept) - 1) == v, F.slice(kept, 1, F.size(kept) - 1)).otherwise(F.array_append(kept, v)),
    )


def clipped(parts: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """What of a zone's parts (made by ``with_part_boxes``) matters to points
    well within a rectangle: array<struct<box, edges, odd, turns>>.

    A part that covers the rectangle has no edges there, and one that is
    elsewhere is left out.  ``odd`` tells whether edges to the right are
    crossed an odd number of times from the rectangle's top, and ``turns`` are
    the heights below which that changes.
    """

    def piece(p, r):
        def place(e):
            """1 for edges to the right of the rectangle, -1 for those that
            no point in it can cross or touch, 0 for the others."""
            corners = [_left_of(e, r[x], r[y]) for x in ("x0", "x1") for y in ("y0", "y1")]
            return (
                F.when((F.greatest(e["y1"], e["y2"]) < r["y0"]) | (F.least(e["y1"], e["y2"]) > r["y1"]), -1)
                .when(F.greatest(e["x1"], e["x2"]) < r["x0"], -1)
                .when(F.least(e["x1"], e["x2"]) > r["x1"], 1)
                .when(F.least(*corners) == 1, 1)
                .when(F.greatest(*corners) == -1, -1)
                .otherwise(0)
            )

        def made(placed):
            at_right = F.filter(placed, lambda q: q["place"] == 1)
            heights = F.flatten(F.transform(at_right, lambda q: F.array(q["e"]["y1"], q["e"]["y2"])))
            edges = F.transform(F.filter(placed, lambda q: q["place"] == 0), lambda q: q["e"])
            return F.struct(
                F.when(F.size(edges) > 0, F.struct(p["minx"], p["miny"], p["maxx"], p["maxy"])).alias("box"),
                edges.alias("edges"),
                bind(heights, lambda h: F.size(F.filter(h, lambda v: v > r["y1"])) % 2 == 1).alias("odd"),
                _odd_times(F.filter(heights, lambda v: v.between(r["y0"], r["y1"]))).alias("turns"),
            )

        return bind(F.transform(p["edges"], lambda e: F.struct(e.alias("e"), place(e).alias("place"))), made)

    rectangle = F.struct(x0.alias("x0"), y0.alias("y0"), x1.alias("x1"), y1.alias("y1"))
    pieces = bind(rectangle, lambda r: F.transform(parts, lambda p: piece(p, r)))
    return F.filter(pieces, lambda c: c["odd"] | (F.size(c["edges"]) > 0) | (F.size(c["turns"]) > 0))


def clipped_contains(pieces: Column, x: Column, y: Column) -> Column:
    """``zone_contains`` for a point in the rectangle that ``pieces`` were cut to."""

    def test(pt):
        px, py = pt["x"], pt["y"]

        def inside(c):
            box = c["box"]
            in_box = box.isNull() | (px.between(box["minx"], box["maxx"]) & py.between(box["miny"], box["maxy"]))
            on_edge = F.exists(c["edges"], lambda e: _on_edge(e, px, py))
            crossings = F.size(F.filter(c["edges"], lambda e: _crosses(e, px, py))) + F.size(F.filter(c["turns"], lambda v: v > py))
            return in_box & ~on_edge & ((crossings % 2 == 1) != c["odd"])

        return F.exists(pieces, inside)

    return bind(F.struct(x.alias("x"), y.alias("y")), test)
