"""Properties that hold for any input: partition independence, the grid join
against brute force, subset relations between jobs, order-free upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from placestats.operators.posts import parse_posts, with_point
from placestats.operators.tickets import latest_tickets
from placestats.operators.zones import box_candidates, containing_zones, prepare_zones
from placestats.plans import segments, words, zones
from placestats.sources.tables import read_table
from tests.oracle import rows_of_spark


def test_trend_does_not_depend_on_partitioning(spark, sf01):
    t = read_table(spark, sf01, "tickets")
    s = read_table(spark, sf01, "street_segments")
    c = read_table(spark, sf01, "county_codes")
    a = rows_of_spark(segments.trend_report(t, s, c))[1]
    b = rows_of_spark(segments.trend_report(t.repartition(13), s.repartition(3), c))[1]
    assert a == b


def test_first_match_never_exceeds_cleaned(spark, sf01):
    fm = segments.segment_trend_first_match(spark, sf01)
    total = fm.select(sum(F.col(f"n_{y}") for y in range(2015, 2020)).alias("s")).agg(F.sum("s")).first()[0]
    assert total <= segments.clean_tickets(spark, sf01).count()


def test_every_segment_once(spark, sf01):
    trend = segments.segment_trend(spark, sf01)
    ids = read_table(spark, sf01, "street_segments").select("segment_id").distinct().count()
    assert trend.count() == ids == trend.select("segment_id").distinct().count()


def test_multiplicity_sums(spark, sf01):
    mm = segments.match_multiplicity(spark, sf01).collect()
    assert sum(r.tickets for r in mm) == segments.clean_tickets(spark, sf01).count()
    assert sum(r.matches * r.tickets for r in mm) == segments.address_matches(spark, sf01).count()


def test_phrase_hits_are_substring_hits(spark, sf01):
    ph = zones.post_phrase_hits(spark, sf01)
    sub = zones.post_term_hits(spark, sf01)
    assert ph.subtract(sub).count() == 0


def test_votes_head_is_top_rare_words(spark, sf01):
    votes = words.word_votes(spark, sf01).orderBy(F.desc("votes"), "word").limit(100).collect()
    top = words.top_rare_words(spark, sf01).collect()
    assert [(r.word, r.votes) for r in votes] == [(r.word, r.votes) for r in top]


def test_upsert_is_order_and_batch_free(spark, sf01):
    t = read_table(spark, sf01, "tickets")
    once = rows_of_spark(latest_tickets(t))[1]
    halves = t.randomSplit([0.5, 0.5], seed=7)
    staged = latest_tickets(latest_tickets(halves[0]).unionByName(halves[1]))
    assert rows_of_spark(staged)[1] == once
    again = latest_tickets(latest_tickets(t).unionByName(t))
    assert rows_of_spark(again)[1] == once


@pytest.mark.parametrize("projected", [True, False])
def test_grid_candidates_equal_brute_force(spark, sf01, projected):
    pts = with_point(parse_posts(read_table(spark, sf01, "post_lines")))
    xc, yc = ("x", "y") if projected else ("lon_d", "lat_d")
    pts = pts.select("line_id", F.col(xc).alias("px"), F.col(yc).alias("py"))
    boxed = prepare_zones(read_table(spark, sf01, "zones"), projected=projected).select(
        "zone_id", "minx", "miny", "maxx", "maxy"
    )
    grid = {(r.line_id, r.zone_id) for r in box_candidates(pts, boxed, "px", "py").collect()}
    zs = boxed.collect()
    brute = {
        (p.line_id, z.zone_id)
        for p in pts.collect()
        for z in zs
        if z.minx <= p.px <= z.maxx and z.miny <= p.py <= z.maxy
    }
    assert grid == brute


def test_containment_equal_brute_force_on_skewed_zone_sizes(spark):
    """Zones of very different sizes sit on different grid levels; the
    result must equal testing every zone.  Made-up squares for the test."""
    sizes = [0.01, 0.02, 1.0, 5.0, 40.0, 400.0]
    rows = []
    for i, s in enumerate(sizes):
        x0, y0 = i * 3.0, 0.0
        ring = [[x0, y0], [x0 + s, y0], [x0 + s, y0 + s], [x0, y0 + s], [x0, y0]]
        rows.append((f"Z{i}", 10, [[ring]]))
    zones_df = spark.createDataFrame(rows, "zone_id string, population bigint, geometry array<array<array<array<double>>>>")
    pts = spark.range(0, 4000).select(
        F.col("id").alias("line_id"),
        (F.rand(3) * 60).alias("x"),
        (F.rand(4) * 60).alias("y"),
    )
    got = {(r.line_id, r.zone_id) for r in containing_zones(pts, prepare_zones(zones_df, projected=False)).collect()}
    want = set()
    for p in pts.collect():
        for i, s in enumerate(sizes):
            x0 = i * 3.0
            if x0 < p.x < x0 + s and 0.0 < p.y < s:
                want.add((p.line_id, f"Z{i}"))
    assert got == want
