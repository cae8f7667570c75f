"""Small hand-worked cases whose answers were derived from the rules by hand.

All rows here are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from placestats.operators.address_join import address_counts, range_join
from placestats.operators.segments import segment_intervals
from placestats.operators.terms import phrase_flag, substring_flag
from placestats.operators.tickets import clean_tickets
from placestats.operators.words import rarest_words, top_words, word_frequency, word_votes
from placestats.operators.zones import pick_zone, prepare_zones, rate_per_zone
from placestats.plans import segments as seg_jobs

# The county alias table: alias -> borough (1 Manhattan .. 5 Staten Island).
COUNTY_ALIASES = [
    ("MAN", 1), ("MH", 1), ("MN", 1), ("NEWY:", 1), ("NEW Y", 1), ("NY", 1),
    ("BRONX", 2), ("BX", 2), ("PBX", 2),
    ("BK", 3), ("K", 3), ("KING", 3), ("KINGS", 3),
    ("Q", 4), ("QN", 4), ("QNS", 4), ("QU", 4), ("QUEEN", 4),
    ("R", 5), ("RICHMOND", 5),
]

SEGMENT_SCHEMA = (
    "segment_id string, row_no bigint, left_low string, left_high string, right_low string, "
    "right_high string, label string, borough int, full_name string"
)
SEGMENTS = [
    ("10", 0, "1", "99", "2", "98", "MAIN ST", 1, "MAIN ST"),
    ("2", 1, "1", "49", "2", "48", "WEST 4 STREET", 1, "W 4 ST"),
    ("3", 2, "91", "199", "100", "198", "MAIN ST", 1, "MAIN ST"),
    ("4", 3, "12-01", "12-99", "12-02", "12-98", "35 AVE", 4, "35 AVE"),
    ("5", 4, "", "", "", "", "PIER RD", 3, "PIER RD"),
]
TICKET_SCHEMA = (
    "summons_number bigint, plate_id string, issue_date string, violation_code int, "
    "violation_county string, house_number string, street_name string, source_file string, "
    "received_at timestamp"
)
TICKETS = [
    (1, "01/05/2015", "NY", "11", "Main St"),
    (2, "02/06/2016", "MN", "95", "MAIN ST"),
    (3, "03/07/2017", "NY", "8", "west 4 street"),
    (4, "04/08/2018", "Q", "12-10", "35 AVE"),
    (5, "05/09/2019", "QN", "12-05", "35 AVE"),
    (6, "06/10/2019", "K", "0", "PIER RD"),
    (7, "13/45/2019", "NY", "98", "MAIN ST"),
    (8, "01/01/2014", "NY", "11", "MAIN ST"),
    (9, "01/01/2015", "NY", "11A", "MAIN ST"),
    (10, "01/01/2015", "NEWY", "11", "MAIN ST"),
    (11, "2015-01-01", "NY", "11", "MAIN ST"),
    (12, "01/01/2015", "NY", "1-2-3", "MAIN ST"),
    (13, "01/01/2015", "BX", "11", "MAIN ST"),
    (14, "01/01/2015", "NY", "", "MAIN ST"),
]


@pytest.fixture()
def address_inputs(spark):
    import datetime as dt

    segs = spark.createDataFrame(SEGMENTS, SEGMENT_SCHEMA)
    t0 = dt.datetime(2020, 1, 1)
    tix = spark.createDataFrame(
        [(k, "PLATE", d, 1, c, h, s, "f.csv", t0) for k, d, c, h, s in TICKETS], TICKET_SCHEMA
    )
    counties = spark.createDataFrame(COUNTY_ALIASES, "alias string, borough int")
    return tix, segs, counties


def _rows(df):
    return [
        (r.segment_id, r.n_2015, r.n_2016, r.n_2017, r.n_2018, r.n_2019, r.slope) for r in df.collect()
    ]


def test_segment_trend_every_match(address_inputs):
    out = _rows(seg_jobs.trend_report(*address_inputs))
    assert out == [
        ("10", 1, 1, 0, 0, 1, -0.1),
        ("2", 0, 0, 1, 0, 0, 0.0),
        ("3", 0, 1, 0, 0, 0, -0.1),
        ("4", 0, 0, 0, 1, 1, 0.3),
        ("5", 0, 0, 0, 0, 1, 0.2),
    ]


def test_segment_trend_decimal_key(address_inputs):
    out = {r[0]: r[1:] for r in _rows(seg_jobs.trend_report(*address_inputs, key="decimal"))}
    assert out["4"] == (0, 0, 0, 0, 1, 0.2)


def test_segment_trend_first_match(address_inputs):
    out = {r[0]: r[1:] for r in _rows(seg_jobs.first_match_report(*address_inputs))}
    assert out["3"] == (0, 0, 0, 0, 0, 0.0)
    assert "5" not in out
    assert out["10"] == (1, 1, 0, 0, 1, -0.1)


def test_cleaning_drops_the_bad_rows(address_inputs):
    tix, _, counties = address_inputs
    kept = {r.summons_number for r in clean_tickets(tix, counties).collect()}
    assert kept == {1, 2, 3, 4, 5, 6, 7, 13}


def test_trend_lines_render(address_inputs):
    from placestats.operators.trend import trend_lines

    lines = [r.line for r in trend_lines(seg_jobs.trend_report(*address_inputs)).collect()]
    assert lines[0] == "('10', 1, 1, 0, 0, 1, -0.1)"
    assert "('4', 0, 0, 0, 1, 1, 0.3)" in lines


def test_range_join_wide_intervals_are_kept(spark, address_inputs):
    """An interval spanning far more blocks than the bucket limit still matches."""
    tix, _, counties = address_inputs
    wide = spark.createDataFrame(
        [("W", "main st", 1, 1, [1], [10_000_001])],
        "segment_id string, name string, borough int, side int, low array<bigint>, high array<bigint>",
    )
    probe = address_counts(clean_tickets(tix, counties))
    hits = range_join(probe, wide).agg(F.sum("n")).first()[0]
    assert hits == 2  # tickets 1 and 2, both odd numbers on Main St in borough 1


def test_segment_intervals_collapse_repeats(spark):
    segs = spark.createDataFrame(SEGMENTS + [SEGMENTS[0]], SEGMENT_SCHEMA)
    assert segment_intervals(segs).count() == 2 * 1 + 2 * 2 + 2 * 1 + 2 * 1 + 2 * 1


# ------------------------------------------------------------------ zones

ZONES = [
    ("A", 100, [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [1, 2], [2, 2], [2, 1], [1, 1]]]),
    ("B", 50, None),
    ("C", 0, [[[0, 5], [2, 5], [2, 7], [0, 7], [0, 5]]]),
    ("D", 200, [[[7, 3], [9, 3], [9, 5], [7, 5], [7, 3]]]),
]
B_PARTS = [
    [[[4, 0], [8, 0], [8, 4], [4, 4], [4, 0]]],
    [[[10, 0], [11, 0], [11, 1], [10, 1], [10, 0]]],
]
POSTS = [
    (1, 3.0, 3.0, "the red hat"),
    (2, 3.0, 0.5, "a bored cat sat"),
    (3, 1.5, 1.5, "the red, red cat"),
    (4, 4.0, 2.0, "red hat"),
    (5, 10.5, 0.5, "the blue fox sat"),
    (6, 7.5, 3.5, "blue fox"),
    (7, 1.0, 6.0, "the red cat"),
    (8, 3.0, 3.5, "the green hat"),
]


@pytest.fixture()
def planar(spark):
    rows = []
    for zid, pop, part in ZONES:
        parts = B_PARTS if zid == "B" else [part]
        rows.append((zid, pop, [[[[float(c) for c in v] for v in ring] for ring in p] for p in parts]))
    zones = spark.createDataFrame(rows, "zone_id string, population bigint, geometry array<array<array<array<double>>>>")
    posts = spark.createDataFrame(POSTS, "line_id bigint, x double, y double, text string")
    terms = spark.createDataFrame([("red",), ("blue fox",)], "term string")
    return zones, posts, terms


def _rates(zones, flagged, pick):
    placed = pick_zone(flagged.select("line_id", "x", "y"), prepare_zones(zones, projected=False), pick)
    counts = placed.groupBy("zone_id").agg(F.count(F.lit(1)).alias("posts"))
    return {r.zone_id: r.rate for r in rate_per_zone(counts, zones).collect()}


def test_zone_rate_substring_first(planar):
    zones, posts, terms = planar
    got = _rates(zones, substring_flag(posts, terms).where("hit"), "first")
    assert got == {"A": pytest.approx(0.02), "B": pytest.approx(0.04), "C": None}


def test_zone_rate_phrase_last(planar):
    zones, posts, terms = planar
    got = _rates(zones, phrase_flag(posts, terms).where("hit"), "last")
    assert got == {"A": pytest.approx(0.01), "B": pytest.approx(0.02), "C": None, "D": pytest.approx(0.005)}


def test_zone_rate_phrase_short_runs(planar):
    zones, posts, terms = planar
    got = _rates(zones, phrase_flag(posts, terms, whole_text=False).where("hit"), "last")
    assert got == {"A": pytest.approx(0.01), "B": pytest.approx(0.02), "C": None}


def test_zone_rate_without_terms(planar):
    zones, posts, _ = planar
    got = _rates(zones, posts, "last")
    assert got == {"A": pytest.approx(0.03), "B": pytest.approx(0.02), "C": None, "D": pytest.approx(0.005)}


def test_rare_words(planar):
    _, posts, terms = planar
    matching = substring_flag(posts.select("line_id", "text"), terms).where("hit").drop("hit")
    freq = {r.word: r.freq for r in word_frequency(matching).collect()}
    assert freq == {"red": 5, "the": 4, "cat": 3, "blue": 2, "fox": 2, "hat": 2, "sat": 2, "a": 1, "bored": 1}
    top = [(r.word, r.votes) for r in top_words(word_votes(rarest_words(matching, word_frequency(matching)))).collect()]
    assert top == [
        ("red", 3), ("the", 3), ("cat", 2), ("sat", 2), ("a", 1), ("blue", 1), ("bored", 1), ("fox", 1), ("hat", 1)
    ]


def test_rare_words_do_not_depend_on_partitioning(planar):
    _, posts, terms = planar
    results = []
    for n in (1, 3, 7):
        matching = substring_flag(posts.repartition(n).select("line_id", "text"), terms).where("hit").drop("hit")
        votes = word_votes(rarest_words(matching, word_frequency(matching)))
        results.append(sorted((r.word, r.votes) for r in votes.collect()))
    assert results[0] == results[1] == results[2]
