"""Matches per segment and year, with and without zeros.

The matches are made up for the test.
"""

from __future__ import annotations

import pytest

from placestats.operators.trend import count_by_segment_year, dense_year_counts
from placestats.plans import segments

MATCHES = [("a", 2015, 2), ("a", 2015, 3), ("a", 2019, 1), (None, 2016, 4), ("", 2017, 5), ("b", 2014, 9)]
FOUND = {("a", 2015): 5, ("a", 2019): 1, (None, 2016): 4, ("", 2017): 5}


@pytest.fixture()
def matches(spark):
    return spark.createDataFrame(MATCHES, "segment_id string, year int, n long")


def test_counts_where_there_is_a_match(matches):
    rows = count_by_segment_year(matches).where("n > 0").collect()
    assert len(rows) == len(FOUND)
    assert {(r.segment_id, r.year): r.n for r in rows} == FOUND


def test_every_segment_has_every_year_once(spark, matches):
    ids = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,), ("",)], "segment_id string")
    rows = dense_year_counts(matches, ids).collect()
    assert len(rows) == 5 * 5
    want = {(s, y): FOUND.get((s, y), 0) for s in ("a", "b", "c", None, "") for y in range(2015, 2020)}
    assert {(r.segment_id, r.year): r.n for r in rows} == want


@pytest.mark.parametrize("name", ["segment_year_counts", "segment_year_counts_dense"])
def test_matches_are_shuffled_once_by_segment(spark, sf001, name):
    text = getattr(segments, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    exchanges = [ln.split("hashpartitioning(")[1] for ln in text.splitlines() if "Exchange hashpartitioning(" in ln]
    by_segment = [x for x in exchanges if x.startswith("segment_id")]
    assert len(by_segment) == 1 and "year" not in by_segment[0]
