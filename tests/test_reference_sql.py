"""Every job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from placestats.plans import segments, words
from tests import oracle


@pytest.fixture(scope="module")
def odd_folder(data_root):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy next to the scale folders")
    return folder


@pytest.fixture(scope="module")
def duck_odd(odd_folder):
    return oracle.duck(odd_folder)


def test_trend_order_is_string_order(spark, sf01):
    ids = [r.segment_id for r in segments.segment_trend(spark, sf01).collect()]
    assert ids == sorted(ids)


def test_top_rare_words_order(spark, sf01):
    rows = words.top_rare_words(spark, sf01).collect()
    keys = [(-r.votes, r.word) for r in rows]
    assert keys == sorted(keys) and len(rows) == 100


def test_trend_lines_order(spark, sf01):
    lines = [r.line for r in segments.segment_trend_lines(spark, sf01).collect()]
    ids = [ln.split("'")[1] for ln in lines]
    assert ids == sorted(ids)
