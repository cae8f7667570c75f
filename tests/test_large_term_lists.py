"""Term lists too large to attach to each row are matched by equi-joins
(exploded phrases joined on the term; character grams joined on a term's
leading gram, then verified).  These tests force that path by setting the
in-row bound to zero and check it gives the same answers as the reference
SQL and as the in-row path.

The posts and term lists in the worked example are made up for the test.
"""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from placestats.operators import terms as terms_module
from placestats.operators.terms import per_list, phrase_hits, substring_hits, with_hit_terms
from placestats.plans import words, words_sql, zones, zones_sql
from tests import oracle

POSTS = [
    (1, "the red hat"),
    (2, "a bored cat sat"),
    (3, "the red, red cat"),
    (4, "red hat"),
    (5, "the blue fox sat"),
    (6, "blue fox"),
    (7, "the red cat"),
    (8, "the green hat"),
    (9, ""),
]
TERMS = [(1, "red"), (1, "blue fox"), (2, "red"), (2, "hat"), (2, ""), (2, "bored")]

PHRASE_LIST_HITS = {
    (1, 1), (1, 2), (2, 2), (3, 1), (3, 2), (4, 1), (4, 2), (5, 1), (6, 1), (7, 1), (7, 2), (8, 2),
}


@pytest.fixture()
def join_path(monkeypatch):
    monkeypatch.setattr(terms_module, "MAX_ARRAY_TERMS", 0)


@pytest.fixture()
def small(spark):
    posts = spark.createDataFrame(POSTS, "line_id bigint, text string")
    terms = spark.createDataFrame(TERMS, "list_no int, term string")
    return posts, terms


def _pairs(df, a, b):
    return {(r[a], r[b]) for r in df.collect()}


def _lists(posts, terms, phrases):
    hits = with_hit_terms(posts, terms, phrases).select("line_id", F.explode("hit_terms").alias("term"))
    return _pairs(per_list(hits, terms), "line_id", "list_no")


def test_phrase_list_hits_in_row(small):
    posts, terms = small
    assert _lists(posts, terms, phrases=True) == PHRASE_LIST_HITS


def test_phrase_list_hits_by_join(small, join_path):
    posts, terms = small
    assert _lists(posts, terms, phrases=True) == PHRASE_LIST_HITS


def test_join_path_equals_in_row_path(small, monkeypatch):
    posts, terms = small
    in_row = {
        "substring": _pairs(substring_hits(posts, terms), "line_id", "term"),
        "phrase": _pairs(phrase_hits(posts, terms), "line_id", "term"),
        "lists": _lists(posts, terms, phrases=False),
    }
    monkeypatch.setattr(terms_module, "MAX_ARRAY_TERMS", 0)
    by_join = {
        "substring": _pairs(substring_hits(posts, terms), "line_id", "term"),
        "phrase": _pairs(phrase_hits(posts, terms), "line_id", "term"),
        "lists": _lists(posts, terms, phrases=False),
    }
    assert by_join == in_row
    assert (2, "red") not in in_row["phrase"] and (2, "red") in in_row["substring"]


CASES = [
    (zones, zones_sql, "post_term_hits"),
    (zones, zones_sql, "post_phrase_hits"),
    (zones, zones_sql, "zone_term_rate"),
    (zones, zones_sql, "zone_phrase_rate"),
    (zones, zones_sql, "zone_term_rate_by_list"),
    (zones, zones_sql, "zone_phrase_rate_by_list"),
    (zones, zones_sql, "zone_phrase_hits_by_term"),
    (zones, zones_sql, "zone_term_hits_by_term"),
    (words, words_sql, "watch_term_candidates"),
    (words, words_sql, "top_rare_words"),
]


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_join_path_matches_reference_sql(spark, sf01, duck01, join_path, module, sql_module, name):
    df = getattr(module, name)(spark, sf01)
    ok, msg = oracle.compare(df, duck01, getattr(sql_module, name.upper() + "_SQL"))
    assert ok, msg
