"""Physical plan checks: no Python evaluation, no Cartesian or nested-loop
joins, filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import pytest

from placestats.operators.terms import post_phrases
from placestats.plans import segments, words, zones
from placestats.sources.files import store_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
LOOP_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    (segments, "segment_trend"),
    (segments, "address_matches"),
    (segments, "address_first_match"),
    (segments, "segment_trend_first_match"),
    (segments, "address_join_audit"),
    (zones, "point_zone_first"),
    (zones, "zone_box_candidates"),
    (zones, "zone_term_rate"),
    (zones, "zone_phrase_rate"),
    (words, "top_rare_words"),
    (words, "rare_words_by_zone"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_plan_has_no_python_and_no_loop_join(spark, sf001, module, name):
    text = plan_text(getattr(module, name)(spark, sf001))
    for node in PYTHON_NODES + LOOP_JOINS:
        assert node not in text, f"{name} plan contains {node}"


def test_ticket_scan_prunes_columns(spark, sf001):
    text = plan_text(segments.segment_trend(spark, sf001))
    scans = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "tickets" in ln]
    assert scans
    for ln in scans:
        assert "plate_id" not in ln and "received_at" not in ln


def test_trend_plan_uses_equi_joins(spark, sf001):
    df = segments.segment_trend(spark, sf001)
    df.collect()
    text = plan_text(df)
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text


def test_posts_are_not_shuffled_to_choose_a_zone(spark, sf001):
    text = plan_text(zones.zone_post_rate_all(spark, sf001))
    assert "hashpartitioning(zone_id" in text
    assert "hashpartitioning(line_id" not in text


@pytest.mark.parametrize("name", ["zone_term_rate_by_list", "zone_phrase_rate_by_list", "zone_term_hits_by_term", "zone_phrase_hits_by_term"])
def test_posts_are_read_once(spark, sf001, monkeypatch, name):
    monkeypatch.setattr(zones, "spread", lambda df: df)
    assert scans(getattr(zones, name)(spark, sf001), "post_lines") == 1


def scans(df, table: str) -> int:
    return len([ln for ln in plan_text(df).splitlines() if "FileScan parquet" in ln and f"{table}.parquet" in ln])


@pytest.mark.parametrize("module,name,table", [
    (words, "rare_words_by_zone", "post_lines"), (words, "top_rare_words", "post_lines"),
    (segments, "unmatched_tickets", "tickets"), (segments, "street_name_corrections", "tickets"), (segments, "street_rewrites", "tickets"),
])
def test_input_is_reduced_and_stored_once(spark, sf001, monkeypatch, module, name, table):
    """The rest of the job reads only what one pass over the table has stored."""
    stored = []
    monkeypatch.setattr(module, "store_table", lambda df, path: (stored.append(scans(df, table)), store_table(df, path))[1])
    monkeypatch.setattr(module, "spread", lambda df: df)
    assert scans(getattr(module, name)(spark, sf001), table) == 0
    assert sum(stored) == 1


def test_first_match_counts_and_shuffles_addresses_once(spark, sf001, monkeypatch):
    """One pass over the tickets counts addresses, one looks up their picks,
    which stay where the match has put them."""
    stored = []
    monkeypatch.setattr(segments, "store_table", lambda df, path: (stored.append(scans(df, "tickets")), store_table(df, path))[1])
    monkeypatch.setattr(segments, "spread", lambda df: df)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = segments.address_first_match(spark, sf001)
        text = plan_text(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(stored) == 1 and scans(df, "tickets") == 1
    by_address = [ln for ln in text.splitlines() if "Exchange hashpartitioning(" in ln and "house_key" in ln]
    assert len(by_address) == 2


@pytest.mark.parametrize("whole_text", [True, False])
def test_phrases_are_built_by_compiled_code(spark, whole_text):
    """Functions over arrays are interpreted, which is slow for so many rows."""
    texts = ["a", "", "a b", "a  b ", "one two three four five six seven", "a b c d e f g h i"]
    found = post_phrases(spark.createDataFrame(list(enumerate(texts)), "line_id long, text string"), whole_text=whole_text)
    assert "lambda" not in plan_text(found)
    want = set()
    for i, words_ in enumerate(t.split(" ") for t in texts):
        longest = min(7, len(words_) if whole_text else max(1, len(words_) - 1))
        want |= {(i, a + 1, n, " ".join(words_[a : a + n])) for n in range(1, longest + 1) for a in range(len(words_) - n + 1)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want
