"""Lookup sides larger than the broadcast bound take shuffle joins instead.

These tests set the bound to zero and switch off Spark's own automatic
broadcast, so every join shuffles both sides, and check that the answers
still equal the reference SQL.
"""

from __future__ import annotations

import pytest

from placestats.operators import common
from placestats.plans import segments, segments_sql, zones, zones_sql
from tests import oracle


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(common, "MAX_BROADCAST_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


CASES = [
    (segments, segments_sql, "clean_tickets"),
    (segments, segments_sql, "segment_trend"),
    (segments, segments_sql, "address_first_match"),
    (zones, zones_sql, "point_zone_first"),
    (zones, zones_sql, "zone_phrase_rate_by_list"),
]


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_shuffle_joins_match_reference_sql(spark, sf01, duck01, no_broadcast, module, sql_module, name):
    df = getattr(module, name)(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan
    ok, msg = oracle.compare(df, duck01, getattr(sql_module, name.upper() + "_SQL"))
    assert ok, msg
