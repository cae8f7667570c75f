"""The mix keeps every row and stays within a block of its weights."""

from __future__ import annotations

import random

from placestats.llm import mixing


def furthest(blocks, weights):
    """The largest distance of any source from its share, after any slot.

    Shares follow the given weights among the sources that still have blocks.
    """
    placed, ideal, worst = [0] * len(blocks), [0.0] * len(blocks), 0.0
    for s, block in mixing.schedule(blocks, weights):
        assert block == placed[s]
        placed[s] += 1
        time = 1.0
        while time > 1e-9:
            left = [i for i, n in enumerate(blocks) if ideal[i] < n - 1e-9]
            total = sum(weights[i] for i in left)
            if not left:
                break
            step = min(time, *((blocks[i] - ideal[i]) * total / weights[i] for i in left))
            for i in left:
                ideal[i] += step * weights[i] / total
            time -= step
        worst = max(worst, *(abs(p - x) for p, x in zip(placed, ideal, strict=True)))
    assert placed == blocks
    return worst


def test_schedule_fills_every_slot_and_keeps_to_the_weights():
    assert furthest([500, 120, 33, 1], [5.0, 3.0, 1.0, 1.0]) < 1
    assert furthest([20_000] * 3, [1.0] * 3) < 1
    assert furthest([30_000, 9, 4_000], [1.0, 0.0003, 0.1234567]) < 1
    rng = random.Random(3)
    for _ in range(30):
        n = rng.randrange(1, 12)
        assert furthest([rng.randrange(1, 150) for _ in range(n)], [rng.random() ** 3 + 1e-4 for _ in range(n)]) < 1
    assert [s for s, _ in mixing.schedule([2, 3, 0], [0.0, 1.0, 1.0])] == [1, 1, 1, 0, 0]


def test_mix_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_PART", 40)
    rows = [(i, "big") for i in range(300)] + [(i, "small") for i in range(300, 330)] + [(None, None), (7, ""), (7, ""), (7, None)]
    df = spark.createDataFrame(rows, "doc_id long, source string").selectExpr("*", "1 AS mix_slot", "2 AS count", "3 AS slots")
    mixed = mixing.mix(df, block=4)
    got = mixed.collect()
    assert sorted((r.doc_id or -1, r.source or "") for r in got) == sorted((i or -1, s or "") for i, s in rows)
    assert len({r.mix_position for r in got}) == len(rows)
    assert len({r.mix_slot for r in got}) == 75 + 8 + 1
    ordered = mixing.in_mix_order(mixed).collect()
    assert [r.doc_id for r in ordered] == [r.doc_id for r in sorted(got, key=lambda r: r.mix_position)]
    assert mixing.in_mix_order(mixing.mix(df.limit(0))).collect() == []


def test_mix_of_many_sources(spark):
    df = spark.range(4000).selectExpr("id AS doc_id", "IF(id < 1000, 'big', concat('host', id % 1500)) AS source")
    got = mixing.mix(df, block=2).collect()
    assert sorted(r.doc_id for r in got) == list(range(4000))
    assert len({r.mix_position for r in got}) == 4000
    assert len({r.source for r in got}) == 1501
    assert {r.mix_slot for r in got} == set(range(500 + 1500))


def test_sources_without_a_weight_come_last(spark):
    df = spark.range(90).selectExpr("id AS doc_id", "CASE id % 3 WHEN 0 THEN 'a' WHEN 1 THEN 'b' END AS source")
    got = mixing.in_mix_order(mixing.mix(df, {"a": 2.0, "unknown": 1.0}, block=5)).collect()
    assert [r.source for r in got[:30]] == ["a"] * 30
    assert {r.source for r in got[30:]} == {"b", None} and len(got) == 90
