"""Connected components on shapes that need several rounds."""

from __future__ import annotations

from placestats.operators.components import connected_components


def test_chain_star_and_cycle(spark):
    chain = [(i, i + 1) for i in range(100, 130)]
    star = [(50, i) for i in range(200, 260)]
    cycle = [(1, 9), (9, 4), (4, 1), (4, 4)]
    df = spark.createDataFrame(chain + star + cycle + cycle, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == {i: 100 for i in range(100, 131)} | {i: 50 for i in (50, *range(200, 260))} | {1: 1, 4: 1, 9: 1}
    assert connected_components(df.limit(0), "a", "b").collect() == []
