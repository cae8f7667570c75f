"""Top-k search against a full product."""

from __future__ import annotations

import math

import numpy as np

from placestats.llm import topk


def test_equals_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    vecs = {i: rng.normal(size=12).round(3).tolist() for i in range(400)}
    vecs |= {i: vecs[7] for i in range(400, 460)}  # many ties
    odd = [(900, None), (910, [1.0, None] + [0.0] * 10), (920, [math.nan] * 12), (930, [math.inf] * 12), (None, [1.0] * 12)]
    df = spark.createDataFrame([*vecs.items(), *list(vecs.items())[:30], *odd], "vec_id long, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vecs.items()}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)]
    got = topk.top_k(df.selectExpr("*", "1 AS id", "2 AS score"), "id % 10 = 0")
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    few = df.where("vec_id IN (0, 1, 2)")
    assert [(r.query_id, r.rank) for r in topk.top_k(few, "id % 10 = 0").orderBy("rank").collect()] == [(0, 1), (0, 2)]
    assert topk.top_k(df.limit(0), "id % 10 = 0").collect() == []


def test_bounds_keep_the_best_of_many_rows():
    rng = np.random.default_rng(1)
    rows = rng.integers(-90, 90, size=(3000, 16))
    q = rows[:20] + 1
    no, ids, score = topk.best(rows, np.arange(3000), q, np.arange(20), 5)
    full = rows @ q.T
    for i in range(20):
        want = sorted((-int(s), c) for c, s in enumerate(full[:, i]) if c != i)[:5]
        assert [(-int(s), int(c)) for s, c in zip(score[no == i], ids[no == i], strict=True)] == want
