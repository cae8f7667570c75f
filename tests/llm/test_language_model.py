"""Counts and scores against plain Python; the model beats the base."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from placestats.llm import language_model as lm
from pyspark.sql import functions as F


def toks(text):
    return [*(text or "").lower().split(), ""]


def pairs(text):
    return list(zip(["", *toks(text)], toks(text), strict=False))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = [f"W{i}é" for i in range(600)]
    texts = [" ".join(w for _ in range(rng.randrange(60)) for w in ("the", words[int(600 * rng.random() ** 3)])) for _ in range(400)]
    return [*enumerate(texts), (400, None), (401, " \n"), (0, "the"), (None, "the end")]


def scores(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fold", "2 AS role", "3 AS piece")
    return lm.score_texts(df, F.col("doc_id") % 10).collect()


def test_scores_beat_the_base(spark, rows):
    held = [r for r in scores(spark, rows) if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.05 * sum(r.n_tokens for r in held)


def test_scores_equal_plain_counts(spark, rows, monkeypatch):
    """Many small pieces and ranges, and fixed weights."""
    weights = np.random.default_rng(1).dirichlet([1, 1, 1], lm.BUCKETS)
    monkeypatch.setattr(lm, "learn_weights", lambda *_: weights)
    monkeypatch.setattr(lm, "TOKENS_A_RANGE", 1000)
    monkeypatch.setattr(lm, "PIECE_BYTES", 500)
    learnt = [t for i, t in rows if i is not None and i % 10]
    c, after = Counter(w for t in learnt for w in toks(t)), Counter(p for t in learnt for p in pairs(t))
    n, v = sum(c.values()), len(c)

    def chance(a, b):
        w = weights[int(math.log2(c[a] + 1)) // 2]
        return w[0] * (after[a, b] / c[a] if c[a] else c[b] / n) + w[1] * c[b] / n + w[2] / (v + 1)

    want = sorted(
        (i or -1, i is None or i % 10 == 0, len(toks(t)), sum(c[w] > 0 for w in toks(t)), n,
         round(sum(math.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in toks(t)), 6),
         round(sum(math.log10(chance(a, b)) for a, b in pairs(t)), 6)) for i, t in rows
    )
    got = [(r.doc_id or -1, *r[1:5], round(r.base_score, 6), round(r.score, 6)) for r in scores(spark, rows)]
    assert sorted(got) == want
    for a in ("", "the", "w1é", "never seen"):
        assert math.isclose(sum(chance(a, b) for b in [*c, "never seen"]), 1)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(10, "a b")], "doc_id long, text string")
    assert [r.n_known for r in lm.score_texts(df, F.col("doc_id") % 10).collect()] == [0]
    assert lm.score_texts(df.limit(0), F.col("doc_id") % 10).collect() == []


def test_packed_numbers_come_back():
    for n in ([], [0], [1, 255], [7, 256, 1 << 40], [3, -1]):
        assert lm.unpack(lm.pack(np.array(n, np.int64))).tolist() == n
