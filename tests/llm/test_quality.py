"""Held-out accuracy of the ordinal classifier on invented grades."""

from __future__ import annotations

import random

from placestats.llm import quality


def test_grades_of_held_out_texts(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("lo", "mi", "ta", "re") for b in ("ren", "sol", "dor", "lit", "mar")]

    def text(grade):
        tail = {0: ["###", "!!!"], 1: ["", "###"], 2: ["", ""]}[grade]
        return " ".join(rng.choice(words) + rng.choice(tail) for _ in range(rng.randrange(30, 90)))

    rows = [(text(g), g) for g in (0, 1, 2) for _ in range(150)]
    model = quality.train(spark.createDataFrame([*rows, (None, 2), ("", 2)], "text string, label int").repartition(3))
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    new = [(i, text(i % 3)) for i in range(300)]
    odd = [(300, None), (301, ""), (None, "x"), (302, "mar " * 50_000)]
    df = spark.createDataFrame(new + odd, "doc_id long, text string").selectExpr("*", "1 AS expected_grade", "2 AS weights")
    got = {r.doc_id: r for r in quality.score(df, model).collect()}
    assert sum(round(got[i].expected_grade) == i % 3 for i, _ in new) > 0.95 * len(new)
    assert got[300].expected_grade == got[301].expected_grade
    assert quality.score(df.limit(0), model).collect() == []


def test_no_ratings_reject_nothing(spark):
    model = quality.train(spark.createDataFrame([], "text string, label int"))
    df = spark.createDataFrame([("any text",), (None,)], "text string")
    assert all(r.p_min_grade > 0.99 for r in quality.score(df, model).collect())
