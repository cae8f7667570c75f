"""Product codes against a plain implementation that compares everything."""

from __future__ import annotations

import math
import random

from placestats.llm import vector_codes


def plain(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    deep = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * deep : (p + 1) * deep] for p in range(parts)] for i, v in vectors.items()}
    books = [[list(cut[i][p]) for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        out = {}
        for i, v in cut.items():
            best = [min((sum((a - b) ** 2 for a, b in zip(v[p], e, strict=True)), k) for k, e in enumerate(books[p])) for p in range(parts)]
            out[i] = bytes(k for _, k in best), sum(d for d, _ in best)
        return out

    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [cut[i][p] for i in cut if codes[i][0][p] == k]
                if mine:
                    books[p][k] = [sum(c) // len(mine) for c in zip(*mine, strict=True)]
    return assign(), books


def test_equals_plain_lloyd_with_odd_rows(spark):
    rng = random.Random(3)
    vectors = {i: [rng.choice([rng.gauss(0, 0.1), 0.25]) for _ in range(16)] for i in range(300)}
    vectors |= {i: vectors[5] for i in range(300, 340)}
    odd = [(900, None, 1), (901, [0.5, None] * 8, 1), (902, [math.nan] * 16, 1), (903, [math.inf] * 16, 2)]
    rows = [(i, v, i % 7 or None) for i, v in vectors.items()] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5).selectExpr("*", "'x' AS Code")
    exact = {r.vec_id: [math.floor(4096 * x) for x in r.embedding] for r in df.where("vec_id < 900").collect()}
    want, books = plain(exact, 8, 16, 6)
    coded, got_books = vector_codes.compress(df)
    got = vector_codes.error_by_label(coded, "label").collect()
    assert got_books.tolist() == books
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == want and len(got) == len(want)
    for label in [None, *range(1, 7)]:
        some = [r for r in got if r.label == label]
        assert {r.label_error for r in some} == {sum(r.error for r in some)}


def test_few_or_no_rows_and_huge_values(spark):
    df = spark.createDataFrame([(None, [1e300, 0.0, 1.0]), (2, [1.0]), (2, [1.0]), (1, [])], "vec_id long, embedding array<double>")
    coded, books = vector_codes.compress(df, parts=2)
    assert books.shape == (2, 4, 2)
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (1, 0), (2, 0), (2, 0)]
    assert vector_codes.compress(df.limit(0))[0].collect() == []


def test_many_rare_labels(spark):
    coded = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, id div 2) AS label", "id AS error")
    got = vector_codes.error_by_label(coded, "label").collect()
    sums: dict = {}
    for r in got:
        sums[r.label] = sums.get(r.label, 0) + r.error
    assert len(got) == 3000 and all(r.label_error == sums[r.label] for r in got)
