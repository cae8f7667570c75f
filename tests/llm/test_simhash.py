"""SimHash groups against brute force over every pair of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from placestats.llm import simhash


def brute(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest reachable id of each id."""
    part = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if part[j] < part[i] and (a ^ b).bit_count() <= distance:
                    part[i], changed = part[j], True
    return part


def near_prints(rng, n):
    seeds = [rng.getrandbits(64) for _ in range(n // 8)]
    out = set()
    while len(out) < n:
        x = rng.choice(seeds)
        for _ in range(rng.randrange(6)):
            x ^= 1 << rng.randrange(64)
        out.add(x)
    return sorted(out)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = b"One two  THREE\nfour five six"
    grams = ["one two three four", "two three four five", "three four five six"]
    h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    want = sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))
    assert simhash.fingerprint(text, 4) == want
    assert simhash.fingerprint(b"One two", 4) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(b" \n", 4) == 0


def test_links_join_what_all_pairs_would(spark, monkeypatch):
    prints = near_prints(random.Random(3), 600)
    want = brute(dict(enumerate(prints)), 4)
    rows = spark.createDataFrame([(simhash.signed(p), i) for i, p in enumerate(prints)], "simhash long, first_id long")
    for most in (1 << 15, 20):  # the small limit divides hot block values again
        monkeypatch.setattr(simhash, "MOST_ROWS", most)
        got = {(r.a, r.b) for r in simhash.links(rows, 4).collect()}
        at = {simhash.signed(p): i for i, p in enumerate(prints)}
        group = simhash.merge(np.arange(len(prints)), *(np.array([at[x[k]] for x in got]) for k in (0, 1)))
        assert group.tolist() == [want[i] for i in range(len(prints))]


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(200))
    rows = [(5, base), (3, base), (9, base.upper()), (7, None), (8, ""), (2, " \n"), (4, "alone here"), (4, "alone here"), (None, base), (None, "no id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS simhash", "2 AS component_id", "3 AS mask")
    got = sorted((r.doc_id or 0, r.simhash, r.component_id) for r in simhash.near_duplicates(df).collect())
    assert [(i, c) for i, _, c in got if i] == [(2, 2), (3, 3), (4, 4), (4, 4), (5, 3), (7, 2), (8, 2), (9, 3)]
    assert sorted(str(c) for i, _, c in got if not i) == ["3", "None"]
    assert simhash.near_duplicates(df.limit(0)).collect() == []
