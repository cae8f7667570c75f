"""Approximate jobs against exact answers computed by other means."""

from __future__ import annotations

from pyspark.sql import functions as F

from placestats.plans import segments, words
from placestats.sources.tables import read_table


def test_heavy_word_counts_bounds(spark, sf01):
    exact = {r.word: r.freq for r in words.word_frequency(spark, sf01).collect()}
    total = sum(exact.values())
    approx = {r.word: r.freq for r in words.word_frequency_approx(spark, sf01).collect()}
    heavy = {w for w, f in exact.items() if f >= 1e-4 * total}
    assert heavy <= set(approx)
    over = [approx[w] - exact[w] for w in approx]
    assert min(over) >= 0
    within = sum(1 for d in over if d <= 1e-4 * total)
    assert within >= 0.99 * len(over)


def test_distinct_plates_accuracy(spark, sf01):
    matches = segments.address_match_rows(
        *[read_table(spark, sf01, n) for n in ("tickets", "street_segments", "county_codes")]
    )
    exact = {
        r.segment_id: r.n
        for r in matches.groupBy("segment_id").agg(F.countDistinct("plate_id").alias("n")).collect()
    }
    approx = {r.segment_id: r.plates for r in segments.distinct_plates_by_segment_approx(spark, sf01).collect()}
    assert set(approx) == set(exact)
    small = [s for s, n in exact.items() if n < 100]
    assert all(approx[s] == exact[s] for s in small)
    big = [s for s, n in exact.items() if n >= 100]
    good = sum(1 for s in big if abs(approx[s] - exact[s]) <= 0.05 * exact[s])
    assert good >= 0.95 * len(big)
