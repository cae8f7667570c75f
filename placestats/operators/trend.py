"""Yearly counts per segment, zero filling, pivot and least-squares slope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.functions.address import TREND_YEARS, linear_slope
from placestats.functions.text import quoted


def count_by_segment_year(matches: DataFrame, years=TREND_YEARS) -> DataFrame:
    """Matches per (segment_id, year), summing the pre-aggregated ``n``: every
    year for each segment in ``matches``, so some are 0.

    All years of a segment are shuffled as one row.
    """
    wide = matches.groupBy("segment_id").agg(*_year_sums(years))
    counts = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"n_{y}").alias("n")) for y in years])
    return wide.select("segment_id", F.inline(counts))


def _year_sums(years) -> list[F.Column]:
    return [
        F.sum(F.when(F.col("year") == F.lit(y), F.col("n")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias(f"n_{y}")
        for y in years
    ]


def _with_zeros(counts: DataFrame, segment_ids: DataFrame) -> DataFrame:
    """``counts`` and a row without year and matches for each segment id."""
    zeros = segment_ids.select(
        "segment_id", F.lit(None).cast("int").alias("year"), F.lit(0).cast("bigint").alias("n")
    )
    return counts.select("segment_id", "year", "n").unionByName(zeros)


def pivot_trend(counts: DataFrame, segment_ids: DataFrame, years=TREND_YEARS) -> DataFrame:
    """One row per segment id with ``n_YYYY`` per year and ``slope``.

    Segments without matches are added as zero rows in the same aggregation
    (a union before one ``groupBy``), so the report needs a single shuffle on
    segment_id instead of an aggregation followed by an outer join.
    """
    wide = _with_zeros(counts, segment_ids).groupBy("segment_id").agg(*_year_sums(years))
    slope = linear_slope([F.col(f"n_{y}") for y in years], tuple(years))
    return wide.withColumn("slope", slope)


def dense_year_counts(matches: DataFrame, segment_ids: DataFrame, years=TREND_YEARS) -> DataFrame:
    """Matches for every (segment_id, year), zeros filled in the same aggregation."""
    return count_by_segment_year(_with_zeros(matches, segment_ids), years)


def top_by_slope(trend: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` segments with the largest slope, ties by segment_id."""
    return trend.orderBy(F.desc("slope"), F.asc("segment_id")).limit(k)


def trend_lines(trend: DataFrame, years=TREND_YEARS) -> DataFrame:
    """Tuple-style text lines such as ``('10', 1, 1, 0, 0, 1, -0.1)``.

    The slope of the default five years is k/10 for an integer k, so it is
    rendered exactly from k: sign, k div 10, '.', k mod 10 -- the shortest
    decimal that reads back to the same double, never in exponent form.
    """
    counts = [F.col(f"n_{y}").cast("string") for y in years]
    if tuple(years) == TREND_YEARS:
        k = (
            F.lit(-2) * F.col("n_2015")
            - F.col("n_2016")
            + F.col("n_2018")
            + F.lit(2) * F.col("n_2019")
        )
        slope_text = F.concat(
            F.when(k < 0, F.lit("-")).otherwise(F.lit("")),
            (F.abs(k) / 10).cast("bigint").cast("string"),
            F.lit("."),
            (F.abs(k) % 10).cast("string"),
        )
    else:
        slope_text = F.col("slope").cast("string")
    return trend.select(
        "segment_id",
        F.concat(
            F.lit("("),
            quoted("segment_id"),
            F.lit(", "),
            F.concat_ws(", ", *counts),
            F.lit(", "),
            slope_text,
            F.lit(")"),
        ).alias("line"),
    )
