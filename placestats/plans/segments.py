"""Segment trend jobs: tickets placed on street segments, counted per year.

Inputs are the ``tickets``, ``street_segments`` and ``county_codes`` tables.
The counting jobs aggregate tickets per address first, then range-join the
(much smaller) address table with the segment intervals; only jobs that
return one row per ticket join the ticket rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestats.functions.address import TREND_YEARS, linear_slope
from placestats.operators.address_join import address_counts, decimal_probe, range_join
from placestats.operators.change_points import change_points
from placestats.operators.rewrites import standard_forms, word_rewrites
from placestats.operators.segments import (
    first_match_rows,
    segment_intervals as _segment_intervals,
    segment_rows_excluded as _segment_rows_excluded,
    segment_sides,
    excluded_condition,
)
from placestats.operators.spelling import nearest_names
from placestats.operators.tickets import (
    clean_tickets as _clean_tickets,
    latest_tickets,
    ticket_days,
    ticket_rejects as _ticket_rejects,
)
from placestats.operators.trend import (
    count_by_segment_year,
    dense_year_counts,
    pivot_trend,
    top_by_slope,
    trend_lines,
)
from placestats.operators.common import broadcast_if_small, new_shared_path, spread
from placestats.sources.files import store_table
from placestats.sources.tables import read_table

ADDRESS = ("borough", "street", "side", "house_key")
#: Addresses with a larger share of the tickets get their segment from a
#: broadcast; there are fewer than 1 / HOT_SHARE of them.
HOT_SHARE = 0.001
TREND_COLUMNS = ["segment_id", *[f"n_{y}" for y in TREND_YEARS], "slope"]


def _inputs(spark: SparkSession, folder: str):
    return (
        spread(read_table(spark, folder, "tickets")),
        read_table(spark, folder, "street_segments"),
        read_table(spark, folder, "county_codes"),
    )


# ---------------------------------------------------------------- frames


def weighted_matches(
    tickets: DataFrame,
    segments: DataFrame,
    counties: DataFrame,
    years=TREND_YEARS,
    key: str = "array",
) -> DataFrame:
    """(segment_id, year, n): pre-aggregated address counts joined to every
    fitting interval; summing n per segment and year gives the matches."""
    cleaned = _clean_tickets(tickets, counties, years)
    probe = address_counts(cleaned, "year")
    if key == "decimal":
        probe = decimal_probe(probe)
    return range_join(probe, _segment_intervals(segments, key), key_kind=key).select("segment_id", "year", "n")


def segment_year_matches(
    tickets: DataFrame,
    segments: DataFrame,
    counties: DataFrame,
    years=TREND_YEARS,
    key: str = "array",
    dense: bool = False,
) -> DataFrame:
    """Matches per (segment_id, year), every fitting interval counting, only
    where there is one or, if ``dense``, for every segment and year."""
    matches = weighted_matches(tickets, segments, counties, years, key)
    if dense:
        return dense_year_counts(matches, segments.select("segment_id"), years)
    return count_by_segment_year(matches, years).where("n > 0")


def trend_report(
    tickets: DataFrame,
    segments: DataFrame,
    counties: DataFrame,
    years=TREND_YEARS,
    key: str = "array",
) -> DataFrame:
    """Every distinct segment id with one count per year and the slope,
    ordered by segment_id as a string."""
    counts = weighted_matches(tickets, segments, counties, years, key)
    return pivot_trend(counts, segments.select("segment_id"), years).orderBy("segment_id")


def first_match_picks(cleaned_probe: DataFrame, segments: DataFrame) -> DataFrame:
    """For each probe address row, the fitting kept segment row with the
    smallest row_no, as ``pick`` = struct(row_no, segment_id)."""
    rows = first_match_rows(segments)
    matched = range_join(cleaned_probe, rows)
    keys = [c for c in cleaned_probe.columns if c != "n"]
    aggs = [F.min(F.struct("row_no", "segment_id")).alias("pick")]
    if "n" in cleaned_probe.columns:
        aggs.append(F.max("n").alias("n"))
    return matched.groupBy(*keys).agg(*aggs)


def first_match_report(
    tickets: DataFrame, segments: DataFrame, counties: DataFrame, years=TREND_YEARS
) -> DataFrame:
    cleaned = _clean_tickets(tickets, counties, years)
    picks = first_match_picks(address_counts(cleaned, "year"), segments)
    counts = picks.select("pick.segment_id", "year", "n")
    ids = segments.where(~excluded_condition()).select("segment_id")
    return pivot_trend(counts, ids, years).orderBy("segment_id")


def address_match_rows(tickets: DataFrame, segments: DataFrame, counties: DataFrame) -> DataFrame:
    cleaned = _clean_tickets(tickets, counties)
    probe = cleaned.select("summons_number", "year", *ADDRESS, "plate_id")
    return range_join(probe, _segment_intervals(segments))


def _stored_addresses(tickets: DataFrame, counties: DataFrame) -> DataFrame:
    """Cleaned tickets per address, written once for jobs that read the counts
    several times."""
    return store_table(address_counts(_clean_tickets(tickets, counties)), new_shared_path(tickets.sparkSession, "addresses"))


def address_match_multiplicity(tickets: DataFrame, segments: DataFrame, counties: DataFrame) -> DataFrame:
    """Per cleaned address: ``n`` tickets and ``m`` fitting intervals."""
    probe = _stored_addresses(tickets, counties)
    per_address = (
        range_join(probe.select(*ADDRESS), _segment_intervals(segments))
        .groupBy(*ADDRESS)
        .agg(F.count(F.lit(1)).alias("m"))
    )
    return probe.join(per_address, list(ADDRESS), "left").withColumn(
        "m", F.coalesce("m", F.lit(0)).cast("bigint")
    )


# ---------------------------------------------------------------- folder jobs


def clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Validated tickets: summons_number, year, borough, street, house_key, side."""
    t, _, c = _inputs(spark, folder)
    return _clean_tickets(t, c).select("summons_number", "year", *ADDRESS[:2], "house_key", "side")


def ticket_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets that fail validation, with the first failing check."""
    t, _, c = _inputs(spark, folder)
    return _ticket_rejects(t, c)


def segment_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct house-number intervals per segment, side and street name."""
    return _segment_intervals(read_table(spark, folder, "street_segments"))


def segment_rows_excluded(spark: SparkSession, folder: str) -> DataFrame:
    """Segment rows left out of first-match, with the first blank field."""
    return _segment_rows_excluded(read_table(spark, folder, "street_segments"))


def address_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every (cleaned ticket row, fitting interval) pair."""
    t, s, c = _inputs(spark, folder)
    return address_match_rows(t, s, c).select(
        "summons_number", "year", "segment_id", "side", F.col("street").alias("name")
    )


def segment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per segment for 2015-2019 and their least-squares slope."""
    return trend_report(*_inputs(spark, folder))


def segment_trend_decimal_key(spark: SparkSession, folder: str) -> DataFrame:
    """Segment trend comparing house numbers as decimals (N-M -> N.M)."""
    return trend_report(*_inputs(spark, folder), key="decimal")


def segment_trend_years(spark: SparkSession, folder: str, years=tuple(range(2014, 2021))) -> DataFrame:
    """Segment trend over a caller-given list of years (default 2014-2020)."""
    return trend_report(*_inputs(spark, folder), years=tuple(years))


def segment_trend_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Segment trend over the latest received version of each summons."""
    t, s, c = _inputs(spark, folder)
    return trend_report(latest_tickets(t), s, c)


def segment_trend_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Segment trend where each ticket goes to the first fitting segment row."""
    return first_match_report(*_inputs(spark, folder))


def address_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned ticket row with the first fitting segment row.

    The pick depends only on the address, so it is found once per distinct
    address and joined back to the ticket rows.  Addresses with many tickets
    get it from a broadcast, and their rows are spread in the join that looks
    up all others, so no task gathers the tickets of one address.
    """
    t, s, c = _inputs(spark, folder)
    cleaned = _clean_tickets(t, c).select("summons_number", "year", *ADDRESS)
    addresses = store_table(address_counts(cleaned), new_shared_path(spark, "first-match-addresses"))
    # Not stored: they are grouped by address already, so the join with the tickets need not shuffle them again.
    picks = first_match_picks(addresses, s).drop("n")
    every = addresses.agg(F.sum("n")).scalar()
    frequent = addresses.where(F.col("n") > every * HOT_SHARE).select(*ADDRESS)
    found = ("summons_number", "year", "pick.segment_id", "pick.row_no")
    if frequent.isEmpty():
        return cleaned.join(picks, list(ADDRESS)).select(*found)
    frequent = broadcast_if_small(frequent)
    hot = frequent.join(first_match_picks(frequent, s), list(ADDRESS), "left").select(*ADDRESS, F.col("pick").alias("_hot"), F.lit(True).alias("_is_hot"))
    hot = store_table(hot, new_shared_path(spark, "first-match-frequent"))
    # A side is 0 or 1, so the spread rows of frequent addresses meet nothing.
    apart = (F.monotonically_increasing_id() % 1_000_000_000 + 2).cast("int")
    side = F.when(F.col("_is_hot").isNull(), F.col("side")).otherwise(apart)
    rows = cleaned.join(broadcast_if_small(hot), list(ADDRESS), "left").withColumn("side", side)
    known = rows.join(picks, list(ADDRESS), "left")
    return known.withColumn("pick", F.coalesce("_hot", "pick")).where("pick IS NOT NULL").select(*found)


def segment_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per (segment_id, year), only where there is at least one."""
    return segment_year_matches(*_inputs(spark, folder))


def segment_year_counts_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per segment and year 2015-2019, zeros filled."""
    return segment_year_matches(*_inputs(spark, folder), dense=True)


def top_rising_segments(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` segments with the steepest rise over 2015-2019."""
    t, s, c = _inputs(spark, folder)
    counts = weighted_matches(t, s, c)
    return top_by_slope(pivot_trend(counts, s.select("segment_id")), k)


def segment_trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The trend report as tuple-style text lines, in segment_id order."""
    return trend_lines(segment_trend(spark, folder)).orderBy("segment_id").select("line")


def unmatched_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets fitting no interval, per borough and street, with
    whether the street itself is known to the segment file."""
    t, s, c = _inputs(spark, folder)
    per_address = address_match_multiplicity(t, s, c)
    unmatched = (
        per_address.where(F.col("m") == 0)
        .groupBy("borough", "street")
        .agg(F.sum("n").cast("bigint").alias("tickets"))
    )
    known = (
        _segment_intervals(s)
        .where(F.col("name").isNotNull() & F.col("borough").isNotNull())
        .select("borough", F.col("name").alias("street"), F.lit(True).alias("street_known"))
        .distinct()
    )
    return unmatched.join(known, ["borough", "street"], "left").select(
        "borough", "street", "tickets", F.coalesce("street_known", F.lit(False)).alias("street_known")
    )


def match_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """How many cleaned tickets fit 0, 1, 2, ... intervals."""
    per_address = address_match_multiplicity(*_inputs(spark, folder))
    return per_address.groupBy(F.col("m").alias("matches")).agg(
        F.sum("n").cast("bigint").alias("tickets")
    )


def borough_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets per borough and year."""
    t, _, c = _inputs(spark, folder)
    return _clean_tickets(t, c).groupBy("borough", "year").agg(F.count(F.lit(1)).alias("n"))


def street_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets per borough, lower-cased street and year."""
    t, _, c = _inputs(spark, folder)
    return _clean_tickets(t, c).groupBy("borough", "street", "year").agg(
        F.count(F.lit(1)).alias("n")
    )


def source_file_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets per source file and year (partial yearly totals)."""
    t, _, c = _inputs(spark, folder)
    return _clean_tickets(t, c).groupBy("source_file", "year").agg(F.count(F.lit(1)).alias("n"))


def daily_ticket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets per real issue day and borough, late rows included."""
    t, _, c = _inputs(spark, folder)
    return ticket_days(_clean_tickets(t, c)).groupBy("issue_day", "borough").agg(
        F.count(F.lit(1)).alias("n")
    )


def ticket_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One row per summons number, the latest received version."""
    return latest_tickets(read_table(spark, folder, "tickets"))


def address_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the two left joins of segment sides to cleaned tickets.

    Every segment row and side is paired once with lower(full_name) and once
    with lower(label); each pairing contributes max(1, m) rows, m being its
    number of fitting tickets.  The m of each distinct (borough, name, side,
    low, high) is computed once from pre-aggregated addresses.
    """
    t, s, c = _inputs(spark, folder)
    sides = segment_sides(s)
    pairs = sides.select(
        "borough",
        "side",
        "low",
        "high",
        F.explode(F.array(F.lower("full_name"), F.lower("label"))).alias("name"),
    )
    distinct_iv = pairs.distinct()
    probe = address_counts(_clean_tickets(t, c))
    keys = ["borough", "name", "side", "low", "high"]
    m = (
        range_join(probe, distinct_iv)
        .groupBy(F.col("borough"), F.col("street").alias("name"), "side", "low", "high")
        .agg(F.sum("n").alias("m"))
        .select(*[F.col(k).alias(f"_m_{k}") for k in keys], "m")
    )
    cond = None
    for k in keys:
        c = pairs[k] == m[f"_m_{k}"]
        cond = c if cond is None else cond & c
    return pairs.join(m, cond, "left").agg(
        F.sum(F.greatest(F.coalesce(F.col("m"), F.lit(0)), F.lit(1))).cast("bigint").alias("n")
    )


def distinct_plates_by_segment_approx(
    spark: SparkSession, folder: str, lg_k: int = 12, exact_below: int = 200
) -> DataFrame:
    """Approximate distinct plates per segment over its 2015-2019 matches.

    Repeats of a plate at one address cannot change a distinct count, so the
    range join sees distinct (address, plate) pairs only.  Each segment then
    gets a mergeable HyperLogLog sketch (``hll_sketch_agg``, combined
    map-side, a few KB per segment however many tickets it has); relative
    standard error is about 1.04 / sqrt(2**lg_k).  Segments whose estimate is
    below ``exact_below`` are counted exactly in a second pass restricted to
    them, so small counts are exact.
    """
    t, s, c = _inputs(spark, folder)
    pairs = _clean_tickets(t, c).select(*ADDRESS, "plate_id").distinct()
    m = range_join(pairs, _segment_intervals(s)).select("segment_id", "plate_id")
    est = m.groupBy("segment_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("plate_id", lg_k)).alias("estimate")
    )
    small = est.where(F.col("estimate") < exact_below).select("segment_id")
    exact = (
        m.join(small, "segment_id", "left_semi")
        .groupBy("segment_id")
        .agg(F.count_distinct("plate_id").alias("exact"))
    )
    return est.join(exact, "segment_id", "left").select(
        "segment_id", F.coalesce("exact", "estimate").cast("bigint").alias("plates")
    )


def street_trend(spark: SparkSession, folder: str, years=TREND_YEARS) -> DataFrame:
    """Cleaned tickets per (borough, lower-cased street) and year, with the
    least-squares yearly slope -- the street-level view of the segment trend,
    counting tickets whether or not their number fits a segment."""
    t, _, c = _inputs(spark, folder)
    cleaned = _clean_tickets(t, c, years)
    year_cols = [
        F.sum(F.when(F.col("year") == F.lit(y), 1).otherwise(0)).cast("bigint").alias(f"n_{y}") for y in years
    ]
    wide = cleaned.groupBy("borough", "street").agg(*year_cols)
    return wide.withColumn("slope", linear_slope([F.col(f"n_{y}") for y in years], tuple(years)))


def street_name_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """For ticket streets unknown in their borough, the nearest known names,
    the tickets with that street, and how many of them would then fit an
    interval.

    Tickets are counted per address first, so the search sees distinct street
    names and the range join distinct addresses.
    """
    t, s, c = _inputs(spark, folder)
    addresses = _stored_addresses(t, c)
    intervals = _segment_intervals(s)
    names = nearest_names(addresses, intervals, "borough")
    typed = addresses.join(names, ["borough", "street"]).withColumnRenamed("street", "typed").withColumnRenamed("name", "street")
    keys = ["borough", "typed", "street", "distance", "side", "house_key"]
    fitting = range_join(typed, intervals.drop("segment_id").distinct()).groupBy(*keys).agg(F.max("n").alias("recovered"))
    return (
        typed.join(fitting, keys, "left")
        .groupBy("borough", F.col("typed").alias("street"), F.col("street").alias("name"), "distance")
        .agg(F.sum("n").alias("tickets"), F.coalesce(F.sum("recovered"), F.lit(0)).alias("recovered"))
    )


def street_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """For streets of tickets that fit no interval, the standard form of the
    name, those tickets, and how many fit once names are compared in it.

    Tickets are counted per address first, and only distinct names are
    rewritten.
    """
    t, s, c = _inputs(spark, folder)
    lost = address_match_multiplicity(t, s, c).where("m = 0").select(*ADDRESS, "n")
    lost = store_table(lost, new_shared_path(spark, "unmatched-addresses"))
    intervals = _segment_intervals(s).select("borough", "name", "side", "low", "high").distinct()
    names = lost.select(F.col("street").alias("name")).union(intervals.select("name"))
    forms = broadcast_if_small(store_table(standard_forms(names, word_rewrites(s)), new_shared_path(spark, "street-forms")))
    typed = lost.withColumnRenamed("street", "name").join(forms, "name").withColumnsRenamed({"name": "typed", "standard": "street"})
    standard = intervals.join(forms, "name").drop("name").withColumnRenamed("standard", "name").distinct()
    keys = ["borough", "typed", "street"]
    fitting = range_join(typed, standard).groupBy(*keys, "side", "house_key").agg(F.max("n").alias("n"))
    recovered = fitting.groupBy(*keys).agg(F.sum("n").alias("recovered"))
    tickets = typed.groupBy(*keys).agg(F.sum("n").alias("tickets"))
    return recovered.join(tickets, keys).select("borough", F.col("typed").alias("street"), F.col("street").alias("standard"), "tickets", "recovered")


def segment_change_points(spark: SparkSession, folder: str, years=TREND_YEARS) -> DataFrame:
    """Months in which a segment's matches shifted to another level, with the
    mean matches per month before and after: (segment_id, month, before, after).
    """
    t, s, c = _inputs(spark, folder)
    month = F.regexp_extract("issue_date", "^([0-9]{1,2})/", 1).try_cast("int")
    dated = _clean_tickets(t, c, years).withColumn("month", month).where("month BETWEEN 1 AND 12")
    at = (F.col("year") - years[0]) * 12 + F.col("month") - 1
    matches = range_join(address_counts(dated.withColumn("at", at), "at"), _segment_intervals(s))
    monthly = matches.groupBy("segment_id", "at").agg(F.sum("n").alias("n"))
    by_month = monthly.groupBy("segment_id").agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("by_month"))
    all_months = F.sequence(F.lit(0), F.lit(12 * len(years) - 1))
    series = by_month.select("segment_id", F.transform(all_months, lambda i: F.coalesce(F.try_element_at("by_month", i), F.lit(0))).alias("counts"))
    first = F.make_date(F.lit(years[0]), F.lit(1), F.lit(1))
    return change_points(series, "segment_id").select("segment_id", F.add_months(first, F.col("at")).alias("month"), "before", "after")
