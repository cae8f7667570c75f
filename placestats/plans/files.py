"""File-to-file runs of the jobs: raw files in, written results out.

* ``segment_trend_files``: segment CSV (with header) and a ticket CSV folder
  (every file's header skipped, records under 42 fields dropped) to one
  tuple-style text line per segment, in segment_id order.
* ``zone_term_rate_from_files`` / ``zone_term_rate_files``: headerless pipe-delimited post files, a GeoJSON
  zone layer and term files to one tuple-style line per zone, by zone_id.
* ``zone_phrase_rate_csv``: the phrase rate as headerless CSV rows, by
  zone_id, optionally in one file.
* ``top_rare_words_files``: one tuple-style line per word, in rank order.
* ``write_distinct_posts`` / ``write_post_rejects``: tables of distinct posts
  and of rejected lines with their reason.
* ``merge_tickets``: upsert a batch into a versioned table keyed by
  summons_number.
* ``store_*``: jobs over the tables of a folder that write their result to a
  new place under the shared folder and return what they stored.

Ordered outputs are written from a globally sorted DataFrame, so the part
files, read in name order, hold the lines in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestats.functions.text import quoted
from placestats.operators.common import new_shared_path, spread
from placestats.operators.posts import distinct_posts, parse_posts, post_rejects
from placestats.operators.tickets import latest_tickets
from placestats.operators.trend import trend_lines
from placestats.operators.words import rarest_words, top_words, word_frequency, word_votes
from placestats.plans import segments, words, zones as zone_jobs
from placestats.plans.segments import trend_report
from placestats.plans.zones import phrase_posts, term_posts, zone_rate
from placestats.sources.files import (
    read_geojson_zones,
    read_post_files,
    read_segment_csv,
    read_term_files,
    read_ticket_csv,
    store_table,
    write_csv,
    write_table,
    write_text_lines,
)
from placestats.operators.terms import substring_flag, term_list
from placestats.sources.versions import read_current, versions, write_version


def rate_lines(rates: DataFrame) -> DataFrame:
    """``line`` such as ``('10', 0.5)``, by zone_id."""
    rate = F.coalesce(F.col("rate").cast("string"), F.lit("None"))
    line = F.concat(F.lit("("), quoted("zone_id"), F.lit(", "), rate, F.lit(")"))
    return rates.select("zone_id", line.alias("line")).orderBy("zone_id")


def word_lines(top: DataFrame) -> DataFrame:
    """``line`` such as ``('word', 7)``, by votes and then word."""
    line = F.concat(F.lit("("), quoted("word"), F.lit(", "), F.col("votes").cast("string"), F.lit(")"))
    return top.select(line.alias("line"), "votes", "word").orderBy(F.desc("votes"), "word")


def segment_trend_files(
    spark: SparkSession, segments_csv: str, tickets_csv: str, counties: DataFrame, out: str
) -> DataFrame:
    report = trend_report(read_ticket_csv(spark, tickets_csv), read_segment_csv(spark, segments_csv), counties)
    lines = trend_lines(report).orderBy("segment_id")
    write_text_lines(lines, out)
    return lines.select("line")


def zone_term_rate_from_files(
    spark: SparkSession,
    posts_path: str,
    zones_geojson: str,
    term_paths: list[str],
    id_prop: str = "plctract10",
    pop_prop: str = "plctrpop10",
) -> DataFrame:
    """(zone_id, rate) from headerless post files, a GeoJSON zone layer (one
    file or a folder of files) and term files: substring-matching posts in
    the lowest-id containing zone, per resident."""
    zones = read_geojson_zones(spark, zones_geojson, id_prop, pop_prop)
    posts = term_posts(spread(read_post_files(spark, posts_path)), read_term_files(spark, term_paths))
    return zone_rate(posts.select("line_id", "x", "y"), zones, "first")


def zone_term_rate_files(
    spark: SparkSession, posts_path: str, zones_geojson: str, term_paths: list[str], out: str
) -> DataFrame:
    rates = zone_term_rate_from_files(spark, posts_path, zones_geojson, term_paths)
    lines = rate_lines(rates)
    write_text_lines(lines, out)
    return lines.select("line")


def zone_phrase_rate_csv(
    spark: SparkSession, posts_path: str, zones: DataFrame, term_paths: list[str], out: str
) -> DataFrame:
    posts = phrase_posts(read_post_files(spark, posts_path), read_term_files(spark, term_paths))
    rates = zone_rate(posts.select("line_id", "x", "y"), zones, "last")
    write_csv(rates, out)
    return rates


def top_rare_words_files(spark: SparkSession, posts_path: str, term_paths: list[str], out: str, k: int = 100) -> DataFrame:
    posts = parse_posts(read_post_files(spark, posts_path), repair=False).select("line_id", "text")
    matching = substring_flag(posts, term_list(read_term_files(spark, term_paths))).where("hit").drop("hit")
    top = top_words(word_votes(rarest_words(matching, word_frequency(matching))), k)
    lines = word_lines(top)
    write_text_lines(lines, out)
    return lines.select("line")


def write_distinct_posts(lines: DataFrame, out: str) -> None:
    write_table(distinct_posts(parse_posts(lines)), out)


def write_post_rejects(lines: DataFrame, out: str) -> None:
    write_table(post_rejects(lines), out)


def merge_tickets(spark: SparkSession, batch: DataFrame, table: str) -> str:
    """Upsert ``batch`` into the ticket table at ``table``.

    The new version holds, per summons_number, the latest received row of
    the current version and the batch together, so a newer receipt replaces
    an older one, an older never replaces a newer, and merging the same
    batch again yields the same rows.  Versions are written side by side
    (``v=<n>``) and a version counts once its write has completed, so a
    failed merge leaves the current version in place.
    """
    found, current = versions(spark, table), read_current(spark, table)
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    return write_version(latest_tickets(rows), table, found[-1] + 1 if found else 1)


def store_distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    """A table with one row per post id, the earliest line."""
    return store_table(zone_jobs.post_dedup(spark, folder), new_shared_path(spark, "distinct-posts"))


def store_post_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """A quarantine table of the post lines that the zone jobs cannot use."""
    return store_table(zone_jobs.post_rejects(spark, folder), new_shared_path(spark, "post-rejects"))


def store_zone_term_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The term rate per zone as a table, and from it one text line per zone."""
    path = new_shared_path(spark, "zone-term-rate")
    rates = store_table(zone_jobs.zone_term_rate(spark, folder), f"{path}/table")
    write_text_lines(rate_lines(rates), f"{path}/lines")
    return rates.orderBy("zone_id")


def store_zone_phrase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The phrase rate per zone as headerless CSV rows, by zone_id."""
    path = new_shared_path(spark, "zone-phrase-rate")
    rates = zone_jobs.zone_phrase_rate(spark, folder)
    write_csv(rates, path)
    return spark.read.schema(rates.schema).option("escape", '"').csv(path).orderBy("zone_id")


def store_top_rare_words(spark: SparkSession, folder: str) -> DataFrame:
    """The most picked rare words as a table, and from it one text line per word."""
    path = new_shared_path(spark, "top-rare-words")
    top = store_table(words.top_rare_words(spark, folder), f"{path}/table")
    write_text_lines(word_lines(top), f"{path}/lines")
    return top.orderBy(F.desc("votes"), "word")


def store_segment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The segment trend as a table, and from it one text line per segment."""
    path = new_shared_path(spark, "segment-trend")
    trend = store_table(segments.segment_trend(spark, folder), f"{path}/table")
    write_text_lines(trend_lines(trend).orderBy("segment_id"), f"{path}/lines")
    return trend.orderBy("segment_id")


def store_segment_trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The segment trend as text files, one line per segment in segment_id order."""
    path = new_shared_path(spark, "segment-trend-lines")
    trend = store_table(trend_lines(segments.segment_trend(spark, folder)), f"{path}/table")
    write_text_lines(trend.orderBy("segment_id"), f"{path}/lines")
    return trend.orderBy("segment_id").select("line")
