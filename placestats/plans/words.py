"""Rare-word jobs over posts that contain a watch term.

Posts are records of at least seven fields without whole-line repair, each
line separately; coordinates play no part except in ``rare_words_by_zone``.
Frequencies are computed from the same matching posts that vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestats.operators.phrases import frequent_phrases as _frequent_phrases
from placestats.operators.posts import parse_posts, with_point
from placestats.operators.terms import substring_flag, term_list
from placestats.operators.words import (
    heavy_word_counts,
    overused_words,
    rarest_words,
    top_words,
    top_words_per_group,
    word_frequency as _word_frequency,
    word_votes as _word_votes,
)
from placestats.operators.zones import pick_zone, prepare_zones
from placestats.functions.text import tokens
from placestats.operators.common import broadcast_if_small, new_shared_path, spread
from placestats.sources.files import store_table
from placestats.sources.tables import read_table


def matching_posts(lines: DataFrame, terms: DataFrame, *keep: str) -> DataFrame:
    """line_id, text (and ``keep``) of unrepaired posts containing a term."""
    posts = parse_posts(lines, repair=False).select("line_id", "text", *keep)
    return substring_flag(posts, term_list(terms)).where("hit").drop("hit")


def picks_of(matching: DataFrame) -> DataFrame:
    return rarest_words(matching, _word_frequency(matching))


def _matching(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return matching_posts(
        spread(read_table(spark, folder, "post_lines")), read_table(spark, folder, "watch_terms"), *keep
    )


def word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word over matching posts, commas removed."""
    return _word_frequency(_matching(spark, folder))


def word_frequency_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Count-min estimates for words with at least 1e-4 of all occurrences."""
    return heavy_word_counts(_matching(spark, folder))


def rarest_words_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three rarest distinct words of each matching post."""
    return picks_of(_matching(spark, folder))


def word_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that picked each word among their three rarest."""
    return _word_votes(picks_of(_matching(spark, folder)))


def _stored_matching(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    """The matching posts, which are few, written once for jobs that read them
    several times; all lines are parsed and matched only here."""
    return store_table(_matching(spark, folder, *keep), new_shared_path(spark, "matching-posts"))


def top_rare_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` words picked most often, votes descending then word."""
    return top_words(_word_votes(picks_of(_stored_matching(spark, folder))), k)


def rare_words_by_zone(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per zone, the ``k`` words most often picked by posts placed in it
    (lowest containing zone); frequencies are global, not per zone."""
    matching = _stored_matching(spark, folder, "lat", "lon")
    picks = picks_of(matching.select("line_id", "text"))
    pts = with_point(matching).select("line_id", "x", "y")
    picking = pts.join(picks.select("line_id").distinct(), "line_id")
    placed = pick_zone(picking, prepare_zones(read_table(spark, folder, "zones")), "first")
    votes = (
        picks.join(placed.select("line_id", "zone_id"), "line_id")
        .groupBy("zone_id", "word")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    return top_words_per_group(votes, "zone_id", k)


def watch_term_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Words used more in posts that contain a watch term than in all others,
    without those that contain a term or belong to one."""
    terms = term_list(read_table(spark, folder, "watch_terms"))
    posts = parse_posts(spread(read_table(spark, folder, "post_lines"))).select("line_id", "text")
    found = overused_words(substring_flag(posts, terms))
    term_words = terms.select(F.explode(tokens("term", ",")).alias("word")).distinct()
    new = found.join(broadcast_if_small(term_words), "word", "left_anti").withColumn("line_id", F.col("word"))
    return substring_flag(new, terms, text="word").where("NOT hit").select("word", "matching", "other", "score")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of two to seven words that recur in posts with a watch term and are
    rarer in all others, without those that contain a term."""
    terms = term_list(read_table(spark, folder, "watch_terms"))
    posts = parse_posts(spread(read_table(spark, folder, "post_lines"))).select("line_id", "text")
    found = _frequent_phrases(substring_flag(posts, terms)).withColumn("line_id", F.col("phrase"))
    return substring_flag(found, terms, text="phrase").where("NOT hit").select("phrase", "matching", "other", "lift")
