"""Standard forms of street names, learned from pairs of names.

A street file gives most streets two names, such as ``WEST 34 STREET`` and
``W 34 ST``.  Where both have equally many words, each word stands opposite
another, and a word that mostly stands opposite the same other one is
rewritten to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestats.operators.common import broadcast_if_small


def name_words(name) -> Column:
    """Lower-cased words of a name, without empty ones."""
    return F.filter(F.split(F.lower(name), " "), lambda w: w != "")


def word_rewrites(names: DataFrame, full: str = "full_name", short: str = "label") -> DataFrame:
    """(word, rewrite) for words of ``full`` that stand opposite one different
    word of ``short`` in more than half of their places."""
    pair = F.arrays_zip(name_words(full).alias("word"), name_words(short).alias("rewrite"))
    pairs = names.where(F.size(name_words(full)) == F.size(name_words(short))).select(F.inline(pair))
    counts = pairs.groupBy("word", "rewrite").agg(F.count(F.lit(1)).alias("n"))
    most = counts.groupBy("word").agg(F.max_by("rewrite", "n").alias("rewrite"), F.max("n").alias("n"), F.sum("n").alias("places"))
    return most.where("2 * n > places AND rewrite != word").select("word", "rewrite")


def standard_forms(names: DataFrame, rewrites: DataFrame, name: str = "name") -> DataFrame:
    """(name, standard) of the distinct names: their words, each rewritten at
    most once, joined by one space.  Names without a word are left out."""
    words = names.select(name).distinct().select(name, F.posexplode(name_words(name)).alias("at", "word"))
    new = F.struct("at", F.coalesce("rewrite", "word").alias("word"))
    rows = words.join(broadcast_if_small(rewrites), "word", "left").groupBy(name).agg(F.sort_array(F.collect_list(new)).alias("words"))
    return rows.select(name, F.array_join("words.word", " ").alias("standard"))
