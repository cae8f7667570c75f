"""Nearest known names for misspelt ones, without comparing all pairs.

A name is cut into three pieces.  A text within two edits of it still holds
at least one of them unchanged, at most two characters from its old place.
So texts and names meet in an equi-join on such a piece, and only those pairs
are measured.  The keys per text are bounded, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
PIECES = MAX_EDITS + 1


def _pieces(text: Column, length: Column, shifts: range) -> Column:
    """The pieces of a name of ``length`` characters, read from ``text`` at
    their own places moved by each of ``shifts``."""
    out = []
    for i in range(PIECES):
        start, stop = (F.floor(length * j / PIECES).cast("int") for j in (i, i + 1))
        for shift in shifts:
            at = start + shift
            piece = F.struct(
                length.alias("length"), F.lit(i).alias("no"), F.substring(text, at + 1, stop - start).alias("piece")
            )
            out.append(F.when((at >= 0) & (stop + shift <= F.length(text)), piece))
    return F.array_compact(F.array(*out))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def nearest_names(texts: DataFrame, names: DataFrame, group: str, text: str = "street", name: str = "name") -> DataFrame:
    """(group, text, name, distance): for each distinct text that is no name of
    its group, the names fewest edits away, at most MAX_EDITS.

    An edit inserts, deletes or replaces a character.  Text and name must hold
    the same digits in the same order, so a numbered street never becomes
    another one.
    """
    known = names.where(F.col(group).isNotNull() & F.col(name).isNotNull()).select(group, name).distinct()
    unknown = texts.select(group, text).distinct().join(known.withColumnRenamed(name, text), [group, text], "left_anti")
    lengths = F.filter(
        F.transform(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS)), lambda d: F.length(text) + d), lambda n: n >= 0
    )
    asked = unknown.select(group, text, digits(F.col(text)).alias("digits"), F.explode(lengths).alias("_length"))
    asked = asked.select(
        group, text, "digits", F.inline(F.array_distinct(_pieces(F.col(text), F.col("_length"), range(-MAX_EDITS, MAX_EDITS + 1))))
    )
    listed = known.select(group, name, digits(F.col(name)).alias("digits"), F.inline(_pieces(F.col(name), F.length(name), range(1))))
    pairs = asked.join(listed, [group, "digits", "length", "no", "piece"]).select(group, text, name).distinct()
    near = pairs.withColumn("distance", F.levenshtein(text, name, MAX_EDITS)).where("distance >= 0")
    by_distance = near.groupBy(group, text).agg(F.min("distance").alias("distance"))
    return near.join(by_distance, [group, text, "distance"]).select(group, text, name, "distance")
