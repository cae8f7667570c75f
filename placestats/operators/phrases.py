"""Frequent phrases by level-wise search.

A run of words is frequent only if the runs that leave out its first or its
last word are.  So runs of n words are counted only where both runs of n - 1
words have proved frequent, which drops nearly all before the shuffle.

Frequent means a fixed share of the flagged posts.  Their number is therefore
at most the posts' mean number of words over that share, however many posts
there are, and they can be broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestats.functions.text import MAX_PHRASE_TOKENS, bind, tokens
from placestats.operators.common import broadcast_if_small, new_shared_path
from placestats.sources.files import store_table


def runs(words: Column, n: int) -> Column:
    """The distinct runs of ``n`` words, joined by one space."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " ")))


def frequent_phrases(posts: DataFrame, text: str = "text", flag: str = "hit", least: int = 5, one_in: int = 1000) -> DataFrame:
    """(phrase, matching, other, lift) for runs of two to seven words.

    ``matching`` and ``other`` count flagged and other posts with the phrase,
    posts of equal text once.  A phrase is in at least ``least`` flagged posts
    and one in ``one_in`` of them, and in a smaller share of the others.  One that is
    part of a longer phrase with the same ``matching`` is left out.  ``lift``
    is the ratio of the two shares, NULL when no other post has the phrase.
    Commas are deleted and empty words left out.
    """
    spark = posts.sparkSession
    words = F.filter(tokens(text, ","), lambda w: w != "")
    posts = store_table(posts.select(text, flag).distinct().select(words.alias("words"), flag), new_shared_path(spark, "post-words"))
    a, b = posts.agg(F.count_if(flag), F.count_if(~F.col(flag))).first()
    flagged, levels = posts.where(flag), []
    cut_first, cut_last = F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.expr("regexp_extract(phrase, '(?s)^(.*) ', 1)")
    for n in range(2, MAX_PHRASE_TOKENS + 1):
        found = flagged.select(F.explode(runs(F.col("words"), n)).alias("phrase"))
        if levels:
            shorter = broadcast_if_small(levels[-1].select("phrase"))
            for part in (cut_last, cut_first):
                found = found.withColumn("_part", part).join(shorter.withColumnRenamed("phrase", "_part"), "_part", "left_semi").drop("_part")
        counts = found.groupBy("phrase").agg(F.count(F.lit(1)).alias("matching")).where((F.col("matching") >= least) & (F.col("matching") * one_in >= a))
        level = store_table(counts, new_shared_path(spark, f"phrases-{n}"))
        if level.isEmpty():
            break
        if levels:
            # A longer phrase with the same count stands for the parts of it.
            within = level.select(F.explode(F.array(cut_first, cut_last)).alias("phrase"), "matching").distinct()
            levels[-1] = levels[-1].join(broadcast_if_small(within), ["phrase", "matching"], "left_anti")
        levels.append(level)
    every = reduce(DataFrame.union, levels) if levels else posts.select(F.lit("").alias("phrase"), F.lit(0).cast("long").alias("matching")).limit(0)
    every = store_table(every, new_shared_path(spark, "closed-phrases"))
    known = broadcast_if_small(every.select("phrase"))
    in_post = bind(F.col("words"), lambda w: F.flatten(F.array(*[runs(w, n) for n in range(2, len(levels) + 2)])) if levels else F.array().cast("array<string>"))
    others = posts.where(~F.col(flag)).select(F.explode(in_post).alias("phrase")).join(known, "phrase", "left_semi")
    counts = every.join(others.groupBy("phrase").agg(F.count(F.lit(1)).alias("other")), "phrase", "left").fillna(0, ["other"])
    in_a, in_b = F.col("matching") / F.lit(float(a or 1)), F.col("other") / F.lit(float(b or 1))
    return counts.where(in_a > in_b).select("phrase", "matching", "other", F.try_divide(in_a, in_b).alias("lift"))
