"""Word frequency, rare-word picks and votes over term-matching posts.

Frequency counts every occurrence of a word (commas deleted, split on single
spaces, empty tokens are the word '') over matching posts of at least three
characters.  Each matching post of at least three tokens then picks its three
distinct words of lowest frequency (ties by word), and each word's votes are
the number of posts that picked it, summed over the whole input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placestats.functions.text import tokens

PICKS_PER_POST = 3
#: Words with more than this share of all occurrences are looked up without a
#: shuffle; there are fewer than 1 / HOT_SHARE of them.
HOT_SHARE = 0.001


def word_frequency(matching: DataFrame, text: str = "text") -> DataFrame:
    """(word, freq) over matching posts with at least 3 characters.

    ``groupBy`` aggregates partially in every task, so frequent words are
    reduced before the shuffle."""
    return (
        matching.where(F.length(text) >= 3)
        .select(F.explode(tokens(text, ",")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def rarest_words(matching: DataFrame, freq: DataFrame, k: int = PICKS_PER_POST, text: str = "text") -> DataFrame:
    """(line_id, rank, word, freq): up to ``k`` distinct comma-free tokens of
    lowest frequency per post with at least 3 tokens.

    Frequent words get their frequency from a broadcast, and their rows are
    spread in the join that looks up all others, so no task gathers the posts
    that hold one of them.

    The per-post ranking is a ``row_number`` window with a ``rank <= k``
    filter, which Spark turns into a group limit applied before the shuffle.
    """
    voters = matching.where(F.size(tokens(text)) >= 3)
    cand = voters.select("line_id", F.explode(F.array_distinct(tokens(text, ","))).alias("word"))
    every = freq.agg(F.sum("freq")).scalar()
    hot = freq.where(F.col("freq") > every * HOT_SHARE).select("word", F.col("freq").alias("_hot"))
    # No word holds a space, so the spread rows of frequent words meet nothing.
    key = F.when(F.col("_hot").isNull(), F.col("word")).otherwise(F.concat_ws(" ", "word", "line_id"))
    cand = cand.join(F.broadcast(hot), "word", "left").withColumn("_key", key)
    known = cand.join(freq.withColumnRenamed("word", "_key"), "_key", "left").withColumn("freq", F.coalesce("_hot", "freq"))
    ranked = known.where("freq IS NOT NULL").withColumn(
        "rank", F.row_number().over(Window.partitionBy("line_id").orderBy("freq", "word"))
    )
    return ranked.where(F.col("rank") <= k).select(
        "line_id", F.col("rank").cast("int").alias("rank"), "word", "freq"
    )


def word_votes(picks: DataFrame) -> DataFrame:
    """(word, votes): posts that picked each word."""
    return picks.groupBy("word").agg(F.count(F.lit(1)).alias("votes"))


def top_words(votes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` words with most votes, ties by word (a top-k, not a sort)."""
    return votes.orderBy(F.desc("votes"), F.asc("word")).limit(k)


def top_words_per_group(votes: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Per ``group``, the ``k`` words with most votes, ranked 1..k."""
    w = Window.partitionBy(group).orderBy(F.desc("votes"), F.asc("word"))
    return (
        votes.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int").alias("rank"), "word", "votes")
    )


def heavy_word_counts(
    matching: DataFrame, share: float = 1e-4, failure: float = 0.01, text: str = "text"
) -> DataFrame:
    """Approximate (word, freq) for words holding at least ``share`` of all
    occurrences, by a count-min sketch built with Spark aggregations.

    The sketch has d = ceil(ln(1/failure)) rows of w = ceil(e/share) counters.
    Pass 1 counts occurrences per (row, hash(word, row) mod w) and gathers
    the counters into one array, whose size the parameters fix.  Pass 2 looks
    every occurrence up in it; the minimum never undercounts and overcounts
    by at most share*N with probability 1 - failure.  Only words whose
    estimate reaches share*N reach the final (partially aggregated) distinct,
    so the full word-count table is never built.
    """
    width = int(math.ceil(math.e / share))
    depth = int(math.ceil(math.log(1.0 / failure)))
    words = matching.where(F.length(text) >= 3).select(F.explode(tokens(text, ",")).alias("word"))

    places = [i * width + F.pmod(F.hash(F.col("word"), F.lit(i)), F.lit(width)) for i in range(depth)]
    counted = words.select(F.explode(F.array(*places)).alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("c"))
    every = matching.sparkSession.range(depth * width).join(counted, F.col("id") == F.col("place"), "left")
    rows = F.sort_array(F.collect_list(F.struct("id", F.coalesce("c", F.lit(0)).alias("c"))))
    sketch = every.agg(F.transform(rows, lambda x: x["c"]).alias("sketch"))
    total = F.aggregate(F.slice("sketch", 1, width), F.lit(0).cast("bigint"), lambda a, c: a + c)
    found = sketch.select(F.struct("sketch", total.alias("total"))).scalar()
    freq = F.least(*[F.get(found["sketch"], i) for i in places])
    return (
        words.select("word", freq.alias("freq"))
        .where(F.col("freq") >= F.lit(share) * found["total"])
        .groupBy("word")
        .agg(F.max("freq").alias("freq"))
    )


def overused_words(posts: DataFrame, text: str = "text", flag: str = "hit") -> DataFrame:
    """(word, matching, other, score): words that make up a larger share of the
    words of flagged posts than of all others.

    ``score`` is the log-likelihood ratio of the two counts against one common
    share.  Commas are deleted and empty words left out.
    """
    words = posts.select(F.explode(tokens(text, ",")).alias("word"), flag).where("word != ''")
    counts = words.groupBy("word").agg(F.count_if(F.col(flag)).alias("matching"), F.count_if(~F.col(flag)).alias("other"))
    every = counts.agg(F.sum("matching").alias("a"), F.sum("other").alias("b")).select(F.struct("*")).scalar()
    a, b, m, o = F.col("_all.a"), F.col("_all.b"), F.col("matching"), F.col("other")
    share = (m + o) / (a + b)
    score = 2 * (m * F.log(m / (a * share)) + F.when(o > 0, o * F.log(o / (b * share))).otherwise(0.0))
    more = F.try_divide(m, a) > F.try_divide(o, b)
    return counts.withColumn("_all", every).where(more).select("word", "matching", "other", score.alias("score"))
