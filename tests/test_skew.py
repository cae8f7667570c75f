"""Hot keys: one address holding a third of all tickets and one point holding
a third of all posts must give the same answers as the reference SQL.

The extra rows are copies of real rows, made for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from placestats.plans import segments, segments_sql, words, words_sql, zones, zones_sql
from tests import oracle

COPIED = ("street_segments", "county_codes", "zones", "watch_terms")


@pytest.fixture(scope="module")
def skewed(spark, sf01, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    tickets = spark.read.parquet(f"{sf01}/tickets.parquet")
    n = tickets.count()
    hot = tickets.where((F.col("street_name") == "BROADWAY") & (F.col("violation_county") == "NY")).limit(1)
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("_k")).drop("_k")
    tickets.unionByName(copies).write.parquet(f"{out}/tickets.parquet")
    lines = spark.read.parquet(f"{sf01}/post_lines.parquet")
    m = lines.count()
    hot_line = lines.where(F.col("line").contains("|40.7")).limit(1).select("line", "source_file")
    extra = hot_line.select(F.explode(F.sequence(F.lit(1), F.lit(m // 2))).alias("_k"), "source_file", "line").select(
        (F.col("_k") + F.lit(10_000_000)).cast("bigint").alias("line_id"), "source_file", "line"
    )
    lines.unionByName(extra).write.parquet(f"{out}/post_lines.parquet")
    for t in COPIED:
        spark.read.parquet(f"{sf01}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    assert os.path.exists(f"{out}/tickets.parquet")
    return out


@pytest.mark.parametrize(
    "name", ["segment_trend", "address_first_match", "match_multiplicity", "unmatched_tickets"]
)
def test_hot_address(spark, skewed, name):
    df = getattr(segments, name)(spark, skewed)
    ok, msg = oracle.compare(df, oracle.duck(skewed), getattr(segments_sql, name.upper() + "_SQL"))
    assert ok, msg


def test_tickets_of_one_address_are_not_gathered(spark, skewed):
    """With adaptive execution and Spark's own broadcasts off, the join on
    addresses still spreads its rows evenly."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = segments.address_first_match(spark, skewed)
        sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
        ok, msg = oracle.compare(df, oracle.duck(skewed), segments_sql.ADDRESS_FIRST_MATCH_SQL)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert ok, msg
    assert max(sizes) < 0.25 * sum(sizes)


@pytest.mark.parametrize("name", ["zone_term_rate", "point_zone_first", "post_dedup"])
def test_hot_point(spark, skewed, name):
    df = getattr(zones, name)(spark, skewed)
    ok, msg = oracle.compare(df, oracle.duck(skewed), getattr(zones_sql, name.upper() + "_SQL"))
    assert ok, msg


def test_word_in_every_post(spark, sf01, tmp_path):
    """No task of the frequency join gathers the posts that share a word."""
    lines = spark.read.parquet(f"{sf01}/post_lines.parquet")
    lines.withColumn("line", F.regexp_replace("line", r"^((?:[^|]*\|){6})(?=[a-z])", "$1hot ")).write.parquet(f"{tmp_path}/post_lines.parquet")
    for t in ("tickets", *COPIED):
        spark.read.parquet(f"{sf01}/{t}.parquet").limit(1000).write.parquet(f"{tmp_path}/{t}.parquet")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = words.rarest_words_per_post(spark, str(tmp_path))
        ok, msg = oracle.compare(df, oracle.duck(str(tmp_path)), words_sql.RAREST_WORDS_PER_POST_SQL)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert ok, msg
    hot = words.word_frequency(spark, str(tmp_path)).where("word = 'hot'").first()
    assert hot.freq > 100
