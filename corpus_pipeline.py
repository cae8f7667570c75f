"""Prepare a text corpus for training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a table that is written
before the next stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from placestats.llm import mixing, quality, simhash, subwords, toxicity
from placestats.llm.queries import TOXIC_FROM, USABLE_FROM, quality_model, toxicity_lexicon
from placestats.operators.common import new_shared_path
from placestats.sources.tables import read_table
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def set_aside(stage: Callable, *names: str) -> Callable:
    """``stage`` for documents that may have columns of these names, in any
    case: they are called otherwise while it works, and come back unchanged."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = {c: f"_aside_{i}" for i, c in enumerate(docs.columns) if c.lower() in names}
        return stage(spark, docs.withColumnsRenamed(others), sf_dir).withColumnsRenamed({v: k for k, v in others.items()})

    return run


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go; a null or empty text has no toxic
    word and stays."""
    scored = toxicity.score(docs, toxicity_lexicon(spark, docs, sf_dir))
    return scored.where(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents unlikely to be of a usable grade go.  Null and empty texts get
    the grade of a text without features, which depends on the ratings."""
    scored = quality.score(docs, quality_model(spark, docs, sf_dir))
    return scored.where(F.col("p_min_grade") >= USABLE_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exactly one row of each group stays, of those with the smallest id.

    Ids may repeat or be null; a row without one stays only if its whole group
    has none.
    """
    text = F.col("text")
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(text), F.xxhash64(text, F.lit("again")))
    keyed = docs.withColumn("_key", key)
    groups = simhash.near_duplicates(keyed, "_key", words=4, distance=4)
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_key")).agg(F.count("*").alias("_rows"))
    kept = keyed.join(first, "_key")
    # Rows with the same id and text share a key; only they need to be gathered.
    again = kept.where("_rows > 1").dropDuplicates(["_key"])
    return kept.where("_rows = 1").unionByName(again).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in the order in which to train on them.  Those without a
    source are one source."""
    return mixing.in_mix_order(mixing.mix(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text; none for a null or empty one."""
    vocabulary = subwords.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return subwords.encode(docs, vocabulary).drop("text", "round_trip")


STAGES = [
    ("toxicity", set_aside(drop_toxic, "toxicity")),
    ("quality classifier", set_aside(drop_low_quality, "expected_grade", "p_min_grade")),
    ("near duplicates", set_aside(drop_near_duplicates, "_key", "_rows")),
    ("source mix", set_aside(mix_sources, "mix_slot", "mix_position")),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_shared_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
