"""The pipeline's stages on the small tables."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows, kept = docs, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, rows, sf01)
        now = {r.doc_id for r in out.select("doc_id").collect()}
        assert now <= kept
        if name != "tokens":
            assert out.schema.names == docs.schema.names
            rows = out
        gone = {i for i in kept - now if i in labels}
        if name == "toxicity":
            assert all(labels[i].toxic for i in gone)
        if name == "quality classifier":
            assert all(not labels[i].quality for i in gone)
        if name in ("source mix", "tokens"):
            assert now == kept
        kept = now
    assert 0 < len(kept) < docs.count()


def test_one_row_of_each_group_of_copies_stays(spark):
    """The texts are made up for the test."""
    a, b, c, d = (" ".join(f"{word}{i * i % 97}" for i in range(60)) for word in ("harbour", "window", "paper", "music"))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (9, d), (10, None), (None, ""), (11, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in [(1, a), (None, b), (7, c), (7, d), (10, None)])


def test_stages_return_odd_rows_and_clashing_columns_unchanged(spark, sf001):
    """The added columns and rows are made up for the test."""
    clashes = ["toxicity", "Expected_Grade", "p_min_grade", "_key", "_rows", "mix_slot", "MIX_position", "label", "id"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(30)
    nulls = spark.createDataFrame([(None,) * len(docs.columns)], docs.schema)
    docs = docs.union(nulls).select("*", *[F.concat(F.lit(f"{c} "), F.coalesce("doc_id", F.lit(-1))).alias(c) for c in clashes])
    before = {str(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf001)
        if name != "tokens":
            assert out.columns == docs.columns
            assert {str(r) for r in out.collect()} <= before
        else:
            assert out.count() == 31
        assert stage(spark, docs.limit(0), sf001).collect() == []
