"""Where the work of learning jobs runs."""

from __future__ import annotations

from placestats.llm.batches import in_one_task, labelled_sample


def test_sample_is_drawn_before_it_is_gathered(spark, tmp_path):
    path = str(tmp_path / "docs")
    spark.range(0, 1000, numPartitions=6).selectExpr("id AS doc_id", "string(id) AS text").write.parquet(path)
    docs = spark.read.parquet(path)
    labels = docs.selectExpr("doc_id AS id", "int(doc_id % 2) AS label")
    one = in_one_task(labelled_sample(docs, labels, {0: 50, 1: 50}, "doc_id", "text"))
    plan = one._jdf.queryExecution().sparkPlan().toString() + one._jdf.queryExecution().executedPlan().toString()
    gather = plan.index("Exchange SinglePartition")
    assert plan.index("Join", gather) > gather and "Coalesce" not in plan
    assert one.rdd.getNumPartitions() == 1 and 50 < one.count() < 150
