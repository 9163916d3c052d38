"""The corpus pipeline from end to end on a small table folder."""

from __future__ import annotations

import corpus_pipeline
from clicklake.llm.tables import table


def test_stages_take_effect(spark, sf001):
    docs = table(spark, sf001, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns[: len(columns)] == columns and {"size", "shard"} <= set(out.columns)
    left = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert left and left < ids
    toxic = {r.doc_id for r in table(spark, sf001, "labels").where("toxic = 1").collect()}
    # With some 400 labels to learn from, about a quarter of the toxic documents use terms that no label shows.
    assert len(left & toxic) <= len(toxic) / 3


def test_one_document_of_each_class_stays(spark):
    """Repeated rows and documents without an id are near-duplicates like any others; invented texts."""
    text, other, third = (" ".join(f"{word}{i}" for i in range(60)) for word in ("river", "stone", "tree"))
    rows = [(7, text), (7, text), (None, text), (3, text + " end"), (None, other), (None, other + " end"), (None, other), (9, third), (9, third), (9, text + " again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text[:5]) for r in left) == [(0, "stone"), (3, "river"), (9, "tree0")]


def test_leaks_go_whatever_their_ids(spark, scratch):
    """Invented texts; the ids of leaking documents are missing, repeated or shared with a clean one."""
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(0, item), (1, "capital of France")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"so {item} then"), (5, f"so {item} then"), (5, "clean"), (None, "also clean"), (6, "The capital of france is a city."), (7, None)]
    left = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()
    assert sorted(str(r.text) for r in left) == ["None", "also clean", "clean"]
