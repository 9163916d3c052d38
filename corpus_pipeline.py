"""Training corpus from raw documents: filter, dedupe, decontaminate, mix, shard.

Every stage takes the documents that the one before kept and returns documents
with the same columns; the last adds the shard that each one goes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from clicklake.llm.jobs import TOXIC_FROM
from clicklake.llm.tables import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a factorization machine, taught by the labels, doesn't call toxic."""
    machine = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(docs, machine) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near-duplicates: that with the smallest id, also where ids repeat or are missing."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    classes = stored(classes.select(F.col("doc_id").alias("_row"), "class_id").join(rows.select("_row", "doc_id"), "_row"), "row-classes")
    first = classes.groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row"))["_row"].alias("_row"))
    return rows.join(classes.join(first, "_row", "left_anti").select("_row"), "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    # By their texts, as ids may be missing or repeated.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = decontamination.find_leaks(texts, table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("_text")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == F.col("_text"), "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that each source has its target share; some come twice."""
    return mixing.mix(docs)


def shard_by_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their size and one of 24 shards of near equal bytes."""
    return sharding.shard(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard_by_bytes),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder, each stored before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
