"""Jobs over a tables folder, each applying one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm import collocations, credentials, decontamination, licenses, mixing, near_duplicates, perplexity, ranked_search, repeated_passages, sharding, site_lines, toxicity
from clicklake.llm.tables import table, text_of

TOXIC_FROM = 0.7


def quality_by_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = perplexity.quality_rules(table(spark, tables_dir, "documents"), labels=table(spark, tables_dir, "labels"))
    return judged.select(*first, "perplexity", "lowest_usual", "highest_usual")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document; those that stand alone also as a digest."""
    found = credentials.find_secrets(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_linked")


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats."""
    return site_lines.drop_site_boilerplate(table(spark, tables_dir, "pages"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning, to judge the scores by."""
    documents = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    machine = toxicity.fit(documents, table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.score(documents, machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, and for which shards."""
    planned = mixing.plan(table(spark, tables_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document in 24 shards of near equal bytes."""
    documents = table(spark, tables_dir, "documents")
    sharded = sharding.shard(documents.withColumn("text_crc32", F.crc32(text_of(documents))))
    return sharding.numbered(sharded.select("doc_id", "size", "text_crc32", "shard")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier, as a digest."""
    return repeated_passages.cut_repeats(table(spark, tables_dir, "documents")).drop("kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or carries a notice of."""
    found = licenses.find_licenses(table(spark, tables_dir, "documents"))
    return found.withColumnsRenamed({"n_names": "n_base", "named_labels": "base_labels"})


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words most belong together."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_search.rank(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
