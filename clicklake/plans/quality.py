"""Raw-input jobs: payload extraction, quarantine, health report, field
inventory, batch-vs-stream reconciliation and the union of both layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake import schemas
from clicklake.functions.dates import normalize_folder_date
from clicklake.operators import ingest, quality
from clicklake.plans import lake as L
from clicklake.session import new_work_dir
from clicklake.sources.tables import read_table

RAW_KEYS = ["folder", "file_name", "line_no"]


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw log lines of a tables folder."""
    return read_table(spark, root, "raw_log_lines")


def unwrap_envelope(spark: SparkSession, root: str) -> DataFrame:
    """The payload text of every raw line (NULL where there is none)."""
    return quality.unwrap_envelope(raw_lines(spark, root), RAW_KEYS)


def quarantine_raw_lines(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write every bad line under ``reason=…/event_date=…`` and return them."""
    out_root = out_root or new_work_dir(spark, "quarantine")
    classified = ingest.classify(raw_lines(spark, root), keep=RAW_KEYS + ["line"])
    bad = quality.quarantine(classified, RAW_KEYS)
    bad.withColumn("event_date", normalize_folder_date(F.col("folder"))).write.mode("append").partitionBy(
        "reason", "event_date"
    ).parquet(out_root)
    written = spark.read.schema(
        "folder string, file_name string, line_no int, line string, reason string, event_date string"
    ).parquet(out_root)
    return written.select(*RAW_KEYS, "reason", "line")


def raw_line_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct line texts per day folder and ingest outcome."""
    classified = ingest.classify(raw_lines(spark, root), keep=RAW_KEYS + ["line"])
    return quality.outcome_report(classified)


def message_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows showing each nested payload field path with each JSON type."""
    return quality.field_profile(raw_lines(spark, root))


def _batch_good(spark: SparkSession, root: str) -> DataFrame:
    classified = ingest.classify(raw_lines(spark, root), keep=RAW_KEYS + ["line"])
    return ingest.typed_messages(classified, normalize_folder_date(F.col("folder")))


def _stream_good(spark: SparkSession, root: str) -> DataFrame:
    classified = quality.classify_stream(read_table(spark, root, "event_stream"))
    return ingest.typed_messages(classified, F.col("event_date"))


def batch_stream_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per day: request ids seen by the batch layer, the stream layer and both."""
    batch = _batch_good(spark, root).select("event_date", F.col("logger.request_id").alias("request_id"))
    stream = _stream_good(spark, root).select("event_date", F.col("logger.request_id").alias("request_id"))
    return quality.reconcile(batch, stream)


def union_batch_stream_messages(spark: SparkSession, root: str) -> DataFrame:
    """Batch and stream layers write separate roots; readers get their union
    by name (a path read of a stream sink folder would ignore batch files)."""
    lake = L.new_lake(spark, "union")
    batch_root, stream_root = lake.path("message_batch"), lake.path("message_stream")
    L.write_day_folders(_batch_good(spark, root), batch_root)
    L.write_day_folders(_stream_good(spark, root), stream_root)
    union = spark.read.schema(schemas.MESSAGE_TABLE_SCHEMA).parquet(batch_root).unionByName(
        spark.read.schema(schemas.MESSAGE_TABLE_SCHEMA).parquet(stream_root)
    )
    return ingest.summarize(union)
