"""Stream sources, normalised to the record layouts the jobs read.

A Kafka topic, a sharded stream or files landing in a folder all become a
streaming DataFrame with fixed columns, so every streaming job is written
once.  Start positions: the first start reads from ``starting`` (earliest by
default); every restart resumes from the query's checkpoint, which is the
only place positions are saved (consumer-group offsets are not used).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake import schemas


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting: str = "earliest",
    options: dict | None = None,
) -> DataFrame:
    """Topic records from Kafka (new partitions are picked up by the source
    itself).  Needs the Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return normalize_kafka(reader.load())


def normalize_kafka(df: DataFrame) -> DataFrame:
    """Kafka source columns -> the topic-record layout."""
    return df.select(
        "topic", "partition", "offset", "timestamp",
        F.col("timestampType").alias("timestamp_type"), "key", "value",
    )


def sharded_records(spark: SparkSession, source_format: str, options: dict) -> DataFrame:
    """Records of a sharded event stream through any streaming source format
    whose rows carry sequence number, shard, partition key, arrival time and
    data; columns are renamed to the event-stream layout."""
    reader = spark.readStream.format(source_format)
    for k, v in options.items():
        reader = reader.option(k, v)
    return normalize_sharded(reader.load())


def normalize_sharded(df: DataFrame) -> DataFrame:
    names = {c.lower(): c for c in df.columns}

    def pick(*candidates):
        for c in candidates:
            if c.lower() in names:
                return F.col(names[c.lower()])
        raise ValueError(f"no column among {candidates}")

    return df.select(
        pick("sequence_number", "sequenceNumber").cast("string").alias("sequence_number"),
        pick("shard_id", "shardId").cast("string").alias("shard_id"),
        pick("partition_key", "partitionKey").cast("string").alias("partition_key"),
        pick("approximate_arrival_ts", "approximateArrivalTimestamp").cast("timestamp").alias("approximate_arrival_ts"),
        pick("data").cast("binary").alias("data"),
    )


def landing_files(spark: SparkSession, path: str, layout: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in a folder, as a stream of ``layout`` rows
    (``"event_stream"`` or ``"topic_records"``)."""
    ddl = {"event_stream": schemas.EVENT_STREAM_DDL, "topic_records": schemas.TOPIC_RECORD_DDL}[layout]
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
