"""Batch jobs over the topic dump (``topic_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators import topics
from clicklake.sources.tables import read_table


def alarm_latest_track(spark: SparkSession, root: str) -> DataFrame:
    """Per alarm: records seen and the track id of the latest record."""
    return topics.alarm_latest_track(read_table(spark, root, "topic_records"))


def log_level_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Application log lines per UTC hour and log level."""
    return topics.log_level_hourly_counts(read_table(spark, root, "topic_records"))
