"""Message-queue topics: text log lines and JSON alarm records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions import json_checks as J
from clicklake.functions.dates import timestamp_to_date_text, timestamp_to_hour_text

LOG_LEVELS = ["INFO", "WARN", "ERROR", "DEBUG"]
ALARM_FIELDS = ["id", "alarm_id", "trck_id"]


def decoded_lines(records: DataFrame, topic: str = "app_logs") -> DataFrame:
    """Text records of ``topic``: value as UTF-8, each invalid byte sequence
    replaced by U+FFFD, everything else (blanks, tabs, CR, newlines) kept."""
    return records.where((F.col("topic") == topic) & F.col("value").isNotNull()).withColumn(
        "line", F.make_valid_utf8(F.col("value").cast("string"))
    )


def archive_lines(records: DataFrame, hourly: bool = False, topic: str = "app_logs") -> DataFrame:
    """(bucket, line): the broker-time UTC day (``yyyy-MM-dd``) or hour
    (``yyyy-MM-dd--HH``) of each record, never a time read from the line."""
    ts = F.col("timestamp")
    bucket = timestamp_to_hour_text(ts, "--") if hourly else timestamp_to_date_text(ts)
    return decoded_lines(records, topic).select(bucket.alias("bucket"), "line")


def log_level_hourly_counts(records: DataFrame, topic: str = "app_logs") -> DataFrame:
    token = F.get(F.split(F.col("line"), " ", -1), 1)
    level = F.when(token.isin(LOG_LEVELS), token).otherwise(F.lit("OTHER"))
    return decoded_lines(records, topic).groupBy(
        timestamp_to_hour_text(F.col("timestamp"), " ").alias("hour"), level.alias("level")
    ).agg(F.count("*").alias("lines"))


def alarm_object(value_col) -> "F.Column":
    """The record value as a parsed JSON object, or NULL when it is not valid
    UTF-8 or not exactly one JSON object (surrounding blanks allowed)."""
    text = value_col.cast("string")
    return J.as_object(J.parse_exact(F.when(F.is_valid_utf8(text), text)))


def parse_alarms(records: DataFrame, keep: list[str] | None = None, topic: str = "alarms") -> DataFrame:
    """Alarm records that parse, with ``id``, ``alarm_id`` and ``trck_id`` as
    text: strings as they are, numbers and objects as their JSON text, absent
    or null fields NULL.  Other fields are ignored."""
    keep = keep or []
    scoped = records.where(F.col("topic") == topic)
    parsed = scoped.where(alarm_object(F.col("value")).isNotNull())
    # Text fields take numbers and objects as they are written, key order included.
    fields = F.from_json(F.col("value").cast("string"), ", ".join(f"{n} string" for n in ALARM_FIELDS))
    return parsed.select(*keep, fields.alias("_v")).select(*keep, *[f"_v.{n}" for n in ALARM_FIELDS])


def alarm_latest_track(records: DataFrame) -> DataFrame:
    """Per alarm: records seen and the track id of the latest record (by
    timestamp, then partition, then offset).  ``max_by`` combines map-side,
    so an alarm seen with many track ids never gathers them in one task."""
    alarms = parse_alarms(records, keep=["timestamp", "partition", "offset"]).where(F.col("alarm_id").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    return alarms.groupBy("alarm_id").agg(
        F.max_by("trck_id", order).alias("trck_id"), F.count("*").alias("records")
    )
