"""Storage notifications -> object keys -> fact days to load.

A poll holds messages; each message body is JSON whose ``Records`` name the
created objects.  Bodies are parsed once as VARIANT; a body that does not
parse, or has no ``Records`` array, yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.functions.json_checks import parse_exact
from clicklake.functions.keys import decode_object_key, is_staging_key

DAY_SEGMENT = r"(?:^|/)event_date=([^/]+)(?:/|$)"


def notification_keys(notifications: DataFrame, staging_marker: str = "hive", poll: tuple[str, ...] = ("poll_id",)) -> DataFrame:
    """(the ``poll`` columns, message_id, object_key) per notified record; staging keys
    (checked on the raw text) are dropped and the rest percent-decoded.
    Redelivered messages give repeated rows."""
    messages = notifications.select(*poll, F.explode("Messages").alias("m"))
    bodies = messages.select(
        *poll,
        F.col("m.MessageId").alias("message_id"),
        parse_exact(F.col("m.Body")).alias("body"),
    )
    records = bodies.select(
        *poll,
        "message_id",
        F.explode(F.try_variant_get(F.col("body"), "$.Records", "array<variant>")).alias("r"),
    )
    keys = records.select(
        *poll, "message_id", F.try_variant_get(F.col("r"), "$.s3.object.key", "string").alias("raw_key")
    ).where(F.col("raw_key").isNotNull() & ~is_staging_key(F.col("raw_key"), staging_marker))
    return keys.select(*poll, "message_id", decode_object_key(F.col("raw_key")).alias("object_key"))


def notified_days(keys: DataFrame) -> DataFrame:
    """Distinct fact days named by distinct notified keys (``…/event_date=D/…``)."""
    day = F.regexp_extract(F.col("object_key"), DAY_SEGMENT, 1)
    return (
        keys.select("object_key").distinct()
        .select(day.alias("event_date"))
        .where(F.col("event_date") != "")
        .distinct()
    )


def key_day(object_key: Column) -> Column:
    """The day that a key's first ``event_date=`` segment names; NULL without one."""
    segment = r"(?:^|/)event_date=([^/]*)"
    return F.when(object_key.rlike(segment), F.regexp_extract(object_key, segment, 1))


def keys_per_poll(notifications: DataFrame) -> DataFrame:
    """(poll_id, polled_at, object_key, notices, event_date): how often each poll names each key."""
    keys = notification_keys(notifications, poll=("poll_id", "polled_at"))
    counted = keys.groupBy("poll_id", "polled_at", "object_key").agg(F.count("*").alias("notices"))
    return counted.withColumn("event_date", key_day(F.col("object_key")))
