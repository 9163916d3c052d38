"""Event-time and arrival-time aggregations on streams.

Event time is ``event_common.timestamp`` (epoch microseconds).  Rows can arrive
days after they happened, so nothing here drops rows by a watermark: counts per
minute or day have small state, and exact distinct counts and sessions are cut
from stored keys (:mod:`clicklake.streaming.keystore`) at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions.identity import message_unique_id
from clicklake.functions.spm import spm_segment
from clicklake.operators import topics
from clicklake.operators.metrics import ACTION, EXPOSURE

def dedup_events(messages: DataFrame) -> DataFrame:
    """One row per event identity.  Identities stay in the stream's state, so a
    copy is recognised however late it comes; keep the state in RocksDB."""
    keyed = messages.select(
        message_unique_id().alias("unique_id"),
        F.col("logger.device_id").alias("device_id"),
        "event_type",
        F.col("event_common.timestamp").alias("ts"),
        F.col("event_common.spm").alias("spm"),
    )
    return keyed.where(F.col("unique_id").isNotNull()).dropDuplicates(["unique_id"])


def late_event_counts(messages: DataFrame, late_after_micros: int = 3_600_000_000) -> DataFrame:
    """Per arrival day: rows, rows received more than an hour after they
    happened, and rows with an unknown delay.  State is one row per day."""
    received = F.col("logger.timestamp") * F.lit(1000)
    happened = F.col("event_common.timestamp")
    delay = received - happened
    return messages.groupBy("event_date").agg(
        F.count("*").alias("events"),
        F.count(F.when(delay > F.lit(late_after_micros), 1)).alias("late_events"),
        F.count(F.when(received.isNull() | happened.isNull(), 1)).alias("unknown"),
    )


def alarm_counts_per_minute(records: DataFrame) -> DataFrame:
    """Per broker-time minute: alarm records received and those that parse.
    State is one row per minute."""
    alarms = records.where(F.col("topic") == "alarms")
    parsed = topics.alarm_object(F.col("value")).isNotNull()
    per_minute = alarms.groupBy(F.window("timestamp", "1 minute").alias("w")).agg(
        F.count("*").alias("records"), F.count(F.when(parsed, 1)).alias("parsed")
    )
    return per_minute.select(F.col("w.start").alias("window_start"), "records", "parsed")


CTR_KEY_SCHEMA = (
    "window_start timestamp, window_end timestamp, page string, module string, t string, u string"
)
DEVICE_KEY_SCHEMA = "window_start timestamp, window_end timestamp, device_id string"


def ctr_keys(messages: DataFrame, size: str = "1 hour", carry: list[str] | None = None) -> DataFrame:
    """Distinct-count keys of the windowed CTR: (window, page, module, type, id), and the columns to ``carry``."""
    et = F.col("event_type")
    counted = et.isin(EXPOSURE, ACTION)
    spm = F.col("event_common.spm")
    ts = F.col("event_common.timestamp")
    w = F.window(F.timestamp_micros(ts), size)
    return messages.where(ts.isNotNull()).select(
        w.start.alias("window_start"),
        w.end.alias("window_end"),
        spm_segment(spm, 0).alias("page"),
        spm_segment(spm, 1).alias("module"),
        F.when(counted, et).alias("t"),
        F.when(counted, message_unique_id()).alias("u"),
        *(carry or []),
    )


def ctr_from_keys(keys: DataFrame) -> DataFrame:
    t, u = F.col("t"), F.col("u")
    counts = keys.groupBy("window_start", "window_end", "page", "module").agg(
        F.count(F.when(t == EXPOSURE, u)).alias("exposures"),
        F.count(F.when(t == ACTION, u)).alias("actions"),
    )
    return counts.withColumn(
        "ctr", F.try_divide(F.col("actions").cast("double"), F.col("exposures").cast("double"))
    )


FINAL_CTR_KEY_SCHEMA = CTR_KEY_SCHEMA + ", late boolean, n bigint"
FINAL_CTR_DIMS = ["window_start", "window_end", "page", "module", "late"]


def final_ctr_keys(messages: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """:func:`ctr_keys` with ``late``: received ``late_after`` or more after the window's end.

    That depends on the row alone, so the order of reading never changes it; an unknown receipt isn't late."""
    messages = messages.withColumn("_received", F.timestamp_millis(F.col("logger.timestamp")))
    late = F.coalesce(F.col("_received") >= F.col("window_end") + F.expr(f"INTERVAL {late_after}"), F.lit(False))
    return ctr_keys(messages, carry=["_received"]).select("*", late.alias("late")).drop("_received")


def count_rows(keys: DataFrame) -> DataFrame:
    """A micro-batch's distinct keys with how many rows each had."""
    return keys.groupBy(*keys.columns).agg(F.count("*").alias("n"))


def final_ctr(keys: DataFrame) -> DataFrame:
    """Rows, exposures, actions and CTR per window, page and module, with late rows apart and without a CTR."""
    t, u = F.col("t"), F.col("u")
    counts = keys.groupBy(*FINAL_CTR_DIMS, "t", "u").agg(F.sum("n").alias("n")).groupBy(*FINAL_CTR_DIMS).agg(
        F.sum("n").alias("event_rows"),
        F.count(F.when(t == EXPOSURE, u)).alias("exposures"),
        F.count(F.when(t == ACTION, u)).alias("actions"),
    )
    ratio = F.try_divide(F.col("actions").cast("double"), F.col("exposures").cast("double"))
    return counts.withColumn("ctr", F.when(~F.col("late"), ratio))


def emit_complete_windows(keys: DataFrame, complete_root: str, late_root: str, complete_before=None) -> DataFrame:
    """Append the windows that are complete and not yet written; returns them, all written before, and the late counts.

    A window is complete when everything received in time for it has been read: those ending by ``complete_before``
    (a timestamp; None: the input has ended, so all are).  A written window never changes.  Late rows may always
    follow, so their counts are an output of their own, rewritten each time."""
    spark = keys.sparkSession
    counts = final_ctr(keys)
    in_time = counts.where(~F.col("late"))
    if complete_before is not None:
        in_time = in_time.where(F.col("window_end") <= F.lit(complete_before))
    spark.createDataFrame([], counts.schema).write.mode("ignore").parquet(complete_root)
    complete = spark.read.schema(counts.schema).parquet(complete_root)
    in_time.join(complete.select("window_start").distinct(), "window_start", "left_anti").select(*counts.columns).write.mode(
        "append").parquet(complete_root)
    counts.where("late").write.mode("overwrite").parquet(late_root)
    return spark.read.schema(counts.schema).parquet(complete_root).unionByName(spark.read.schema(counts.schema).parquet(late_root))


def device_keys(messages: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Distinct-count keys of sliding active devices: (window, device)."""
    dev = F.col("logger.device_id")
    ts = F.col("event_common.timestamp")
    w = F.window(F.timestamp_micros(ts), size, slide)
    return messages.where(dev.isNotNull() & ts.isNotNull()).select(
        w.start.alias("window_start"), w.end.alias("window_end"), dev.alias("device_id")
    )


def devices_from_keys(keys: DataFrame) -> DataFrame:
    return keys.groupBy("window_start", "window_end").agg(F.count("*").alias("devices"))


SESSION_KEY_SCHEMA = "device_id string, event_time timestamp, n bigint"


def session_keys(messages: DataFrame) -> DataFrame:
    dev = F.col("logger.device_id")
    ts = F.col("event_common.timestamp")
    return messages.where(dev.isNotNull() & ts.isNotNull()).select(
        dev.alias("device_id"), F.timestamp_micros(ts).alias("event_time")
    )


def count_per_instant(batch: DataFrame) -> DataFrame:
    """Rows per (device, instant): repeated rows keep their weight."""
    return batch.groupBy("device_id", "event_time").agg(F.count("*").alias("n"))


def sessions_from_keys(stored: DataFrame, gap_micros: int = 1_800_000_000) -> DataFrame:
    """Sessions from stored (device, instant, rows); a pause of the gap or more
    starts a new one, and a session ends a gap after its last event.

    Instants repeated across micro-batches are summed first.  Sessions are cut
    per device and day and then joined across midnight, so a busy device is
    spread over many tasks."""
    per_instant = stored.groupBy("device_id", "event_time").agg(F.sum("n").alias("n"))
    # A session window also joins events exactly its gap apart, hence one microsecond less.
    window = F.session_window("event_time", f"{gap_micros - 1} microseconds")
    by_day = per_instant.groupBy("device_id", F.to_date("event_time").alias("day"), window.alias("s")).agg(F.sum("n").alias("n"))
    own = Window.partitionBy("device_id").orderBy("s.start")
    pieces = by_day.select("device_id", "s", "n", (F.col("s.start") > F.lag("s.end").over(own)).alias("pause"))
    numbered = pieces.withColumn("session", F.count_if(F.coalesce("pause", F.lit(True))).over(own))
    return numbered.groupBy("device_id", "session").agg(
        F.min("s.start").alias("session_start"),
        F.timestamp_micros(F.unix_micros(F.max("s.end")) + 1).alias("session_end"),
        F.sum("n").cast("bigint").alias("events"),
    ).drop("session")
