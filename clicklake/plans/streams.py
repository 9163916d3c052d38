"""Stream jobs run over the lake tables as file streams.

Each job starts its streaming queries over the table's files with an
``availableNow`` trigger (every file present is processed, in as many
micro-batches as the rate limits ask), waits for them, and returns the
committed output read back.  In production the same start functions take a
broker or sharded-stream source and a processing-time trigger.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake import schemas
from clicklake.operators import enrichment, ingest
from clicklake.session import new_work_dir
from clicklake.sources.tables import read_table, stream_table
from clicklake.streaming import archive, keystore, profiles, replicate, windows
from clicklake.streaming import ingest as stream_ingest
from clicklake.streaming.runner import checkpointed, drain, start_foreach_batch, with_trigger

AVAILABLE_NOW = {"availableNow": True}


def _work(spark: SparkSession, label: str) -> tuple[str, str]:
    work = new_work_dir(spark, label)
    return posixpath.join(work, "out"), posixpath.join(work, "checkpoints")


def _file_sink(df: DataFrame, out: str, ckpt: str, name: str, mode: str = "append") -> None:
    writer = checkpointed(df.writeStream.format("parquet").outputMode(mode), ckpt, name)
    drain([with_trigger(writer, AVAILABLE_NOW).start(out)])


def _complete_table(df: DataFrame, out: str, ckpt: str, name: str) -> None:
    """Small complete-mode results: each micro-batch rewrites the table."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    drain([start_foreach_batch(df, write, ckpt, name, "complete", AVAILABLE_NOW)])


def stream_ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stream ingest of the event stream; returns the committed rows' report columns."""
    out, ckpt = _work(spark, "stream-ingest")
    drain([stream_ingest.start_stream_ingest(stream_table(spark, root, "event_stream"), out, ckpt, AVAILABLE_NOW)])
    return ingest.summarize(stream_ingest.read_messages(spark, out))


def stream_error_routing(spark: SparkSession, root: str) -> DataFrame:
    """Stream ingest's failed records, as routed by failure kind and arrival day."""
    out, ckpt = _work(spark, "stream-errors")
    drain([stream_ingest.start_stream_ingest(stream_table(spark, root, "event_stream"), out, ckpt, AVAILABLE_NOW)])
    return stream_ingest.read_errors(spark, out)


def stream_dedup_redelivered(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of the stream.  The keys stay in the stream's state, so
    records of a shard that lags behind the others are kept."""
    out, ckpt = _work(spark, "stream-redelivered")
    deduped = stream_table(spark, root, "event_stream").dropDuplicates(["shard_id", "sequence_number"])
    _file_sink(deduped, out, ckpt, "dedup")
    return spark.read.schema(schemas.EVENT_STREAM_DDL).parquet(out).select(
        "shard_id", "sequence_number", "partition_key", "approximate_arrival_ts", "data"
    )


def _archive(spark: SparkSession, root: str, hourly: bool) -> str:
    """Archive the log topic; returns the archive's folder."""
    out, ckpt = _work(spark, "archive")
    drain(archive.start_archive(stream_table(spark, root, "topic_records"), out, ckpt, hourly, AVAILABLE_NOW,
                                console=not hourly))
    return out


def stream_archive_daily(spark: SparkSession, root: str) -> DataFrame:
    """Archive log-topic lines into day folders; returns the (bucket, line) that the files hold."""
    return archive.read_archive(spark, _archive(spark, root, hourly=False))


def stream_archive_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Archive log-topic lines into hour folders; returns the (bucket, line) that the files hold."""
    return archive.read_archive(spark, _archive(spark, root, hourly=True))


def restore_log_archive(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Archive the log topic by hour and read the hours from ``first`` to ``last`` (``yyyy-MM-dd--HH``) back:
    every distinct record with the number of its copies."""
    restored = archive.read_archive(spark, _archive(spark, root, hourly=True), first, last)
    return restored.groupBy("bucket", "line").agg(F.count("*").alias("copies"))


def stream_replicate_alarms(spark: SparkSession, root: str, jdbc_url: str | None = None) -> DataFrame:
    """Replicate parsed alarm records; returns the replicated rows."""
    out, ckpt = _work(spark, "replicate")
    q = replicate.start_replication(
        stream_table(spark, root, "topic_records"), ckpt, jdbc_url=jdbc_url, out_root=out, trigger=AVAILABLE_NOW
    )
    drain([q])
    return spark.read.schema("id string, alarm_id string, trck_id string").parquet(out)


def stream_alarm_counts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Alarm records received and parsed per broker-time minute."""
    out, ckpt = _work(spark, "alarm-minutes")
    _complete_table(windows.alarm_counts_per_minute(stream_table(spark, root, "topic_records")), out, ckpt, "minutes")
    return spark.read.schema("window_start timestamp, records bigint, parsed bigint").parquet(out)


def stream_late_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: rows, rows received over an hour late, unknown delays."""
    out, ckpt = _work(spark, "late-counts")
    _complete_table(windows.late_event_counts(stream_table(spark, root, "event_messages")), out, ckpt, "late")
    return spark.read.schema(
        "event_date string, events bigint, late_events bigint, unknown bigint"
    ).parquet(out)


def stream_windowed_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event-time exposures, actions and CTR per page and module."""
    out, ckpt = _work(spark, "windowed-ctr")
    keys = windows.ctr_keys(stream_table(spark, root, "event_messages"))
    drain([keystore.start_key_store(keys, out, ckpt, "ctr-keys", AVAILABLE_NOW)])
    result = windows.ctr_from_keys(keystore.read_keys(spark, out, windows.CTR_KEY_SCHEMA))
    return result.select("window_start", "window_end", "page", "module", "exposures", "actions", "ctr")


def stream_windowed_ctr_final(spark: SparkSession, root: str) -> DataFrame:
    """Hourly CTR per page and module, each window written once when complete, late rows apart."""
    out, ckpt = _work(spark, "windowed-ctr-final")
    keys = windows.final_ctr_keys(stream_table(spark, root, "event_messages"))
    store = posixpath.join(out, "keys")
    drain([keystore.start_key_store(keys, store, ckpt, "final-ctr-keys", AVAILABLE_NOW, windows.count_rows)])
    stored = spark.read.schema(windows.FINAL_CTR_KEY_SCHEMA + ", batch_id bigint").parquet(store)
    return windows.emit_complete_windows(stored, posixpath.join(out, "complete"), posixpath.join(out, "late"))


def stream_active_devices_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices in one-hour windows sliding every fifteen minutes."""
    out, ckpt = _work(spark, "sliding-devices")
    keys = windows.device_keys(stream_table(spark, root, "event_messages"))
    drain([keystore.start_key_store(keys, out, ckpt, "device-keys", AVAILABLE_NOW)])
    return windows.devices_from_keys(keystore.read_keys(spark, out, windows.DEVICE_KEY_SCHEMA))


def stream_session_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each micro-batch stores rows per (device, instant); sessions are cut
    from the stored instants, so a late row merges into (or splits) the
    sessions it belongs to instead of being dropped."""
    out, ckpt = _work(spark, "sessions")
    keys = windows.session_keys(stream_table(spark, root, "event_messages"))
    drain([keystore.start_key_store(keys, out, ckpt, "session-keys", AVAILABLE_NOW, windows.count_per_instant)])
    stored = spark.read.schema(windows.SESSION_KEY_SCHEMA + ", batch_id bigint").parquet(out)
    return windows.sessions_from_keys(stored)


def stream_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event identity from the message stream."""
    out, ckpt = _work(spark, "dedup-events")
    _file_sink(windows.dedup_events(stream_table(spark, root, "event_messages")), out, ckpt, "dedup")
    return spark.read.schema(
        "unique_id string, device_id string, event_type string, ts bigint, spm string"
    ).parquet(out)


def stream_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per (uid, category): event count and last event time, maintained from the stream."""
    out, ckpt = _work(spark, "profiles")
    lookup = read_table(spark, root, "product_categories")
    q = profiles.start_profile_stream(stream_table(spark, root, "event_messages"), lookup, out, ckpt, AVAILABLE_NOW)
    drain([q])
    return profiles.current_profiles(spark, out)


def profile_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge counts derived from the message table into the stored profiles:
    the store is loaded as change batch 0, the merge is written as batch 1."""
    out, _ = _work(spark, "profile-merge")
    stored = read_table(spark, root, "user_profiles").select(*profiles.STORE_COLUMNS).dropDuplicates(
        ["uid", "category_id"]
    )
    profiles.write_change_batch(stored, out, 0)
    new_counts = enrichment.profile_counts(
        read_table(spark, root, "event_messages"), read_table(spark, root, "product_categories")
    )
    return profiles.upsert_profiles(spark, new_counts, out, 1)


# Expected-result SQL (DuckDB dialect) for the final results of the stream jobs,
# computed over the whole tables at once.
_UID = (
    "md5(logger.device_id || event_type || CAST(event_common.timestamp AS VARCHAR) "
    "|| event_common.spm)"
)

STREAM_LATE_EVENT_COUNTS_SQL = """
SELECT event_date, count(*) AS events,
       count(*) FILTER (WHERE logger.timestamp * 1000 - event_common.timestamp > 3600000000) AS late_events,
       count(*) FILTER (WHERE logger.timestamp IS NULL OR event_common.timestamp IS NULL) AS unknown
FROM event_messages GROUP BY event_date
"""

STREAM_WINDOWED_CTR_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, page, module, exposures, actions,
       CAST(actions AS DOUBLE) / NULLIF(exposures, 0) AS ctr
FROM (SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(event_common.timestamp)) AS window_start,
             string_split(event_common.spm, '.')[1] AS page,
             string_split(event_common.spm, '.')[2] AS module,
             count(DISTINCT CASE WHEN event_type = 'exposure' THEN {_UID} END) AS exposures,
             count(DISTINCT CASE WHEN event_type = 'action' THEN {_UID} END) AS actions
      FROM event_messages WHERE event_common.timestamp IS NOT NULL GROUP BY 1, 2, 3) g
"""

STREAM_WINDOWED_CTR_FINAL_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, page, module, late, event_rows, exposures, actions,
       CASE WHEN NOT late THEN CAST(actions AS DOUBLE) / NULLIF(exposures, 0) END AS ctr
FROM (SELECT window_start, page, module,
             COALESCE(received >= epoch_us(window_start) + 7200000000, false) AS late, count(*) AS event_rows,
             count(DISTINCT CASE WHEN event_type = 'exposure' THEN uid END) AS exposures,
             count(DISTINCT CASE WHEN event_type = 'action' THEN uid END) AS actions
      FROM (SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(event_common.timestamp)) AS window_start,
                   string_split(event_common.spm, '.')[1] AS page, string_split(event_common.spm, '.')[2] AS module,
                   logger.timestamp * 1000 AS received, event_type, {_UID} AS uid
            FROM event_messages WHERE event_common.timestamp IS NOT NULL) e
      GROUP BY 1, 2, 3, 4) g
"""

STREAM_ACTIVE_DEVICES_SLIDING_SQL = """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT device_id) AS devices
FROM (SELECT time_bucket(INTERVAL 15 MINUTE, make_timestamp(event_common.timestamp))
               - k * INTERVAL 15 MINUTE AS window_start,
             logger.device_id AS device_id
      FROM event_messages, UNNEST([0, 1, 2, 3]) AS s(k)
      WHERE logger.device_id IS NOT NULL AND event_common.timestamp IS NOT NULL) t
GROUP BY window_start
"""

STREAM_SESSION_WINDOWS_SQL = """
WITH e AS (SELECT logger.device_id AS d, event_common.timestamp AS t FROM event_messages
           WHERE logger.device_id IS NOT NULL AND event_common.timestamp IS NOT NULL),
g AS (SELECT d, t, CASE WHEN t - lag(t) OVER (PARTITION BY d ORDER BY t) >= 1800000000
                        THEN 1 ELSE 0 END AS brk FROM e),
s AS (SELECT d, t, sum(brk) OVER (PARTITION BY d ORDER BY t RANGE UNBOUNDED PRECEDING) AS sid FROM g)
SELECT d AS device_id, make_timestamp(min(t)) AS session_start,
       make_timestamp(max(t) + 1800000000) AS session_end, count(*) AS events
FROM s GROUP BY d, sid
"""

STREAM_DEDUP_EVENTS_SQL = f"""
SELECT DISTINCT {_UID} AS unique_id, logger.device_id AS device_id, event_type,
       event_common.timestamp AS ts, event_common.spm AS spm
FROM event_messages WHERE {_UID} IS NOT NULL
"""

STREAM_DEDUP_REDELIVERED_SQL = """
SELECT DISTINCT shard_id, sequence_number, partition_key,
       approximate_arrival_ts AT TIME ZONE 'UTC' AS approximate_arrival_ts, data
FROM event_stream
"""

_PROFILE_COUNTS_SQL = """
SELECT m.logger.uid AS uid, c.category_id, count(*) AS event_count,
       max(m.event_common.timestamp) AS last_ts
FROM event_messages m
JOIN (SELECT DISTINCT object_id, category_id FROM product_categories
      WHERE category_id IS NOT NULL) c ON m.module.object_id = c.object_id
WHERE m.logger.uid IS NOT NULL GROUP BY 1, 2
"""

STREAM_USER_PROFILE_SQL = _PROFILE_COUNTS_SQL

PROFILE_UPSERT_MERGE_SQL = f"""
WITH s AS (SELECT DISTINCT uid, category_id, event_count, last_ts FROM user_profiles),
n AS ({_PROFILE_COUNTS_SQL})
SELECT COALESCE(s.uid, n.uid) AS uid, COALESCE(s.category_id, n.category_id) AS category_id,
       COALESCE(s.event_count, 0) + COALESCE(n.event_count, 0) AS event_count,
       CASE WHEN s.last_ts IS NULL THEN n.last_ts WHEN n.last_ts IS NULL THEN s.last_ts
            ELSE greatest(s.last_ts, n.last_ts) END AS last_ts
FROM s FULL OUTER JOIN n ON s.uid = n.uid AND s.category_id = n.category_id
"""
