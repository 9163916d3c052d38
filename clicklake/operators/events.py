"""Per-event views and audits over the nested message table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions.dates import micros_to_utc_date
from clicklake.functions.experiments import experiments_to_map
from clicklake.functions.identity import message_unique_id
from clicklake.functions.spm import spm_page, spm_segment
from clicklake.operators import metrics


def event_unique_ids(messages: DataFrame) -> DataFrame:
    """The identity hash of every message row, with its four inputs."""
    return messages.select(
        F.col("logger.device_id").alias("device_id"),
        "event_type",
        F.col("event_common.timestamp").alias("ts"),
        F.col("event_common.spm").alias("spm"),
        message_unique_id().alias("unique_id"),
    )


def split_spm_segments(messages: DataFrame) -> DataFrame:
    """Page, module and item of each distinct spm, with its row count.

    Counting happens before splitting, so the split runs once per distinct
    path rather than once per row."""
    counts = messages.groupBy(F.col("event_common.spm").alias("spm")).agg(F.count("*").alias("rows"))
    spm = F.col("spm")
    return counts.select(
        "spm",
        spm_segment(spm, 0).alias("page"),
        spm_segment(spm, 1).alias("module"),
        spm_segment(spm, 2).alias("item"),
        "rows",
    )


def experiment_assignment_map(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("logger.request_id").alias("request_id"),
        F.col("logger.device_id").alias("device_id"),
        F.col("event_common.timestamp").alias("ts"),
        experiments_to_map(F.col("event_common.experiments")).alias("experiments"),
    )


def ctr_by_traffic_source(messages: DataFrame) -> DataFrame:
    """Exposures, actions and CTR per marketing source and medium, from the
    nested events directly (no duration or experiment filter)."""
    flat = messages.select(
        F.col("traffic_common.utm_source").alias("utm_source"),
        F.col("traffic_common.utm_medium").alias("utm_medium"),
        "event_type",
        message_unique_id().alias("unique_id"),
    )
    return metrics.ctr_readout(flat, ["utm_source", "utm_medium"])


def late_arrival_profile(messages: DataFrame) -> DataFrame:
    """Rows per arrival day and delay in days from the event's UTC date."""
    happened = micros_to_utc_date(F.col("event_common.timestamp"))
    lag = F.datediff(F.to_date(F.col("event_date"), "yyyy-MM-dd"), happened)
    return messages.groupBy("event_date", lag.cast("int").alias("lag_days")).agg(
        F.count("*").alias("events")
    )


def duplicate_event_audit(messages: DataFrame) -> DataFrame:
    """Identities carried by two or more rows, with copies, days and platforms.

    Rows are first combined per (identity, day, platform) map-side, so even
    an identity repeated across a third of the table reaches the final
    aggregate as a handful of rows."""
    keyed = messages.select(
        message_unique_id().alias("unique_id"), "event_date", F.col("logger.platform").alias("platform")
    ).where(F.col("unique_id").isNotNull())
    combined = keyed.groupBy("unique_id", "event_date", "platform").agg(F.count("*").alias("n"))
    per_id = combined.groupBy("unique_id").agg(
        F.sum("n").alias("copies"),
        F.count_distinct("event_date").alias("days"),
        F.count_distinct("platform").alias("platforms"),
    )
    return per_id.where(F.col("copies") >= 2)


def session_summary(messages: DataFrame) -> DataFrame:
    et = F.col("event_type")
    ts = F.col("event_common.timestamp")
    return (
        messages.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(F.col("logger.device_id")).alias("devices"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            F.count(F.when(et == "exposure", 1)).alias("exposures"),
            F.count(F.when(et == "action", 1)).alias("actions"),
        )
    )


def page_transition_edges(messages: DataFrame) -> DataFrame:
    """(from_page, to_page) per row: clicked-on page to the event's page."""
    edges = messages.select(
        spm_page(F.col("page.click_spm")).alias("from_page"),
        spm_page(F.col("event_common.spm")).alias("to_page"),
    )
    usable = F.col("from_page").isNotNull() & (F.col("from_page") != "") & \
        F.col("to_page").isNotNull() & (F.col("to_page") != "")
    return edges.where(usable)


def page_transitions(messages: DataFrame) -> DataFrame:
    return page_transition_edges(messages).groupBy("from_page", "to_page").agg(
        F.count("*").alias("transitions")
    )


def device_first_last_seen(messages: DataFrame) -> DataFrame:
    ts = F.col("event_common.timestamp")
    return (
        messages.where(F.col("logger.device_id").isNotNull())
        .groupBy(F.col("logger.device_id").alias("device_id"))
        .agg(
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            F.count_distinct(micros_to_utc_date(ts)).alias("active_days"),
            F.count("*").alias("events"),
        )
    )


def heavy_devices(messages: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Devices whose share of all rows (NULL devices in the total) exceeds
    ``threshold``.  The total is one number from a column-free count of the
    table; only that number reaches the driver."""
    total = messages.count()
    per_device = messages.groupBy(F.col("logger.device_id").alias("device_id")).agg(
        F.count("*").alias("events")
    )
    share = F.try_divide(F.col("events").cast("double"), F.lit(float(total)))
    return (
        per_device.where(F.col("device_id").isNotNull())
        .withColumn("share", share)
        .where(F.col("share") > F.lit(threshold))
    )
