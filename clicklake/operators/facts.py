"""Message -> fact rows (``ctr_base``): one row per event and experiment.

The build keeps events with a duration above the threshold (or none),
explodes the experiment list (an event in no experiment yields no row),
flattens the nested fields to 17 columns and removes exact duplicate rows
within each arrival day.  It is one scan, a generator and one hash
aggregate; Catalyst prunes the nested read schema to the dozen fields used
and pushes the day and duration filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake import schemas
from clicklake.functions.identity import message_unique_id
from clicklake.functions.spm import spm_segment

# Events at or below this duration (milliseconds) are dropped; NULL durations are kept.
DEFAULT_MIN_DURATION_MS = 1000


def duration_filter(min_duration_ms: int = DEFAULT_MIN_DURATION_MS) -> Column:
    d = F.col("duration")
    return (d > F.lit(min_duration_ms)) | d.isNull()


def flatten_fact_columns(exp: str = "exp") -> list[Column]:
    """The 17 fact columns from a message row with an exploded experiment
    struct ``exp``.  All aliases are given in one projection, because ``page``,
    ``module`` and ``item`` shadow the input structs of the same names."""
    spm = F.col("event_common.spm")
    return [
        message_unique_id().alias("unique_id"),
        F.col("event_type"),
        F.col("action_type"),
        F.col("event_common.timestamp").alias("ts"),
        F.col("logger.device_id").alias("device_id"),
        F.col("logger.platform").alias("platform"),
        F.col("completion.ip_country_code").alias("ip_country_code"),
        F.col("completion.login_status").alias("login_status"),
        spm_segment(spm, 0).alias("page"),
        F.col("page.object_id").alias("page_obj_id"),
        spm_segment(spm, 1).alias("module"),
        F.col("module.object_id").alias("module_obj_id"),
        F.col("module.list_index").alias("module_list_index"),
        spm_segment(spm, 2).alias("item"),
        F.col("item.object_id").alias("item_obj_id"),
        F.col(f"{exp}.group_id").alias("exp_group_id"),
        F.col(f"{exp}.experiment_id").alias("exp_id"),
    ]


def fact_rows(messages: DataFrame, min_duration_ms: int = DEFAULT_MIN_DURATION_MS) -> DataFrame:
    """Filtered, exploded and flattened rows, duplicates still present.

    ``event_date`` is carried when the input has it."""
    carry = [schemas.PARTITION_COLUMN] if schemas.PARTITION_COLUMN in messages.columns else []
    exploded = messages.where(duration_filter(min_duration_ms)).select(
        "*", F.explode(F.col("event_common.experiments")).alias("_exp")
    )
    return exploded.select(*flatten_fact_columns("_exp"), *carry)


def build_ctr_base(
    messages: DataFrame,
    day: str | None = None,
    min_duration_ms: int = DEFAULT_MIN_DURATION_MS,
) -> DataFrame:
    """Fact rows of one arrival day (``day``) or of every day present.

    Duplicates are removed on the whole row including ``event_date``, so
    dedup never crosses days: an event that arrived on two days is kept on
    both, and rows that differ in any column (say ``platform``) are all kept.
    """
    if day is not None:
        messages = messages.where(F.col(schemas.PARTITION_COLUMN) == F.lit(day))
    return fact_rows(messages, min_duration_ms).distinct()
