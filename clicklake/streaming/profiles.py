"""Per-user category profiles and their change-partition store.

The store keeps one folder per applied batch (``batch_id=N``) holding the
current values of the keys that batch changed.  Writing a batch overwrites
only its own folder, so replaying a micro-batch after a failure rewrites the
same rows (idempotent).  The current view is, per (uid, category_id), the
row of the highest batch — one grouped ``max_by``, readable by user and
category range.  :func:`compact_profiles` rewrites the current view as the base
of a new store.  Stores of daily additions are in :mod:`clicklake.plans.profiles`.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklake.operators import enrichment
from clicklake.streaming.runner import start_foreach_batch

STORE_COLUMNS = ["uid", "category_id", "event_count", "last_ts"]


def write_change_batch(rows: DataFrame, store_root: str, batch_id: int) -> None:
    rows.select(*STORE_COLUMNS).write.mode("overwrite").parquet(posixpath.join(store_root, f"batch_id={batch_id}"))


def current_profiles(spark: SparkSession, store_root: str, before: int | None = None) -> DataFrame:
    """The latest value of every key across the store's change batches, or only those ``before`` one."""
    store = spark.read.schema(
        "uid string, category_id string, event_count bigint, last_ts bigint, batch_id bigint"
    ).parquet(store_root)
    if before is not None:
        store = store.where(F.col("batch_id") < before)
    latest = store.groupBy("uid", "category_id").agg(
        F.max_by(F.struct("event_count", "last_ts"), F.col("batch_id")).alias("v")
    )
    return latest.select("uid", "category_id", "v.event_count", "v.last_ts")


def start_profile_stream(
    messages: DataFrame,
    lookup: DataFrame,
    store_root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    first_batch_id: int = 1,
) -> StreamingQuery:
    """Maintain counts per (uid, category) in streaming state (update mode)
    and emit each micro-batch's changed keys to the store.  The state grows
    with users x categories, so large deployments should use the RocksDB
    state store.

    What the store held before ``first_batch_id`` is added to the stream's counts."""
    counts = enrichment.profile_counts(messages, lookup)
    spark = messages.sparkSession
    none = spark.createDataFrame([], "uid string, category_id string, event_count bigint, last_ts bigint")
    none.write.mode("ignore").parquet(posixpath.join(store_root, "batch_id=0"))

    def emit(changed: DataFrame, batch_id: int) -> None:
        stored = current_profiles(changed.sparkSession, store_root, first_batch_id).join(changed, ["uid", "category_id"], "left_semi")
        write_change_batch(enrichment.merge_profiles(stored, changed), store_root, first_batch_id + batch_id)

    return start_foreach_batch(counts, emit, checkpoint_root, "profiles", "update", trigger)


def upsert_profiles(spark: SparkSession, new_counts: DataFrame, store_root: str, batch_id: int) -> DataFrame:
    """Merge new counts into the profiles stored before ``batch_id`` and write the
    changed keys as that batch, so a replay writes the same values; returns the
    current view.

    A key changes when it has new counts, or when its stored count is NULL
    (the merge defines the count as stored, NULL read as 0, plus new)."""
    stored = current_profiles(spark, store_root, batch_id)
    merged = enrichment.merge_profiles(stored, new_counts)
    touched = new_counts.select("uid", "category_id").unionByName(
        stored.where(F.col("event_count").isNull()).select("uid", "category_id")
    )
    write_change_batch(merged.join(touched, ["uid", "category_id"], "left_semi"), store_root, batch_id)
    return current_profiles(spark, store_root)


def compact_profiles(spark: SparkSession, store_root: str, compacted_root: str) -> DataFrame:
    """Fold all change batches into one base batch of a new store, which then takes
    the next ones; returns its current view."""
    write_change_batch(current_profiles(spark, store_root), compacted_root, 0)
    return current_profiles(spark, compacted_root)
