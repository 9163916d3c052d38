"""Profile store of daily additions: a base and, per day, what that day adds to it.

A catalog table names the folder that holds the store's current generation, with
one ``batch=`` folder for the base and one per day.  Writing a day again replaces
its folder.  Compaction writes the next generation beside the current one and then
points the table at it in one catalog call, so a run that stops part-way leaves the
old generation in force, and readers see the same counts throughout.  Old generations
are left to the storage's expiry rules.  Don't write days while a compaction runs.

:func:`live_profiles` is the store for a stream that never stops: it merges its
batches as it takes them.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklake.operators import enrichment
from clicklake.plans import lake as L
from clicklake.session import new_work_dir
from clicklake.sources.tables import read_table, stream_table
from clicklake.streaming.runner import drain, start_foreach_batch
from clicklake.streaming.tiers import TieredStore

COLUMNS = ["uid", "category_id", "event_count", "last_ts", "last_batch"]
STORED = "uid string, category_id string, event_count bigint, last_ts bigint, last_batch string"
BASE = "base"


def _point_at(spark: SparkSession, lake: L.Lake, folder: str) -> None:
    table = f"{lake.database}.profile_generation"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({STORED}) USING parquet LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")


def _generation(spark: SparkSession, lake: L.Lake) -> str:
    return L.table_location(spark, f"{lake.database}.profile_generation")


def _write_base(spark: SparkSession, lake: L.Lake, rows: DataFrame) -> None:
    folder = lake.path("profiles", uuid.uuid4().hex[:12])
    rows.select(*COLUMNS).write.parquet(f"{folder}/batch={BASE}")
    _point_at(spark, lake, folder)


def create_store(spark: SparkSession, lake: L.Lake, profiles: DataFrame) -> None:
    """Start a store from existing profiles."""
    _write_base(spark, lake, profiles.withColumn("last_batch", F.lit(None).cast("string")))


def write_days(spark: SparkSession, lake: L.Lake, additions: DataFrame) -> None:
    """Write (event_date, uid, category_id, event_count, last_ts) as one change batch per day, replacing those days'."""
    batches = additions.withColumn("last_batch", F.col("event_date")).withColumnRenamed("event_date", "batch")
    batches.hint("rebalance", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch").parquet(_generation(spark, lake))


def current(spark: SparkSession, lake: L.Lake) -> DataFrame:
    """One row per user and category: counts added up, the latest event time and the last day that changed it."""
    stored = spark.read.schema(STORED + ", batch string").parquet(_generation(spark, lake))
    return stored.groupBy("uid", "category_id").agg(
        F.sum(F.coalesce("event_count", F.lit(0))).alias("event_count"),
        F.max("last_ts").alias("last_ts"),
        F.max("last_batch").alias("last_batch"),
    )


def compact(spark: SparkSession, lake: L.Lake) -> DataFrame:
    """Replace base and change batches by one base; returns its rows."""
    _write_base(spark, lake, current(spark, lake))
    return spark.read.schema(STORED).parquet(_generation(spark, lake)).select(*COLUMNS)


def profile_store_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Store the profiles and each day's additions from the messages, then fold them into one row per key."""
    lake = L.new_lake(spark, "profile-store")
    create_store(spark, lake, read_table(spark, root, "user_profiles"))
    messages, lookup = (read_table(spark, root, name) for name in ("event_messages", "product_categories"))
    write_days(spark, lake, enrichment.profile_counts(messages, lookup, by=["event_date"]))
    return compact(spark, lake)


def live_profiles(root: str) -> TieredStore:
    """A profile store that a stream updates while it merges what came before."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("uid", "category_id").agg(F.sum(F.coalesce("event_count", F.lit(0))).alias("event_count"), F.max("last_ts").alias("last_ts"))

    return TieredStore(root, "uid string, category_id string, event_count bigint, last_ts bigint", merge)


def start_live_profiles(messages: DataFrame, lookup: DataFrame, store: TieredStore, checkpoint_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Add every micro-batch's events per user and category to the store.  No state is kept in memory."""

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add(enrichment.profile_counts(batch, lookup), batch_id)

    return start_foreach_batch(messages, add, checkpoint_root, "live-profiles", "append", trigger)


def strongest_interests(profiles: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` categories with the most events; ties go to the later event, then to the smaller id."""
    order = Window.partitionBy("uid").orderBy(F.desc("event_count"), F.desc_nulls_last("last_ts"), "category_id")
    ranked = profiles.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("uid", "position", "category_id", "event_count", "last_ts")


#: Stored messages are taken in this many batches at most: each one costs a few jobs and a pass over the categories.
BATCHES = 16


def live_user_interests(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Update the stored profiles from the message stream, batch by batch, and return each user's strongest categories."""
    work = new_work_dir(spark, "interests")
    store = live_profiles(f"{work}/store")
    store.create(read_table(spark, root, "user_profiles").select("uid", "category_id", "event_count", "last_ts"))
    n_files = len(read_table(spark, root, "event_messages").inputFiles())
    messages = stream_table(spark, root, "event_messages", max_files_per_trigger=max(1, math.ceil(n_files / BATCHES)))
    drain([start_live_profiles(messages, read_table(spark, root, "product_categories"), store, f"{work}/checkpoints", {"availableNow": True})])
    return strongest_interests(store.read(spark), k)


LIVE_USER_INTERESTS_SQL = """
WITH matched AS (
  SELECT m.logger.uid AS uid, c.category_id, 1 AS event_count, m.event_common.timestamp AS last_ts
  FROM event_messages m
  JOIN (SELECT DISTINCT object_id, category_id FROM product_categories WHERE category_id IS NOT NULL) c
    ON m.module.object_id = c.object_id
  WHERE m.logger.uid IS NOT NULL),
store AS (
  SELECT uid, category_id, CAST(sum(COALESCE(event_count, 0)) AS BIGINT) AS event_count, max(last_ts) AS last_ts
  FROM (SELECT uid, category_id, event_count, last_ts FROM user_profiles UNION ALL SELECT * FROM matched) s
  GROUP BY uid, category_id)
SELECT uid, CAST(position AS INTEGER) AS position, category_id, event_count, last_ts
FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY event_count DESC, last_ts DESC NULLS LAST, category_id) AS position FROM store) r
WHERE position <= 3
"""

PROFILE_STORE_COMPACTION_SQL = """
WITH matched AS (
  SELECT m.logger.uid AS uid, c.category_id, count(*) AS event_count, max(m.event_common.timestamp) AS last_ts,
         m.event_date AS last_batch
  FROM event_messages m
  JOIN (SELECT DISTINCT object_id, category_id FROM product_categories WHERE category_id IS NOT NULL) c
    ON m.module.object_id = c.object_id
  WHERE m.logger.uid IS NOT NULL GROUP BY ALL)
SELECT uid, category_id, CAST(sum(COALESCE(event_count, 0)) AS BIGINT) AS event_count, max(last_ts) AS last_ts,
       max(last_batch) AS last_batch
FROM (SELECT uid, category_id, event_count, last_ts, NULL AS last_batch FROM user_profiles
      UNION ALL SELECT * FROM matched) s
GROUP BY uid, category_id
"""
