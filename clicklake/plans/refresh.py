"""Fact days brought up to date after more messages have arrived.

A log beside the fact table says from which message files each day was last built.
A day is rebuilt when its files have changed since.  The log is written after the
facts, so a run that stops part-way leaves its days to the next one.  Messages that
arrive while a run goes on are files that its log doesn't know, so their day is
rebuilt once more.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake import schemas
from clicklake.plans import lake as L
from clicklake.sources.tables import read_table

DAY = schemas.PARTITION_COLUMN
BUILDS = "event_date string, files long, build long"


def _message_files(spark: SparkSession, lake: L.Lake) -> DataFrame:
    """For every message day, a hash of its set of files.  No column of the messages is read."""
    file = [F.col(f"_metadata.{name}") for name in ("file_path", "file_size", "file_modification_time")]
    return spark.table(lake.message_table).select(DAY, F.xxhash64(*file).alias("file")).distinct().groupBy(DAY).agg(F.bit_xor("file").alias("files"))


def refresh_facts(spark: SparkSession, lake: L.Lake) -> set[str]:
    """Rebuild the fact days whose messages have changed since they were built; returns these days."""
    log = lake.path("fact-builds")
    spark.createDataFrame([], BUILDS).write.mode("append").parquet(log)
    builds = spark.read.schema(BUILDS).parquet(log)
    last = (builds.agg(F.max("build")).first()[0] or 0) + 1
    built = builds.groupBy(DAY).agg(F.max_by("files", "build").alias("built"))
    compared = _message_files(spark, lake).join(built, DAY, "full_outer")
    changed = {r[DAY]: r["files"] for r in compared.where(~F.col("files").eqNullSafe(F.col("built"))).collect()}
    if changed:
        L.rebuild_fact_days(spark, lake, spark.table(lake.message_table).where(F.col(DAY).isin(list(changed))), set(changed))
        spark.createDataFrame([(day, files, last) for day, files in changed.items()], BUILDS).coalesce(1).write.mode("append").parquet(log)
    return set(changed)


def refresh_changed_days(spark: SparkSession, root: str, cutoff: datetime = datetime(2026, 3, 20, 12, tzinfo=timezone.utc)) -> DataFrame:
    """Build all facts from the messages received before ``cutoff``, let the others arrive, and refresh.

    Returns, for every day, how many messages arrived in between, whether the day was
    rebuilt, and its distinct exposures and actions."""
    lake = L.new_lake(spark, "refresh")
    messages = read_table(spark, root, "event_messages")
    later = F.coalesce(F.col("logger.timestamp") >= int(cutoff.timestamp() * 1000), F.lit(False))
    L.land_messages(spark, lake, messages.where(~later))
    refresh_facts(spark, lake)
    L.land_messages(spark, lake, messages.where(later))
    rebuilt = refresh_facts(spark, lake)
    arrived = messages.groupBy(DAY).agg(F.count_if(later).alias("new_messages"))
    ids = {f"{kind}s": F.count_distinct(F.when(F.col("event_type") == kind, F.col("unique_id"))) for kind in ("exposure", "action")}
    facts = spark.table(lake.fact_table).groupBy(DAY).agg(*(count.alias(name) for name, count in ids.items()))
    return arrived.join(facts, DAY, "left").select(
        DAY, "new_messages", F.col(DAY).isin(list(rebuilt)).alias("rebuilt"), *(F.coalesce(name, F.lit(0)).alias(name) for name in ids)
    )


REFRESH_CHANGED_DAYS_SQL = """
SELECT m.event_date, count(*) FILTER (WHERE m.logger.timestamp >= 1774008000000) AS new_messages,
       count(*) FILTER (WHERE m.logger.timestamp >= 1774008000000) > 0 AS rebuilt,
       count(DISTINCT CASE WHEN fact AND m.event_type = 'exposure' THEN uid END) AS exposures,
       count(DISTINCT CASE WHEN fact AND m.event_type = 'action' THEN uid END) AS actions
FROM (SELECT *, (duration > 1000 OR duration IS NULL) AND len(event_common.experiments) > 0 AS fact,
             md5(logger.device_id || event_type || CAST(event_common.timestamp AS VARCHAR) || event_common.spm) AS uid
      FROM event_messages) m
GROUP BY m.event_date
"""
