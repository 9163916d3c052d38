"""Outcomes of shown modules, kept current from the streams of showings and of actions.

Either side may arrive first, and any row may arrive late, so nothing waits in stream
state and nothing expires: both streams add their rows to one tiered store, in which
repeated deliveries of a row are merged.  A read gives each impression's outcome as of
now; a late action corrects it at the next read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklake.session import new_work_dir
from clicklake.sources.tables import stream_table
from clicklake.streaming.runner import drain, start_foreach_batch
from clicklake.streaming.tiers import TieredStore

#: A row is a showing (``shown_ts``) or an action on one (``ts``).
ROWS = "impression_id bigint, shown_ts bigint, action_type string, ts bigint"


def outcome_store(root: str) -> TieredStore:
    return TieredStore(root, ROWS, DataFrame.distinct)


def start_outcomes(impressions: DataFrame, actions: DataFrame, store: TieredStore, checkpoint_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Add both streams to the store, batch by batch."""
    shown = impressions.select("impression_id", F.col("ts").alias("shown_ts"), F.lit(None).cast("string").alias("action_type"), F.lit(None).cast("bigint").alias("ts"))
    acted = actions.where("ts IS NOT NULL").select("impression_id", F.lit(None).cast("bigint").alias("shown_ts"), "action_type", "ts")

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add(batch.distinct(), batch_id)

    return start_foreach_batch(shown.union(acted), add, checkpoint_root, "impression-outcomes", "append", trigger)


def outcomes(rows: DataFrame, window: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per shown impression, its actions up to ``window`` after the showing and the earliest of them.

    Actions at one time go by type, a missing type last.  Actions on impressions that
    haven't arrived yet wait in the store."""
    shown = F.max("shown_ts").over(Window.partitionBy("impression_id"))
    counts = F.col("ts") <= F.col("shown") + window // timedelta(microseconds=1)
    first = F.min(F.when(counts, F.struct("ts", F.isnull("action_type").alias("untyped"), "action_type")))
    return rows.withColumn("shown", shown).where("shown IS NOT NULL").groupBy("impression_id").agg(
        F.count_if(counts).alias("actions"), first["action_type"].alias("first_action"), first["ts"].alias("first_ts")
    )


def stream_impression_outcomes(spark: SparkSession, root: str, window: timedelta = timedelta(hours=1)) -> DataFrame:
    """Run both streams to their end and return every impression's outcome."""
    work = new_work_dir(spark, "outcomes")
    store = outcome_store(f"{work}/store")
    store.create(spark.createDataFrame([], ROWS))
    drain([start_outcomes(stream_table(spark, root, "impressions"), stream_table(spark, root, "impression_actions"), store,
                          f"{work}/checkpoints", {"availableNow": True})])
    return outcomes(store.read(spark), window)


# Expected-result SQL (DuckDB dialect).
STREAM_IMPRESSION_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT impression_id, action_type, ts FROM impression_actions WHERE ts IS NOT NULL),
m AS (SELECT a.*, row_number() OVER (PARTITION BY impression_id ORDER BY a.ts, a.action_type NULLS LAST) AS place
      FROM a JOIN (SELECT impression_id, ts AS shown FROM impressions) i USING (impression_id) WHERE a.ts <= shown + 3600000000)
SELECT i.impression_id, count(place) AS actions, max(action_type) FILTER (WHERE place = 1) AS first_action,
       max(m.ts) FILTER (WHERE place = 1) AS first_ts
FROM impressions i LEFT JOIN m ON m.impression_id = i.impression_id GROUP BY i.impression_id
"""
