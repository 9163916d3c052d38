"""How far devices get from seeing a module to paying for a booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.operators.metrics import EXPOSURE
from clicklake.session import new_work_dir
from clicklake.sources.tables import read_table

STAGES = [EXPOSURE, "click", "add_cart", "book", "pay"]
#: Parts that one device's events are dealt to, so that a crawler's don't meet in one task.
PARTS = 16


def stage_times(messages: DataFrame, store: str) -> DataFrame:
    """``device_id`` and the time ``t1`` to ``t5`` at which it reached each stage, NULL where it never did.

    A stage is reached at its earliest event at or after the stage before.  The events
    that count are written to ``store``, a folder per stage."""
    action = [F.when(F.col("action_type") == name, F.lit(k)) for k, name in enumerate(STAGES[1:], 2)]
    stages = F.array_compact(F.array(F.when(F.col("event_type") == EXPOSURE, F.lit(1)), F.coalesce(*action)))
    events = messages.where("logger.device_id IS NOT NULL AND event_common.timestamp IS NOT NULL").select(
        F.col("logger.device_id").alias("device_id"), F.col("event_common.timestamp").alias("ts"), F.explode(stages).alias("stage")
    )
    events.distinct().write.partitionBy("stage").parquet(store)
    events = messages.sparkSession.read.schema("device_id string, ts bigint, stage int").parquet(store)
    reached = events.where("stage = 1").groupBy("device_id").agg(F.min("ts").alias("t1"))
    for k in range(2, len(STAGES) + 1):
        last = f"t{k - 1}"
        parts = reached.where(F.col(last).isNotNull()).select("device_id", last, F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
        later = events.where(F.col("stage") == k).withColumn("part", F.pmod(F.xxhash64("ts"), F.lit(PARTS)).cast("int"))
        found = later.join(parts, ["device_id", "part"]).where(F.col("ts") >= F.col(last))
        # First per part, where the rows are, then per device.
        found = found.groupBy("device_id", "part").agg(F.min("ts").alias("ts")).groupBy("device_id").agg(F.min("ts").alias(f"t{k}"))
        reached = reached.join(found, "device_id", "left")
    return reached


def booking_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Devices that reach each stage, by the day of their first exposure, with the mean time since the stage before."""
    reached = stage_times(read_table(spark, root, "event_messages"), f"{new_work_dir(spark, 'funnel')}/events")
    start = F.date_format(F.timestamp_micros("t1"), "yyyy-MM-dd").alias("start_date")
    numbers = range(1, len(STAGES) + 1)
    waits = [F.avg((F.col(f"t{k}") - F.col(f"t{k - 1}")) / 1e6).alias(f"wait{k}") for k in numbers[1:]]
    days = reached.groupBy(start).agg(*(F.count(f"t{k}").alias(f"n{k}") for k in numbers), *waits).withColumn("wait1", F.lit(None).cast("double"))
    rows = [
        F.struct(F.lit(k).alias("stage"), F.lit(name).alias("name"), F.col(f"n{k}").alias("devices"),
                 (F.col(f"n{k}") / F.col("n1")).alias("rate"), F.col(f"wait{k}").alias("avg_seconds"))
        for k, name in enumerate(STAGES, 1)
    ]
    return days.select("start_date", F.inline(F.array(*rows)))


# Expected-result SQL (DuckDB dialect).
BOOKING_FUNNEL_SQL = """
WITH e AS (SELECT logger.device_id AS d, event_common."timestamp" AS ts, event_type, action_type FROM event_messages
           WHERE logger.device_id IS NOT NULL AND event_common."timestamp" IS NOT NULL),
s1 AS (SELECT d, min(ts) AS t1 FROM e WHERE event_type = 'exposure' GROUP BY d),
s2 AS (SELECT d, t1, min(ts) AS t2 FROM s1 LEFT JOIN e USING (d) WHERE action_type = 'click' AND ts >= t1 GROUP BY d, t1),
s3 AS (SELECT d, t1, t2, min(ts) AS t3 FROM s2 JOIN e USING (d) WHERE action_type = 'add_cart' AND ts >= t2 GROUP BY ALL),
s4 AS (SELECT d, t1, t3, min(ts) AS t4 FROM s3 JOIN e USING (d) WHERE action_type = 'book' AND ts >= t3 GROUP BY ALL),
s5 AS (SELECT d, t1, t4, min(ts) AS t5 FROM s4 JOIN e USING (d) WHERE action_type = 'pay' AND ts >= t4 GROUP BY ALL),
r AS (SELECT t1, 1 AS stage, NULL AS wait FROM s1 UNION ALL SELECT t1, 2, t2 - t1 FROM s2 UNION ALL SELECT t1, 3, t3 - t2 FROM s3
      UNION ALL SELECT t1, 4, t4 - t3 FROM s4 UNION ALL SELECT t1, 5, t5 - t4 FROM s5),
g AS (SELECT strftime(make_timestamp(t1), '%Y-%m-%d') AS day, stage, count(*) AS n, avg(wait) / 1e6 AS wait FROM r GROUP BY ALL),
names AS (SELECT unnest([1, 2, 3, 4, 5]) AS stage, unnest(['exposure', 'click', 'add_cart', 'book', 'pay']) AS name)
SELECT first.day AS start_date, names.stage, name, coalesce(g.n, 0) AS devices, coalesce(g.n, 0) / first.n AS rate, g.wait AS avg_seconds
FROM g AS first CROSS JOIN names LEFT JOIN g ON g.day = first.day AND g.stage = names.stage WHERE first.stage = 1
"""
