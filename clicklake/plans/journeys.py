"""Reports that follow devices and sessions over time: return visits, credited
bookings, booking value of experiments and related activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.sources.tables import read_table

GMV = "completion.page_attr.GMV"
RELATED = 10


def device_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of the devices first seen on a day that come back on each later day."""
    active = read_table(spark, root, "event_messages").where(
        "logger.device_id IS NOT NULL AND event_common.timestamp IS NOT NULL"
    ).select(F.col("logger.device_id").alias("device_id"), F.to_date(F.timestamp_micros("event_common.timestamp")).alias("day")).distinct()
    cohorts = active.groupBy("device_id").agg(F.min("day").alias("cohort"))
    back = active.join(cohorts, "device_id").groupBy("cohort", F.date_diff("day", "cohort").alias("day_number")).agg(F.count("*").alias("devices"))
    # On day 0 all of a cohort is there.
    sizes = back.where("day_number = 0").select("cohort", F.col("devices").alias("cohort_devices"))
    return back.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM-dd").alias("cohort_date"), "day_number", "devices", "cohort_devices",
        (F.col("devices") / F.col("cohort_devices")).alias("retention"),
    )


def _orders(payments: DataFrame, keys: list[str], best) -> DataFrame:
    """One row per order: payments that share a request are one, those without are one each."""
    joint = payments.where("request_id IS NOT NULL").groupBy(*keys, "request_id").agg(best.alias("order")).drop("request_id")
    return joint.union(payments.where("request_id IS NULL").select(*keys, "order"))


def last_touch_booking_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders and their value per marketing source that last brought the device in.

    Touches are reduced to one per device and instant, and only devices with an
    order are followed."""
    rows = read_table(spark, root, "event_messages").select(
        "action_type", F.col(GMV).cast("bigint").alias("gmv"), F.col("logger.request_id").alias("request_id"),
        F.col("logger.device_id").alias("device_id"), F.col("event_common.timestamp").alias("ts"),
        F.col("traffic_common.utm_source").alias("utm_source"), F.col("traffic_common.utm_medium").alias("utm_medium"),
    )
    # The least of these: largest value, then earliest, then smallest device, missing ones last.
    rank = F.struct((-F.col("gmv")).alias("minus"), F.col("ts").isNull().alias("no_ts"), "ts", F.col("device_id").isNull().alias("no_device"), "device_id")
    paid = rows.where("action_type = 'pay' AND gmv IS NOT NULL").select("request_id", rank.alias("order"))
    orders = _orders(paid, [], F.min("order")).select("order.device_id", "order.ts", (-F.col("order.minus")).alias("gmv"))
    touches = (
        rows.where("utm_source IS NOT NULL AND ts IS NOT NULL").join(orders.select("device_id").distinct(), "device_id", "left_semi")
        .groupBy("device_id", "ts").agg(F.min(F.struct("utm_source", F.col("utm_medium").isNull().alias("none"), "utm_medium")).alias("touch"))
    )
    both = orders.withColumn("touch", F.lit(None).cast(touches.schema["touch"].dataType)).unionByName(touches.withColumn("gmv", F.lit(None).cast("bigint")))
    last = F.last("touch", ignorenulls=True).over(Window.partitionBy("device_id").orderBy("ts"))
    known = F.col("device_id").isNotNull() & F.col("ts").isNotNull()
    credited = both.withColumn("last", F.when(known, last)).where("gmv IS NOT NULL")
    return credited.groupBy(F.col("last.utm_source").alias("utm_source"), F.col("last.utm_medium").alias("utm_medium")).agg(
        F.count("*").alias("orders"), F.sum("gmv").alias("gmv")
    )


def experiment_booking_value(spark: SparkSession, root: str) -> DataFrame:
    """Devices, buyers, orders and booking value per experiment group."""
    gmv = F.when(F.col("action_type") == "pay", F.col(GMV)).cast("bigint")
    pair = F.array_distinct(F.transform("event_common.experiments", lambda e: F.struct(e["experiment_id"].alias("exp_id"), e["group_id"].alias("exp_group_id"))))
    rows = read_table(spark, root, "event_messages").select(
        F.inline(pair), F.col("logger.device_id").alias("device_id"), F.col("logger.request_id").alias("request_id"), gmv.alias("order")
    ).where("exp_id IS NOT NULL")
    keys = ["exp_id", "exp_group_id"]
    devices = (
        rows.groupBy(*keys, "device_id").agg(F.count("order").alias("paid")).groupBy(*keys)
        .agg(F.count("device_id").alias("devices"), F.count_if((F.col("paid") > 0) & F.col("device_id").isNotNull()).alias("buyers"))
    )
    worth = _orders(rows.where("order IS NOT NULL"), keys, F.max("order")).groupBy(*keys).agg(F.count("*").alias("orders"), F.sum("order").alias("gmv"))
    w = worth.toDF("_exp", "_group", "orders", "gmv")
    joined = devices.join(w, (F.col("exp_id") == F.col("_exp")) & F.col("exp_group_id").eqNullSafe(F.col("_group")), "left")
    return joined.select(
        *keys, "devices", "buyers", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("gmv", F.lit(0)).alias("gmv")
    ).withColumn("gmv_per_device", F.try_divide("gmv", "devices"))


def related_activities(spark: SparkSession, root: str) -> DataFrame:
    """The ten activities most often seen in one session with each activity."""
    seen = read_table(spark, root, "event_messages").where("session_id IS NOT NULL AND module.object_id <> ''").select(
        "session_id", F.col("module.object_id").alias("activity_id")
    ).distinct()
    pairs = seen.join(seen.toDF("session_id", "related_id"), "session_id").where("activity_id <> related_id")
    shared = pairs.groupBy("activity_id", "related_id").agg(F.count("*").alias("shared_sessions"))
    position = F.row_number().over(Window.partitionBy("activity_id").orderBy(F.desc("shared_sessions"), "related_id"))
    return shared.withColumn("position", position).where(F.col("position") <= RELATED).select("activity_id", "position", "related_id", "shared_sessions")


# Expected-result SQL (DuckDB dialect).
DEVICE_RETENTION_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT logger.device_id AS d, CAST(make_timestamp(event_common."timestamp") AS DATE) AS day
  FROM event_messages WHERE logger.device_id IS NOT NULL AND event_common."timestamp" IS NOT NULL),
first AS (SELECT d, min(day) AS c FROM active GROUP BY d),
size AS (SELECT c, count(*) AS n FROM first GROUP BY c)
SELECT strftime(first.c, '%Y-%m-%d') AS cohort_date, CAST(day - first.c AS INT) AS day_number,
       count(*) AS devices, any_value(n) AS cohort_devices, count(*) / any_value(n) AS retention
FROM active JOIN first USING (d) JOIN size ON size.c = first.c GROUP BY first.c, day
"""

LAST_TOUCH_BOOKING_VALUE_SQL = """
WITH pay AS (
  SELECT completion.page_attr.GMV AS gmv, logger.device_id AS d, event_common."timestamp" AS ts,
         coalesce('r' || logger.request_id, 'n' || row_number() OVER ()) AS r
  FROM event_messages WHERE action_type = 'pay' AND completion.page_attr.GMV IS NOT NULL),
orders AS (
  SELECT * FROM pay QUALIFY row_number() OVER (PARTITION BY r ORDER BY gmv DESC, ts NULLS LAST, d NULLS LAST) = 1),
touch AS (
  SELECT logger.device_id AS d, event_common."timestamp" AS ts, traffic_common.utm_source AS s, traffic_common.utm_medium AS m
  FROM event_messages WHERE traffic_common.utm_source IS NOT NULL),
credited AS (
  SELECT o.r, o.gmv, t.s, t.m FROM orders o LEFT JOIN touch t ON t.d = o.d AND t.ts <= o.ts
  QUALIFY row_number() OVER (PARTITION BY o.r ORDER BY t.ts DESC NULLS LAST, t.s NULLS LAST, t.m NULLS LAST) = 1)
SELECT s AS utm_source, m AS utm_medium, count(*) AS orders, CAST(sum(gmv) AS BIGINT) AS gmv FROM credited GROUP BY s, m
"""

EXPERIMENT_BOOKING_VALUE_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM event_messages),
member AS (
  SELECT DISTINCT n, e.experiment_id AS x, e.group_id AS g FROM numbered, unnest(event_common.experiments) AS u(e) WHERE e.experiment_id IS NOT NULL),
r AS (
  SELECT x, g, logger.device_id AS d, coalesce('r' || logger.request_id, 'n' || n) AS o,
         CASE WHEN action_type = 'pay' THEN completion.page_attr.GMV END AS gmv
  FROM member JOIN numbered USING (n)),
orders AS (SELECT x, g, o, max(gmv) AS gmv FROM r WHERE gmv IS NOT NULL GROUP BY x, g, o),
worth AS (SELECT x, g, count(*) AS orders, sum(gmv) AS gmv FROM orders GROUP BY x, g),
people AS (SELECT x, g, count(DISTINCT d) AS devices, count(DISTINCT d) FILTER (WHERE gmv IS NOT NULL) AS buyers FROM r GROUP BY x, g)
SELECT p.x AS exp_id, p.g AS exp_group_id, devices, buyers, coalesce(orders, 0) AS orders,
       CAST(coalesce(gmv, 0) AS BIGINT) AS gmv, coalesce(gmv, 0) / nullif(devices, 0) AS gmv_per_device
FROM people p LEFT JOIN worth w ON w.x = p.x AND w.g IS NOT DISTINCT FROM p.g
"""

RELATED_ACTIVITIES_SQL = """
WITH seen AS (SELECT DISTINCT session_id AS s, module.object_id AS a FROM event_messages WHERE session_id IS NOT NULL AND module.object_id <> ''),
shared AS (SELECT x.a, y.a AS b, count(*) AS n FROM seen x JOIN seen y ON x.s = y.s AND x.a <> y.a GROUP BY x.a, y.a),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY n DESC, b) AS p FROM shared)
SELECT a AS activity_id, CAST(p AS INT) AS position, b AS related_id, n AS shared_sessions FROM ranked WHERE p <= 10
"""
