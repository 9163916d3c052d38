"""Distinct counts over any range of days, from one small stored summary per day.

A day's summary holds HyperLogLog sketches, which merge without reading the day's
events again.  Summaries lie in one folder per day; writing a day replaces only its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.operators.metrics import ACTION, EXPOSURE
from clicklake.schemas import PARTITION_COLUMN as DAY
from clicklake.session import new_work_dir
from clicklake.sources.tables import read_table

#: 2^14 registers: a standard error of 0.8 % in at most 16 KB.
DEVICE_PRECISION = 14
#: 2^12 registers, 1.6 %, as there is a sketch for every page and module.
MODULE_PRECISION = 12
DEVICES = f"devices binary, {DAY} string"
MODULES = f"page string, module string, exposures binary, actions binary, {DAY} string"


def _sketch(value: Column, precision: int) -> Column:
    # Hashed first, as the sketch leaves out empty text.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), precision)


def device_summaries(messages: DataFrame) -> DataFrame:
    """Each arrival day's active devices."""
    return messages.groupBy(DAY).agg(_sketch(F.col("logger.device_id"), DEVICE_PRECISION).alias("devices"))


def module_summaries(facts: DataFrame) -> DataFrame:
    """Each day's exposures and actions per page and module."""
    ids = {f"{kind}s": F.when(F.col("event_type") == kind, F.col("unique_id")) for kind in (EXPOSURE, ACTION)}
    return facts.where(F.col("event_type").isin(EXPOSURE, ACTION)).groupBy(DAY, "page", "module").agg(
        *(_sketch(uid, MODULE_PRECISION).alias(name) for name, uid in ids.items())
    )


def write_summaries(summaries: DataFrame, store: str) -> None:
    """Store the summaries of the days present, in place of those that these days had."""
    summaries.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(store)


def rolling_devices(summaries: DataFrame) -> DataFrame:
    """Estimated devices of the 1, 7 and 28 days that end with each stored day."""
    day = F.to_date(DAY)
    reached = summaries.select("devices", F.posexplode(F.sequence(day, F.date_add(day, 27))).alias("age", "day"))
    windows = {"day": 1, "week": 7, "month": 28}
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("devices")))).cast("double").alias(f"{name}_devices")
        for name, n in windows.items()
    ]
    present = summaries.select(day.alias("day"))
    return reached.join(present, "day", "left_semi").groupBy(F.date_format("day", "yyyy-MM-dd").alias(DAY)).agg(*estimates)


def rolling_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active devices for every arrival day, from stored day summaries."""
    store = f"{new_work_dir(spark, 'device-days')}/summaries"
    write_summaries(device_summaries(read_table(spark, root, "event_messages")), store)
    return rolling_devices(spark.read.schema(DEVICES).parquet(store))


def ctr_of_period(summaries: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Estimated exposures, actions and their ratio per page and module over a range of days, both ends included."""
    for bound, inside in ((first_day, F.col(DAY) >= first_day), (last_day, F.col(DAY) <= last_day)):
        if bound is not None:
            summaries = summaries.where(inside)
    counts = summaries.groupBy("page", "module").agg(
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in ("exposures", "actions"))
    )
    return counts.where("exposures > 0").withColumn("ctr", F.col("actions") / F.col("exposures"))


def ctr_from_day_summaries(spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Click-through rate per page and module over a range of days (all by default) without reading the facts again."""
    store = f"{new_work_dir(spark, 'module-days')}/summaries"
    write_summaries(module_summaries(read_table(spark, root, "ctr_facts")), store)
    return ctr_of_period(spark.read.schema(MODULES).parquet(store), first_day, last_day)


# Exact counts that the estimates stand for (DuckDB dialect).
ROLLING_ACTIVE_DEVICES_SQL = """
WITH seen AS (SELECT DISTINCT CAST(event_date AS DATE) AS day, logger.device_id AS d FROM event_messages),
days AS (SELECT DISTINCT day FROM seen)
SELECT strftime(days.day, '%Y-%m-%d') AS event_date,
       CAST(count(DISTINCT d) FILTER (WHERE seen.day = days.day) AS DOUBLE) AS day_devices,
       CAST(count(DISTINCT d) FILTER (WHERE seen.day > days.day - 7) AS DOUBLE) AS week_devices,
       CAST(count(DISTINCT d) AS DOUBLE) AS month_devices
FROM days JOIN seen ON seen.day <= days.day AND seen.day > days.day - 28 GROUP BY days.day
"""

CTR_FROM_DAY_SUMMARIES_SQL = """
SELECT page, module, count(DISTINCT unique_id) FILTER (WHERE event_type = 'exposure') AS exposures,
       count(DISTINCT unique_id) FILTER (WHERE event_type = 'action') AS actions, actions / exposures AS ctr
FROM ctr_facts GROUP BY page, module HAVING exposures > 0
"""
