"""Approximate answers from small, mergeable aggregation states.

Spark's ``approx_count_distinct`` is HyperLogLog++: each task keeps a fixed
few kilobytes per group and partial states merge across the shuffle, so a
distinct count never ships ids.  ``percentile_approx`` keeps a bounded
quantile summary per group in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions.spm import spm_page
from clicklake.operators.metrics import ACTION, EXPOSURE

# Relative standard deviation of the distinct-count sketches.
DEFAULT_RSD = 0.01
# Quantile summary accuracy: rank error is at most n / accuracy.
DEFAULT_QUANTILE_ACCURACY = 10_000


def approx_daily_active_devices(messages: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    return messages.groupBy("event_date").agg(
        F.approx_count_distinct(F.col("logger.device_id"), rsd).cast("double").alias("devices_estimate")
    )


def approx_exposure_counts(facts: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    return (
        facts.where(F.col("event_type") == EXPOSURE)
        .groupBy("page", "module")
        .agg(F.approx_count_distinct("unique_id", rsd).cast("double").alias("exposures_estimate"))
    )


def approx_ctr_by_page_module(facts: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """The CTR report from sketches: one aggregation, one shuffle of sketch
    states, no dedup stage.  NULL rules are those of the exact report."""
    et, uid = F.col("event_type"), F.col("unique_id")
    counts = (
        facts.where(et.isin(EXPOSURE, ACTION))
        .groupBy("page", "module")
        .agg(
            F.approx_count_distinct(F.when(et == EXPOSURE, uid), rsd).alias("exposures"),
            F.approx_count_distinct(F.when(et == ACTION, uid), rsd).alias("actions"),
            F.max(et == EXPOSURE).alias("exposure_rows"),
            F.max(et == ACTION).alias("action_rows"),
        )
        .where(F.col("exposure_rows"))
    )
    matched = F.col("action_rows") & F.col("page").isNotNull() & F.col("module").isNotNull()
    ratio = F.try_divide(F.col("actions").cast("double"), F.col("exposures").cast("double"))
    return counts.select("page", "module", F.when(matched, ratio).alias("ctr"))


def approx_duration_quantiles(
    messages: DataFrame, accuracy: int = DEFAULT_QUANTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile duration per page (values that occur)."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    per_page = (
        messages.where(F.col("duration").isNotNull())
        .groupBy(spm_page(F.col("event_common.spm")).alias("page"))
        .agg(F.count("*").alias("n"), q.alias("q"))
    )
    return per_page.select(
        "page", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def top_activities(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Activities holding at least ``min_share`` of exposure rows.

    Counts combine map-side per task, so the shuffle carries one row per
    activity per task and the activity catalog, not the event volume, bounds
    memory.  The counts are exact, which is within any error a heavy-hitter
    sketch would allow; the share threshold is applied to the same aggregate.
    """
    exposures = messages.where(
        (F.col("event_type") == EXPOSURE) & F.col("module.object_id").isNotNull()
    )
    total = exposures.count()
    counts = exposures.groupBy(F.col("module.object_id").alias("object_id")).agg(
        F.count("*").alias("count_estimate")
    )
    return counts.where(F.col("count_estimate") >= F.lit(min_share * total))


def sample_facts(facts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Sample of about ``fraction`` of the rows, chosen by a hash of the row and
    the seed: the same rows whatever the files, splits and cluster."""
    place = F.pmod(F.xxhash64(F.lit(seed), *facts.columns), F.lit(1_000_000_007))
    return facts.where(place < F.lit(int(fraction * 1_000_000_007)))
