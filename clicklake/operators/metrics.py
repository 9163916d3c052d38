"""Click-through and experiment reports over the fact table.

Every count is exact: distinct non-NULL ``unique_id`` per group.  Instead of
one ``count(DISTINCT …)`` per measure (which Spark plans as an Expand that
multiplies the input rows), the reports first reduce the facts to distinct
``(dims…, event_type, unique_id)`` keys — a hash aggregate with map-side
combine, shuffled on the full key so that no hot page or module lands on a
single task — and then count the survivors per group, which again combines
map-side before its (small) shuffle.

``event_type`` is compared exactly: 'exposure' and 'action' only, case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicklake.functions.experiments import (
    DEFAULT_CONTROL_GROUP,
    DEFAULT_EXPERIMENT,
    DEFAULT_TREATMENT_GROUP,
    experiment_arm,
)

EXPOSURE, ACTION = "exposure", "action"


def _ratio(numerator: Column, denominator: Column) -> Column:
    """A double ratio, NULL for a zero divisor (never a decimal, never an error)."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def distinct_event_counts(facts: DataFrame, dims: list[str]) -> DataFrame:
    """Per ``dims`` group: ``exposures``, ``actions`` (distinct non-NULL ids)
    and ``exposure_rows``/``action_rows`` flags telling whether the group has
    any row of that type at all (NULL ids included).  Groups with rows of
    neither type are absent; NULL dimension values group together."""
    et = F.col("event_type")
    keys = (
        facts.where(et.isin(EXPOSURE, ACTION))
        .select(*dims, "event_type", "unique_id")
        .distinct()
    )
    uid = F.col("unique_id")
    return keys.groupBy(*dims).agg(
        F.count(F.when(et == EXPOSURE, uid)).alias("exposures"),
        F.count(F.when(et == ACTION, uid)).alias("actions"),
        F.max(et == EXPOSURE).alias("exposure_rows"),
        F.max(et == ACTION).alias("action_rows"),
    )


def _matched_ctr(counts: DataFrame, dims: list[str]) -> Column:
    """The report's ratio: NULL unless the group also has action rows and
    every dimension is non-NULL (a NULL key never matches in the join form)."""
    matched = F.col("action_rows")
    for d in dims:
        matched = matched & F.col(d).isNotNull()
    return F.when(matched, _ratio(F.col("actions"), F.col("exposures")))


def ctr_report(facts: DataFrame, dims: list[str], counts: bool = False) -> DataFrame:
    """CTR per group of ``dims`` for groups with at least one exposure row; with ``counts`` also both distinct counts.

    The one-scan equivalent of joining distinct exposures (left) to distinct
    actions on ``dims``: action-only groups vanish, a group without actions
    or with a NULL key gets a NULL ratio, and the ratio may exceed 1."""
    found = distinct_event_counts(facts, dims).where(F.col("exposure_rows"))
    shown = [*dims, "exposures", "actions"] if counts else dims
    return found.select(*shown, _matched_ctr(found, dims).alias("ctr"))


def ctr_report_join(facts: DataFrame, dims: list[str]) -> DataFrame:
    """The same report in its two-aggregate join form (exposures LEFT JOIN
    actions on plain equality).  Kept as the executable definition the
    one-scan :func:`ctr_report` is tested against."""
    exposures = distinct_counts(facts, EXPOSURE, dims, "exposures")
    actions = distinct_counts(facts, ACTION, dims, "actions")
    cond = [exposures[d] == actions[d] for d in dims]
    joined = exposures.join(actions, cond, "left")
    return joined.select(
        *[exposures[d] for d in dims],
        _ratio(actions["actions"], exposures["exposures"]).alias("ctr"),
    )


def distinct_counts(facts: DataFrame, event_type: str, dims: list[str], name: str) -> DataFrame:
    """Distinct non-NULL ids of one event type per group of ``dims``; a group
    whose ids are all NULL counts 0.  The dedup-then-count shape keeps the
    aggregation partial on both sides of each shuffle."""
    keys = facts.where(F.col("event_type") == F.lit(event_type)).select(*dims, "unique_id").distinct()
    return keys.groupBy(*dims).agg(F.count("unique_id").alias(name))


def exposure_counts(facts: DataFrame, dims: list[str] | None = None) -> DataFrame:
    return distinct_counts(facts, EXPOSURE, dims or ["page", "module"], "exposures")


def action_counts(facts: DataFrame, dims: list[str] | None = None) -> DataFrame:
    return distinct_counts(facts, ACTION, dims or ["page", "module"], "actions")


def ctr_readout(facts: DataFrame, dims: list[str]) -> DataFrame:
    """Exposures, actions and CTR for every group of ``dims`` present in the
    facts (0 counts when a type is absent; NULL ratio when exposures is 0).

    Rows of other event types are kept as one NULL key per group, so groups
    that have only such rows still appear, without a join."""
    et = F.col("event_type")
    counted = et.isin(EXPOSURE, ACTION)
    keys = facts.select(
        *dims,
        F.when(counted, et).alias("event_type"),
        F.when(counted, F.col("unique_id")).alias("unique_id"),
    ).distinct()
    uid = F.col("unique_id")
    out = keys.groupBy(*dims).agg(
        F.count(F.when(et == EXPOSURE, uid)).alias("exposures"),
        F.count(F.when(et == ACTION, uid)).alias("actions"),
    )
    return out.withColumn("ctr", _ratio(F.col("actions"), F.col("exposures")))


def experiment_arm_counts(
    facts: DataFrame,
    experiment: int = DEFAULT_EXPERIMENT,
    treatment: int = DEFAULT_TREATMENT_GROUP,
    control: int = DEFAULT_CONTROL_GROUP,
) -> DataFrame:
    """Distinct events per arm; an event in several experiments counts in
    every arm it reaches."""
    arm = experiment_arm(F.col("exp_id"), F.col("exp_group_id"), experiment, treatment, control)
    keys = facts.select(arm.alias("arm"), "unique_id").distinct()
    return keys.groupBy("arm").agg(F.count("unique_id").alias("events"))


def ab_significance(
    facts: DataFrame,
    experiment: int = DEFAULT_EXPERIMENT,
    treatment: int = DEFAULT_TREATMENT_GROUP,
    control: int = DEFAULT_CONTROL_GROUP,
    dims: list[str] | None = None,
) -> DataFrame:
    """Treatment vs control CTR per group with a pooled two-proportion z."""
    dims = dims or ["page", "module"]
    arm = experiment_arm(F.col("exp_id"), F.col("exp_group_id"), experiment, treatment, control)
    scoped = facts.where(F.col("exp_id") == F.lit(experiment)).withColumn("arm", arm)
    scoped = scoped.where(F.col("arm").isin("treatment", "control"))
    counts = distinct_event_counts(scoped, dims + ["arm"])
    is_t, is_c = F.col("arm") == "treatment", F.col("arm") == "control"
    wide = counts.groupBy(*dims).agg(
        F.sum(F.when(is_t, F.col("exposures"))).alias("n_t"),
        F.sum(F.when(is_t, F.col("actions"))).alias("a_t"),
        F.sum(F.when(is_c, F.col("exposures"))).alias("n_c"),
        F.sum(F.when(is_c, F.col("actions"))).alias("a_c"),
    )
    wide = wide.where((F.col("n_t") > 0) & (F.col("n_c") > 0))
    n_t, a_t, n_c, a_c = (F.col(c).cast("double") for c in ("n_t", "a_t", "n_c", "a_c"))
    p_t, p_c = a_t / n_t, a_c / n_c
    pooled = (a_t + a_c) / (n_t + n_c)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n_t + F.lit(1.0) / n_c))
    z = F.when((pooled > 0) & (pooled < 1), (p_t - p_c) / se)
    return wide.select(
        *dims,
        F.col("n_t").cast("bigint").alias("n_t"),
        F.col("a_t").cast("bigint").alias("a_t"),
        F.col("n_c").cast("bigint").alias("n_c"),
        F.col("a_c").cast("bigint").alias("a_c"),
        p_t.alias("p_t"),
        p_c.alias("p_c"),
        z.alias("z"),
    )


def experiment_sample_ratio(facts: DataFrame) -> DataFrame:
    """Devices per (experiment, group) and their share of the experiment."""
    keys = (
        facts.where(F.col("exp_id").isNotNull() & F.col("device_id").isNotNull())
        .select("exp_id", "exp_group_id", "device_id")
        .distinct()
    )
    per_group = keys.groupBy("exp_id", "exp_group_id").agg(F.count("*").alias("devices"))
    total = F.sum("devices").over(Window.partitionBy("exp_id"))
    return per_group.withColumn("share", _ratio(F.col("devices"), total))


def experiment_overlap(facts: DataFrame) -> DataFrame:
    """Events enrolled in each pair of experiments.

    The pairs come from a self-join of distinct (event, experiment) keys on
    the event; the fan-out per event is the square of its own experiment
    count, which the event payload bounds, not the data volume."""
    keys = (
        facts.where(F.col("unique_id").isNotNull() & F.col("exp_id").isNotNull())
        .select("unique_id", "exp_id")
        .distinct()
    )
    a, b = keys.alias("a"), keys.alias("b")
    pairs = a.join(b, (F.col("a.unique_id") == F.col("b.unique_id")) & (F.col("a.exp_id") < F.col("b.exp_id")))
    return pairs.groupBy(F.col("a.exp_id").alias("exp_a"), F.col("b.exp_id").alias("exp_b")).agg(
        F.count("*").alias("events")
    )


def top_modules_per_page(facts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most exposed modules of each page (ties by module, binary order)."""
    scoped = facts.where(F.col("page").isNotNull() & F.col("module").isNotNull())
    counts = exposure_counts(scoped).where(F.col("exposures") > 0)
    w = Window.partitionBy("page").orderBy(F.col("exposures").desc(), F.col("module").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("page", F.col("rank").cast("int").alias("rank"), "module", "exposures")


def daily_event_volume(facts: DataFrame) -> DataFrame:
    """Rows, distinct events and distinct devices per day and event type."""
    return facts.groupBy("event_date", "event_type").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("unique_id").alias("events"),
        F.count_distinct("device_id").alias("devices"),
    )
