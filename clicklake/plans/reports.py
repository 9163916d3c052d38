"""Report jobs over the fact table (``ctr_facts``) and the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators import metrics
from clicklake.sources.tables import read_table


def facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table of a tables folder."""
    return read_table(spark, root, "ctr_facts")


def ctr_by_page_module(spark: SparkSession, root: str) -> DataFrame:
    """CTR per page and module across every loaded day."""
    return metrics.ctr_report(facts(spark, root), ["page", "module"])


def ctr_by_page_module_item(spark: SparkSession, root: str) -> DataFrame:
    """CTR per page, module and item."""
    return metrics.ctr_report(facts(spark, root), ["page", "module", "item"])


def ctr_by_day_page_module(spark: SparkSession, root: str) -> DataFrame:
    """Daily CTR per page and module (distinct counts within each day)."""
    return metrics.ctr_report(facts(spark, root), ["event_date", "page", "module"])


def exposure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct exposure events per page and module."""
    return metrics.exposure_counts(facts(spark, root))


def action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct action events per page and module."""
    return metrics.action_counts(facts(spark, root))


def ctr_by_experiment_group(spark: SparkSession, root: str) -> DataFrame:
    """Exposures, actions and CTR per experiment and group."""
    out = metrics.ctr_readout(facts(spark, root), ["exp_id", "exp_group_id"])
    return out.select("exp_id", "exp_group_id", "exposures", "actions", "ctr")


def ctr_by_platform_country(spark: SparkSession, root: str) -> DataFrame:
    """Exposures, actions and CTR per platform and country code."""
    return metrics.ctr_readout(facts(spark, root), ["platform", "ip_country_code"])


def ctr_by_list_position(spark: SparkSession, root: str) -> DataFrame:
    """Exposures, actions and CTR per module and list position."""
    return metrics.ctr_readout(facts(spark, root), ["module", "module_list_index"])


def experiment_arm_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per arm of experiment 12 (treatment, control, others)."""
    return metrics.experiment_arm_counts(facts(spark, root))


def ab_test_ctr_significance(spark: SparkSession, root: str) -> DataFrame:
    """Treatment vs control CTR of experiment 12 per page and module, with a pooled z."""
    return metrics.ab_significance(facts(spark, root))


def experiment_sample_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Devices per experiment group and their share of the experiment."""
    return metrics.experiment_sample_ratio(facts(spark, root))


def experiment_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events enrolled in each pair of experiments."""
    return metrics.experiment_overlap(facts(spark, root))


def top_modules_per_page(spark: SparkSession, root: str) -> DataFrame:
    """The three most exposed modules of each page."""
    return metrics.top_modules_per_page(facts(spark, root))


def daily_event_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct events and distinct devices per day and event type."""
    return metrics.daily_event_volume(facts(spark, root))


# Expected-result SQL (DuckDB dialect, tables as views named after them) stating
# independently what each report returns.  The tests compare every job with
# its statement here.

_FACT_CTR_JOIN = """
SELECT e.{sel}, CAST(a.actions AS DOUBLE) / NULLIF(e.exposures, 0) AS ctr
FROM (SELECT {dims}, count(DISTINCT unique_id) AS exposures
      FROM ctr_facts WHERE event_type = 'exposure' GROUP BY {dims}) e
LEFT JOIN (SELECT {dims}, count(DISTINCT unique_id) AS actions
      FROM ctr_facts WHERE event_type = 'action' GROUP BY {dims}) a
ON {on}
"""


def _ctr_join_sql(dims: list[str]) -> str:
    return _FACT_CTR_JOIN.format(
        sel=", e.".join(dims),
        dims=", ".join(dims),
        on=" AND ".join(f"e.{d} = a.{d}" for d in dims),
    )


CTR_BY_PAGE_MODULE_SQL = _ctr_join_sql(["page", "module"])
CTR_BY_PAGE_MODULE_ITEM_SQL = _ctr_join_sql(["page", "module", "item"])
CTR_BY_DAY_PAGE_MODULE_SQL = _ctr_join_sql(["event_date", "page", "module"])

EXPOSURE_COUNTS_SQL = """
SELECT page, module, count(DISTINCT unique_id) AS exposures
FROM ctr_facts WHERE event_type = 'exposure' GROUP BY page, module
"""

ACTION_COUNTS_SQL = """
SELECT page, module, count(DISTINCT unique_id) AS actions
FROM ctr_facts WHERE event_type = 'action' GROUP BY page, module
"""

_READOUT = """
SELECT {dims}, exposures, actions, CAST(actions AS DOUBLE) / NULLIF(exposures, 0) AS ctr
FROM (SELECT {dims},
             count(DISTINCT CASE WHEN event_type = 'exposure' THEN unique_id END) AS exposures,
             count(DISTINCT CASE WHEN event_type = 'action' THEN unique_id END) AS actions
      FROM ctr_facts GROUP BY {dims}) g
"""
CTR_BY_EXPERIMENT_GROUP_SQL = _READOUT.format(dims="exp_id, exp_group_id")
CTR_BY_PLATFORM_COUNTRY_SQL = _READOUT.format(dims="platform, ip_country_code")
CTR_BY_LIST_POSITION_SQL = _READOUT.format(dims="module, module_list_index")

EXPERIMENT_ARM_COUNTS_SQL = """
SELECT arm, count(DISTINCT unique_id) AS events
FROM (SELECT unique_id,
             CASE WHEN exp_id = 12 AND exp_group_id = 34 THEN 'treatment'
                  WHEN exp_id = 12 AND exp_group_id = -1 THEN 'control'
                  WHEN exp_id IS NOT NULL AND exp_id <> 12 THEN 'others' END AS arm
      FROM ctr_facts) t
GROUP BY arm
"""

AB_TEST_CTR_SIGNIFICANCE_SQL = """
WITH arms AS (
  SELECT page, module, CASE WHEN exp_group_id = 34 THEN 't' ELSE 'c' END AS arm,
         count(DISTINCT CASE WHEN event_type = 'exposure' THEN unique_id END) AS n,
         count(DISTINCT CASE WHEN event_type = 'action' THEN unique_id END) AS a
  FROM ctr_facts WHERE exp_id = 12 AND exp_group_id IN (34, -1)
  GROUP BY page, module, arm),
w AS (
  SELECT t.page, t.module, t.n AS n_t, t.a AS a_t, c.n AS n_c, c.a AS a_c
  FROM arms t JOIN arms c
    ON t.page IS NOT DISTINCT FROM c.page AND t.module IS NOT DISTINCT FROM c.module
  WHERE t.arm = 't' AND c.arm = 'c' AND t.n > 0 AND c.n > 0),
p AS (
  SELECT *, CAST(a_t AS DOUBLE) / n_t AS p_t, CAST(a_c AS DOUBLE) / n_c AS p_c,
         CAST(a_t + a_c AS DOUBLE) / (n_t + n_c) AS pooled FROM w)
SELECT page, module, n_t, a_t, n_c, a_c, p_t, p_c,
       CASE WHEN pooled > 0 AND pooled < 1
            THEN (p_t - p_c) / sqrt(pooled * (1 - pooled) * (1.0 / n_t + 1.0 / n_c)) END AS z
FROM p
"""

EXPERIMENT_SAMPLE_RATIO_SQL = """
WITH g AS (
  SELECT exp_id, exp_group_id, count(DISTINCT device_id) AS devices
  FROM ctr_facts WHERE exp_id IS NOT NULL AND device_id IS NOT NULL
  GROUP BY exp_id, exp_group_id)
SELECT exp_id, exp_group_id, devices,
       CAST(devices AS DOUBLE) / sum(devices) OVER (PARTITION BY exp_id) AS share
FROM g
"""

EXPERIMENT_OVERLAP_SQL = """
WITH k AS (SELECT DISTINCT unique_id, exp_id FROM ctr_facts
           WHERE unique_id IS NOT NULL AND exp_id IS NOT NULL)
SELECT a.exp_id AS exp_a, b.exp_id AS exp_b, count(*) AS events
FROM k a JOIN k b ON a.unique_id = b.unique_id AND a.exp_id < b.exp_id
GROUP BY a.exp_id, b.exp_id
"""

TOP_MODULES_PER_PAGE_SQL = """
WITH c AS (
  SELECT page, module, count(DISTINCT unique_id) AS exposures
  FROM ctr_facts
  WHERE event_type = 'exposure' AND page IS NOT NULL AND module IS NOT NULL
  GROUP BY page, module HAVING count(DISTINCT unique_id) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY page ORDER BY exposures DESC, module ASC) AS rank
      FROM c)
SELECT page, CAST(rank AS INTEGER) AS rank, module, exposures FROM r WHERE rank <= 3
"""

DAILY_EVENT_VOLUME_SQL = """
SELECT event_date, event_type, count(*) AS fact_rows,
       count(DISTINCT unique_id) AS events, count(DISTINCT device_id) AS devices
FROM ctr_facts GROUP BY event_date, event_type
"""


def approx_exposure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct exposure events per page and module, estimated with HyperLogLog++."""
    from clicklake.operators import sketches

    return sketches.approx_exposure_counts(facts(spark, root))


def approx_ctr_by_page_module(spark: SparkSession, root: str) -> DataFrame:
    """The page/module CTR report from distinct-count sketches."""
    from clicklake.operators import sketches

    return sketches.approx_ctr_by_page_module(facts(spark, root))


def sample_ctr_facts(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of fact rows (``fraction``, ``seed``)."""
    from clicklake.operators import sketches

    return sketches.sample_facts(facts(spark, root), fraction, seed)
