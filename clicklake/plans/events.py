"""Jobs over the nested message table (``event_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators import enrichment, events, graphs, sketches
from clicklake.session import ensure_checkpoint_dir
from clicklake.sources.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The message table of a tables folder."""
    return read_table(spark, root, "event_messages")


def event_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every message row with its identity hash and the four hashed inputs."""
    return events.event_unique_ids(messages(spark, root))


def split_spm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct spm path with its page, module and item segments and row count."""
    return events.split_spm_segments(messages(spark, root))


def experiment_assignment_map(spark: SparkSession, root: str) -> DataFrame:
    """Every message row with its experiments as an experiment id -> group id map."""
    return events.experiment_assignment_map(messages(spark, root))


def ctr_by_traffic_source(spark: SparkSession, root: str) -> DataFrame:
    """Exposures, actions and CTR per marketing source and medium, from the nested events."""
    return events.ctr_by_traffic_source(messages(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per arrival day and number of days between event time and arrival."""
    return events.late_arrival_profile(messages(spark, root))


def duplicate_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Event identities held by two or more rows, with copies, days and platforms."""
    return events.duplicate_event_audit(messages(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per app session: rows, devices, first and last event time, exposures and actions."""
    return events.session_summary(messages(spark, root))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per clicked-from page and landed-on page."""
    return events.page_transitions(messages(spark, root))


def device_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per device: first and last event time, active UTC days and rows."""
    return events.device_first_last_seen(messages(spark, root))


def heavy_devices(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Devices whose share of all rows exceeds ``threshold`` (likely crawlers or test rigs)."""
    return events.heavy_devices(messages(spark, root), threshold)


def approx_daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per arrival day, estimated with HyperLogLog++."""
    return sketches.approx_daily_active_devices(messages(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per page."""
    return sketches.approx_duration_quantiles(messages(spark, root))


def approx_top_activities(spark: SparkSession, root: str) -> DataFrame:
    """Activities holding at least 1% of exposure rows, with their row counts."""
    return sketches.top_activities(messages(spark, root))


def enrich_category(spark: SparkSession, root: str) -> DataFrame:
    """Each event with each matching product category, or one NULL category."""
    return enrichment.enrich_category(messages(spark, root), read_table(spark, root, "product_categories"))


def gmv_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Orders and booking value per product category for payment events."""
    return enrichment.gmv_by_category(messages(spark, root), read_table(spark, root, "product_categories"))


def device_user_components(spark: SparkSession, root: str) -> DataFrame:
    """Identity clusters of devices linked through shared users."""
    ensure_checkpoint_dir(spark)
    return graphs.device_user_components(messages(spark, root))


def page_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of pages over weighted click-through transitions."""
    ensure_checkpoint_dir(spark)
    return graphs.page_rank(messages(spark, root))


# Expected-result SQL (DuckDB dialect, tables as views named after them).  ``||``
# propagates NULL, like the identity hash's concatenation.

_UID = (
    "md5(logger.device_id || event_type || CAST(event_common.timestamp AS VARCHAR) "
    "|| event_common.spm)"
)

EVENT_UNIQUE_IDS_SQL = f"""
SELECT logger.device_id AS device_id, event_type, event_common.timestamp AS ts,
       event_common.spm AS spm, {_UID} AS unique_id
FROM event_messages
"""

SPLIT_SPM_SEGMENTS_SQL = """
SELECT spm, string_split(spm, '.')[1] AS page, string_split(spm, '.')[2] AS module,
       string_split(spm, '.')[3] AS item, count(*) AS rows
FROM (SELECT event_common.spm AS spm FROM event_messages) t
GROUP BY spm
"""

CTR_BY_TRAFFIC_SOURCE_SQL = f"""
SELECT utm_source, utm_medium, exposures, actions,
       CAST(actions AS DOUBLE) / NULLIF(exposures, 0) AS ctr
FROM (SELECT traffic_common.utm_source AS utm_source, traffic_common.utm_medium AS utm_medium,
             count(DISTINCT CASE WHEN event_type = 'exposure' THEN {_UID} END) AS exposures,
             count(DISTINCT CASE WHEN event_type = 'action' THEN {_UID} END) AS actions
      FROM event_messages GROUP BY 1, 2) g
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT event_date,
       CAST(date_diff('day', CAST(make_timestamp(event_common.timestamp) AS DATE),
                      CAST(event_date AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS events
FROM event_messages GROUP BY 1, 2
"""

DUPLICATE_EVENT_AUDIT_SQL = f"""
SELECT unique_id, count(*) AS copies, count(DISTINCT event_date) AS days,
       count(DISTINCT platform) AS platforms
FROM (SELECT {_UID} AS unique_id, event_date, logger.platform AS platform FROM event_messages) t
WHERE unique_id IS NOT NULL
GROUP BY unique_id HAVING count(*) >= 2
"""

SESSION_SUMMARY_SQL = """
SELECT session_id, count(*) AS events, count(DISTINCT logger.device_id) AS devices,
       min(event_common.timestamp) AS first_ts, max(event_common.timestamp) AS last_ts,
       count(*) FILTER (WHERE event_type = 'exposure') AS exposures,
       count(*) FILTER (WHERE event_type = 'action') AS actions
FROM event_messages WHERE session_id IS NOT NULL GROUP BY session_id
"""

PAGE_TRANSITIONS_SQL = """
SELECT from_page, to_page, count(*) AS transitions
FROM (SELECT string_split(page.click_spm, '.')[1] AS from_page,
             string_split(event_common.spm, '.')[1] AS to_page FROM event_messages) t
WHERE from_page IS NOT NULL AND from_page <> '' AND to_page IS NOT NULL AND to_page <> ''
GROUP BY 1, 2
"""

DEVICE_FIRST_LAST_SEEN_SQL = """
SELECT logger.device_id AS device_id, min(event_common.timestamp) AS first_ts,
       max(event_common.timestamp) AS last_ts,
       count(DISTINCT CAST(make_timestamp(event_common.timestamp) AS DATE)) AS active_days,
       count(*) AS events
FROM event_messages WHERE logger.device_id IS NOT NULL GROUP BY 1
"""

HEAVY_DEVICES_SQL = """
SELECT device_id, events, share FROM (
  SELECT logger.device_id AS device_id, count(*) AS events,
         CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM event_messages) AS share
  FROM event_messages GROUP BY 1) t
WHERE device_id IS NOT NULL AND share > 0.01
"""

ENRICH_CATEGORY_SQL = """
SELECT e.request_id, e.uid, e.object_id, e.ts, c.category_id
FROM (SELECT logger.request_id AS request_id, logger.uid AS uid, module.object_id AS object_id,
             event_common.timestamp AS ts FROM event_messages) e
LEFT JOIN (SELECT DISTINCT object_id, category_id FROM product_categories
           WHERE category_id IS NOT NULL) c ON e.object_id = c.object_id
"""

GMV_BY_CATEGORY_SQL = """
WITH pay AS (
  SELECT logger.request_id AS rid, completion.page_attr.ActivityID AS act,
         CAST(completion.page_attr.GMV AS BIGINT) AS gmv,
         row_number() OVER () AS rn
  FROM event_messages WHERE action_type = 'pay' AND completion.page_attr.GMV IS NOT NULL),
orders AS (
  SELECT COALESCE('r' || rid, 'n' || CAST(rn AS VARCHAR)) AS okey, max(gmv) AS gmv
  FROM pay GROUP BY 1),
cats AS (SELECT DISTINCT object_id, category_id FROM product_categories WHERE category_id IS NOT NULL),
order_cats AS (
  SELECT DISTINCT COALESCE('r' || p.rid, 'n' || CAST(p.rn AS VARCHAR)) AS okey, c.category_id
  FROM pay p JOIN cats c ON p.act = c.object_id)
SELECT oc.category_id, count(*) AS orders, CAST(sum(o.gmv) AS BIGINT) AS gmv
FROM orders o LEFT JOIN order_cats oc ON o.okey = oc.okey
GROUP BY oc.category_id
"""


def click_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the exposure -> action model and return every exposure scored."""
    from clicklake.operators import model

    examples = model.exposure_examples(read_table(spark, root, "ctr_facts"), messages(spark, root))
    _, scored = model.train_and_score(examples)
    return scored
