"""From both raw inputs to one report: log files and the live stream deliver the same events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.functions.dates import normalize_folder_date
from clicklake.operators import ingest, metrics
from clicklake.plans import lake as L
from clicklake.plans import serving
from clicklake.plans.batch import RAW_KEYS
from clicklake.sources.tables import read_table, stream_table
from clicklake.streaming import ingest as stream_ingest
from clicklake.streaming.runner import drain


def lambda_ctr_report(spark: SparkSession, root: str) -> DataFrame:
    """Ingest raw lines and stream records into one message table, rebuild all fact days, load them into the serving
    table and report distinct exposures, actions and CTR per page and module from it.

    An event that both layers delivered has one identity and counts once.  Failed input is kept under ``quarantine``
    (lines) and ``stream`` (records) of the lake."""
    lake = L.new_lake(spark, "unified")
    L.ingest_lines(spark, lake, read_table(spark, root, "raw_log_lines"), normalize_folder_date(F.col("folder")),
                   ingest.ON_ERROR_ROUTE, keep=RAW_KEYS + ["line"])
    out = lake.path("stream")
    records = stream_table(spark, root, "event_stream")
    drain([stream_ingest.start_stream_ingest(records, out, lake.path("checkpoints"), {"availableNow": True})])
    L.append_messages(stream_ingest.read_messages(spark, out), lake.message_table)
    serving.append_to_serving(spark, lake, L.rebuild_all_fact_days(spark, lake), check_widths=False)
    return metrics.ctr_report(spark.table(lake.serving_table), ["page", "module"], counts=True)
