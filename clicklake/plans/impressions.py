"""Jobs on the log of shown modules and the actions on them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.operators import impression_model as model
from clicklake.operators.impression_history import with_history
from clicklake.session import new_work_dir
from clicklake.sources.tables import read_table

CUTOFF = datetime(2026, 3, 22, tzinfo=timezone.utc)


def click_propensity_model_eval(spark: SparkSession, root: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Train on impressions before ``cutoff``, store the later ones with outcome and probability, and judge the model by them."""
    examples = model.labelled_impressions(read_table(spark, root, "impressions"), read_table(spark, root, "impression_actions"))
    work = new_work_dir(spark, "propensity")
    examples.write.parquet(f"{work}/examples")
    examples = spark.read.parquet(f"{work}/examples")
    earlier = examples.where(F.timestamp_micros("ts") < F.lit(cutoff))
    training, base_rate = earlier.agg(F.count("*"), F.avg("label")).first()
    if training:
        scored = model.score_later(examples, cutoff)
    else:
        scored = examples.select("impression_id", "label", F.lit(None).cast("double").alias("probability"))
    scored.write.parquet(f"{work}/scored")
    return model.evaluate(training, base_rate, spark.read.parquet(f"{work}/scored"))


def impression_training_features(spark: SparkSession, root: str) -> DataFrame:
    """Each impression with its outcome and the history of its device and module that was known when it was shown."""
    return with_history(read_table(spark, root, "impressions"), read_table(spark, root, "impression_actions"))


# Expected-result SQL (DuckDB dialect).
IMPRESSION_TRAINING_FEATURES_SQL = """
WITH first AS (SELECT impression_id, min(ts) AS a FROM impression_actions GROUP BY impression_id),
i AS (SELECT i.*, first.a, first.impression_id IS NOT NULL AS acted FROM impressions i LEFT JOIN first USING (impression_id)),
device AS (SELECT x.impression_id, count(y.ts) AS shown, count(*) FILTER (WHERE y.a < x.ts) AS acted
           FROM i x LEFT JOIN i y ON x.device_id = y.device_id AND y.ts < x.ts WHERE x.device_id IS NOT NULL GROUP BY x.impression_id),
module AS (SELECT x.impression_id, count(y.ts) AS shown, count(*) FILTER (WHERE y.a < x.ts) AS acted
           FROM i x LEFT JOIN i y ON x.page IS NOT DISTINCT FROM y.page AND x.module IS NOT DISTINCT FROM y.module AND y.ts < x.ts
           GROUP BY x.impression_id)
SELECT i.impression_id, d.shown AS device_shown, d.acted AS device_acted, m.shown AS module_shown, m.acted AS module_acted, i.acted
FROM i LEFT JOIN device d USING (impression_id) LEFT JOIN module m ON m.impression_id = i.impression_id
"""
