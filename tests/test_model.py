"""The propensity model on held-out events."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clicklake.plans import events
from tests.conftest import data_dir


def test_model_beats_the_base_rate_on_held_out_events(spark):
    scored = events.click_propensity_model(spark, data_dir("sf0.1")).cache()
    train, test = scored.where(F.col("split") == "train"), scored.where(F.col("split") == "test")
    assert train.count() > 0 and test.count() > 0
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    rate = train.agg(F.avg("label")).first()[0]
    y, p = F.col("label"), F.col("probability")
    model_ll = test.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]
    base_ll = test.agg(F.avg(-(y * math.log(rate) + (1 - y) * math.log(1 - rate)))).first()[0]
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(test)
    assert model_ll < base_ll
    assert auc > 0.6
    # One scored row per exposure event.
    assert scored.select("unique_id").distinct().count() == scored.count()
