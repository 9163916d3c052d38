"""Click propensity of shown modules, judged on later showings.

Every feature value of an impression is a token (``page=Home``, ``experiment=12:3``),
hashed into a fixed number of places, so no value has to be known beforehand and a
missing one only lacks its token.  A logistic regression learns from the impressions
before a cutoff; the later ones judge it.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHED_FEATURES = 1 << 16
EVALUATION = ("training bigint, held_out bigint, positives bigint, base_rate double, baseline_log_loss double, "
              "model_log_loss double, model_auc double")


def labelled_impressions(impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """(impression_id, ts, label, tokens); positive when any action names the impression."""
    acted = actions.select("impression_id").distinct().withColumn("_acted", F.lit(1.0))
    names = {c: F.lower(F.trim(c)) for c in ("platform", "page", "module")}
    position = F.col("module_list_index").cast("string")
    # Built by concat, a token with a missing part is NULL and drops out.
    tokens = [F.concat(F.lit(f"{c}="), v) for c, v in names.items()]
    tokens += [F.concat(F.lit("position="), position), F.concat(F.lit("shown="), names["page"], F.lit("|"), names["module"])]
    arms = F.transform("experiments", lambda e: F.concat(
        F.lit("experiment="), e["experiment_id"].cast("string"), F.lit(":"), F.coalesce(e["group_id"].cast("string"), F.lit(""))))
    every = F.array_compact(F.concat(F.array(*tokens), F.coalesce(arms, F.array().cast("array<string>"))))
    return impressions.join(acted, "impression_id", "left").select(
        "impression_id", "ts", F.coalesce("_acted", F.lit(0.0)).alias("label"), every.alias("tokens"))


def score_later(examples: DataFrame, cutoff: datetime, reg_param: float = 1e-3) -> DataFrame:
    """(impression_id, label, probability) of impressions from the cutoff on, learned from those before."""
    hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASHED_FEATURES, binary=True).transform(examples)
    earlier = F.timestamp_micros("ts") < F.lit(cutoff)
    model = LogisticRegression(regParam=reg_param, maxIter=50).fit(hashed.where(earlier))
    return model.transform(hashed.where(~earlier)).select(
        "impression_id", "label", vector_to_array("probability")[1].alias("probability"))


def _log_loss(probability: Column) -> Column:
    return F.avg(-F.ln(F.when(F.col("label") == 1, probability).otherwise(1 - probability)))


def evaluate(training: int, base_rate: float | None, scored: DataFrame) -> DataFrame:
    """One row: sizes, and log loss and AUC of the scores beside a constant ``base_rate``.  What is undefined is NULL."""
    n, positives, loss = scored.agg(F.count("*"), F.sum("label"), _log_loss(F.col("probability"))).first()
    positives = int(positives or 0)
    baseline = auc = None
    if n and base_rate is not None:
        shares = ((positives, base_rate), (n - positives, 1 - base_rate))
        if all(p > 0 for k, p in shares if k):
            baseline = -sum(k * math.log(p) for k, p in shares if k) / n
    if base_rate is not None and 0 < positives < n:
        # Without bins every distinct score is a point of the curve, so ties count half.
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(scored)
    if loss is not None and not math.isfinite(loss):
        loss = None
    return scored.sparkSession.createDataFrame([(training, n, positives, base_rate, baseline, loss, auc)], EVALUATION)
