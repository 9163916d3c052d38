"""Click propensity: will an exposure lead to an action?

Examples are the exposure events of the message table, one per event
identity.  An exposure is labelled positive when its app session holds an
action at or after it.  The label comes from one pre-aggregated table
(latest action time per session) joined on the session: that side has one
row per session, so the join never fans out, and adaptive execution splits
the partitions of a hot session.

Features: page, module, platform and traffic medium (one-hot), list
position, login state, the event's experiment assignments as a multi-hot
vector over "experiment:group" tokens, and the page/module click-through
rate of the fact table as a prior.  A logistic regression is trained with
Spark ML on a deterministic 80% split by event id (a hash, so reruns and
lost tasks reproduce it) and scores every exposure.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions.identity import message_unique_id
from clicklake.functions.spm import spm_segment
from clicklake.operators import metrics
from clicklake.operators.metrics import ACTION, EXPOSURE

CATEGORICAL = ["page", "module", "platform", "utm_medium"]
TRAIN_SHARE_PERCENT = 80


def _category(name: str):
    """Categorical value as a token; NULL and '' get names of their own."""
    c = F.col(name)
    return F.when(c.isNull(), "<null>").when(c == "", "<empty>").otherwise(c).alias(name)


def exposure_examples(facts: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per exposure event with its label and raw features."""
    spm = F.col("event_common.spm")
    named = F.filter(F.col("event_common.experiments"), lambda e: e["experiment_id"].isNotNull())
    arms = F.transform(
        named,
        lambda e: F.concat_ws(":", e["experiment_id"].cast("string"), F.coalesce(e["group_id"].cast("string"), F.lit("?"))),
    )
    features = F.struct(
        F.col("session_id").alias("session_id"),
        spm_segment(spm, 0).alias("page"),
        spm_segment(spm, 1).alias("module"),
        F.col("logger.platform").alias("platform"),
        F.col("traffic_common.utm_medium").alias("utm_medium"),
        F.col("module.list_index").alias("module_list_index"),
        F.col("completion.login_status").alias("login_status"),
        F.coalesce(arms, F.array().cast("array<string>")).alias("arms"),
    )
    # Copies of one event may differ in a field; the largest struct is a
    # deterministic pick that combines map-side.
    exposures = (
        messages.where(F.col("event_type") == EXPOSURE)
        .select(message_unique_id().alias("unique_id"), F.col("event_common.timestamp").alias("ts"), features.alias("f"))
        .where(F.col("unique_id").isNotNull())
        .groupBy("unique_id", "ts")
        .agg(F.max("f").alias("f"))
        .select("unique_id", "ts", "f.*")
    )
    last_action = (
        messages.where((F.col("event_type") == ACTION) & F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.max("event_common.timestamp").alias("last_action_ts"))
    )
    prior = metrics.ctr_report(facts, ["page", "module"]).withColumnRenamed("ctr", "prior_ctr")
    labelled = (
        exposures.join(last_action, "session_id", "left")
        .join(prior, [exposures["page"].eqNullSafe(prior["page"]), exposures["module"].eqNullSafe(prior["module"])], "left")
        .drop(prior["page"]).drop(prior["module"])
    )
    label = F.coalesce((F.col("last_action_ts") >= F.col("ts")).cast("double"), F.lit(0.0))
    split = F.when(F.pmod(F.xxhash64("unique_id"), F.lit(100)) < TRAIN_SHARE_PERCENT, "train").otherwise("test")
    return labelled.select(
        "unique_id", "ts", split.alias("split"), label.alias("label"),
        *[_category(c) for c in CATEGORICAL],
        F.coalesce(F.col("module_list_index"), F.lit(-1)).cast("double").alias("position"),
        F.col("module_list_index").isNull().cast("double").alias("position_missing"),
        F.coalesce(F.col("login_status").cast("double"), F.lit(0.5)).alias("login"),
        F.coalesce(F.col("prior_ctr"), F.lit(0.0)).alias("prior_ctr"),
        F.col("prior_ctr").isNull().cast("double").alias("prior_missing"),
        "arms",
    )


def propensity_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    arms = CountVectorizer(inputCol="arms", outputCol="arms_vec", binary=True, minDF=1.0)
    features = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL]
        + ["arms_vec", "position", "position_missing", "login", "prior_ctr", "prior_missing"],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*indexers, encoder, arms, features, lr])


def train_and_score(examples: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on the train split; score every example."""
    model = propensity_pipeline().fit(examples.where(F.col("split") == "train"))
    scored = model.transform(examples).select(
        "unique_id", "split", "label",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction"),
    )
    return model, scored
