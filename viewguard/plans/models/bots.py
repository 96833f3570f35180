"""A bot classifier trained on labelled IP addresses."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, lit, when, xxhash64

from viewguard.plans.models.features import FEATURE_NAMES, build_behaviour_features
from viewguard.session import get_shuffle_partitions
from viewguard.storage.scratch import materialize

log = logging.getLogger(__name__)

DEFAULT_SCORE = 0.5


@dataclass(frozen=True)
class HoldoutMetrics:
    """Class counts and ROC AUC for the holdout set. AUC is None unless both classes are present."""

    bots: int
    people: int
    area_under_roc: float | None


def train(
    features: DataFrame, labels: DataFrame, model_path: str, seed: int = 0
) -> bool:
    """Fit a random forest on non-holdout examples and save it. Return False if there are none."""
    training_data = features.join(labels.filter(~col("holdout")), "user_ip")
    # Bootstrap sampling depends on partitioning and row order, so fix both for reproducibility.
    training_data = (
        training_data.repartition(
            get_shuffle_partitions(features.sparkSession), xxhash64("user_ip")
        )
        .sortWithinPartitions("user_ip")
        .select(_feature_vector(), col("is_bot").cast("double").alias("label"))
        .persist()
    )
    try:
        if not training_data.count():
            return False
        forest = RandomForestClassifier(
            numTrees=40, maxDepth=7, minInstancesPerNode=2, seed=seed
        )
        forest.fit(training_data).save(model_path)
        return True
    finally:
        training_data.unpersist()


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Add a ``bot_score`` between 0 and 1 using the saved model."""
    model = RandomForestClassificationModel.load(model_path)
    predictions = model.transform(features.select("*", _feature_vector()))
    # A model trained only on human examples has no probability for the bot class.
    bot_probability = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
    return predictions.select(*features.columns, bot_probability.alias("bot_score"))


def evaluate(scores: DataFrame, labels: DataFrame) -> HoldoutMetrics:
    """Compute class counts and ROC AUC on the holdout set."""
    holdout = scores.join(labels.filter("holdout"), "user_ip").select(
        "bot_score", col("is_bot").cast("double").alias("label")
    )
    num_bots, num_humans = holdout.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_score")
    return HoldoutMetrics(
        num_bots,
        num_humans,
        evaluator.evaluate(holdout) if num_bots and num_humans else None,
    )


def classify_addresses(
    views: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a model, score every IP address, and log the holdout metrics."""
    features = materialize(build_behaviour_features(views), "address-features")
    if train(features, labels, model_path):
        scores = score(features, model_path)
    else:
        log.warning(
            "no address with views has a training label, so all get the same score"
        )
        scores = features.withColumn("bot_score", lit(DEFAULT_SCORE))
    log.info("held-out quality: %s", evaluate(scores, labels))
    split = (
        when(col("holdout"), "test").when(~col("holdout"), "train").otherwise("none")
    )
    return scores.join(labels, "user_ip", "left").select(
        "user_ip", "views", split.alias("label_use"), "bot_score"
    )


def _feature_vector() -> Column:
    return array_to_vector(array(*FEATURE_NAMES)).alias("features")
