"""Unsupervised clustering of IP addresses by behaviour, so they can be reviewed in groups."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop, struct

from viewguard.plans.models.features import ACTIVITY_METRICS, compute_activity_metrics
from viewguard.storage.scratch import materialize_with_count

log = logging.getLogger(__name__)


def cluster_addresses(
    views: DataFrame,
    num_clusters: int = 6,
    max_unexplained: float = 0.25,
    max_starts: int = 10,
) -> DataFrame:
    """Return each IP address's four activity metrics and its k-means ``cluster_id``.

    The metrics are log-transformed and standardised. K-means can converge to a poor local optimum,
    so it is run up to ``max_starts`` times, until the fraction of unexplained variance is at most
    ``max_unexplained``. The lowest-cost model is used.
    """
    metrics, num_addresses = materialize_with_count(
        compute_activity_metrics(views).select("user_ip", *ACTIVITY_METRICS),
        "address-figures",
    )
    log_metrics = [log1p(name) for name in ACTIVITY_METRICS]
    moments = metrics.agg(
        *(struct(avg(value), stddev_pop(value)) for value in log_metrics)
    ).first()
    z_scores = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_metrics, moments)
        if stddev and stddev > 1e-12
    ]
    if not z_scores:
        return metrics.withColumn("cluster_id", lit(0))
    features = metrics.withColumn("features", array_to_vector(array(*z_scores)))

    total_cost = num_addresses * len(z_scores)
    models_by_cost = {}
    for seed in range(max_starts):
        kmeans = KMeans(
            k=num_clusters, predictionCol="cluster_id", maxIter=50, tol=0.005, seed=seed
        )
        model = kmeans.fit(features)
        models_by_cost[model.summary.trainingCost / total_cost] = model
        if min(models_by_cost) <= max_unexplained:
            break
    log.info(
        "the clusters leave %.1f%% of the variance unexplained",
        100 * min(models_by_cost),
    )
    return models_by_cost[min(models_by_cost)].transform(features).drop("features")
