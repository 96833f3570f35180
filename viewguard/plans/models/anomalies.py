"""Rank IP addresses by anomalous behaviour to surface abuse that existing rules do not cover.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). It is unsupervised, takes
two aggregations, and identifies the feature that contributed most to each score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    struct,
)

from viewguard.operators.ordering import with_row_number
from viewguard.plans.models.features import (
    FEATURE_NAMES,
    FEATURES,
    build_behaviour_features,
)
from viewguard.storage.scratch import materialize

BINS = 20
HALF_CONFIDENCE_VIEWS = 10


def rank_anomalies(views: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Return each IP address with its 1-based ``anomaly_rank``, score and score breakdown.

    A feature's *surprisal* is the log ratio of the largest bin count to the count in the address's
    bin. Surprisals are summed per feature group (timing, items and devices), and ``anomaly_score``
    is the sum of the three group scores. Small samples can look anomalous by chance, so all scores
    are scaled down for addresses with few views.
    """
    features = materialize(build_behaviour_features(views), "address-features")
    surprisals = features.select(
        "user_ip", "views", *_build_surprisal_columns(features, num_bins)
    )
    confidence = col("views") / (col("views") + HALF_CONFIDENCE_VIEWS)
    group_scores = {
        f"{group}_score": confidence * sum(map(col, names))
        for group, names in FEATURES.items()
    }
    top_feature = greatest(
        *(
            struct(col(name).alias("size"), lit(name).alias("name"))
            for name in FEATURE_NAMES
        )
    )
    scores = surprisals.select(
        "user_ip",
        "views",
        sum(group_scores.values()).alias("anomaly_score"),
        *(value.alias(name) for name, value in group_scores.items()),
        top_feature["name"].alias("rarest_feature"),
    )
    return with_row_number(
        scores.orderBy(desc("anomaly_score"), "user_ip"), "anomaly_rank"
    )


def _build_surprisal_columns(features: DataFrame, num_bins: int) -> list[Column]:
    """Build each feature's surprisal column, collecting its ``num_bins`` counts to the driver."""
    max_values = features.agg(*map(F.max, FEATURE_NAMES)).first()
    bin_columns = [
        least(floor(col(name) * (num_bins / (max_value or 1))), lit(num_bins - 1)).cast(
            "int"
        )
        for name, max_value in zip(FEATURE_NAMES, max_values)
    ]
    binned = features.select(posexplode(array(*bin_columns)).alias("feature", "bin"))
    histograms = [[1] * num_bins for _ in FEATURE_NAMES]
    for feature_index, bin_index, count in (
        binned.groupBy("feature", "bin").count().collect()
    ):
        histograms[feature_index][bin_index] = count

    def build_lookup_table(histogram: list[int]) -> Column:
        surprisals = (f"{math.log(max(histogram) / count)!r}D" for count in histogram)
        return expr(f"array({', '.join(surprisals)})")

    return [
        build_lookup_table(histogram)[bin_index].alias(name)
        for name, bin_index, histogram in zip(FEATURE_NAMES, bin_columns, histograms)
    ]
