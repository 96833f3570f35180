"""Behavioural features per IP address. The address string itself is never used as a feature.

Metrics are aggregated in two stages, first by address and minute, item or device, then by address,
so high-volume addresses are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, shiftright, unix_micros

from viewguard.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    truncate_timestamp,
)
from viewguard.functions.fields import digits_as_int, clean_device_id
from viewguard.functions.predicates import present
from viewguard.operators.joins import lookup_join
from viewguard.plans.detection.behaviour import compute_timing_profile
from viewguard.storage.scratch import materialize

ACTIVITY_METRICS = ("views", "distinct_items", "span_seconds", "peak_minute_views")

# Model inputs by feature group. Counts and durations are log-scaled so outliers do not dominate.
FEATURES = {
    "timing": {
        "volume": "ln(1 + views)",
        "lifetime": "ln(1 + span_seconds)",
        "peak_minute": "ln(1 + peak_minute_views)",
        "pace": "ln(views / active_minutes)",
        "typical_gap": "ln(1 + median_gap)",
        "gap_variation": "ln(1 + stddev_gap / (1 + mean_gap))",
        "gap_regularity": "(common_gap_share * gaps - 1) / gaps",
    },
    "items": {
        "breadth": "ln(1 + distinct_items)",
        "repetition": "ln((1 + views) / (1 + distinct_items))",
        "focus": "(top_item_views - 1) / views",
        "consecutive_items": "item_steps / (1 + distinct_items)",
    },
    "devices": {
        "device_count": "ln(1 + devices)",
        "device_churn": "greatest(devices - 1, 0) / views",
        "identified_share": "identified_views / views",
        "device_sharing": "ln(most_addresses)",
    },
}
FEATURE_NAMES = tuple(name for group in FEATURES.values() for name in group)


def compute_activity_metrics(views: DataFrame) -> DataFrame:
    """Compute ``ACTIVITY_METRICS``, active minutes and top-item views per non-null IP address."""
    views = views.filter(present("user_ip"))
    arrival_micros = unix_micros("arrived_at")
    timing_metrics = (
        views.groupBy("user_ip", truncate_timestamp("arrived_at", MINUTE))
        .agg(
            count("*").alias("views"),
            F.min(arrival_micros).alias("first"),
            F.max(arrival_micros).alias("last"),
        )
        .groupBy("user_ip")
        .agg(
            F.sum("views").alias("views"),
            floor_div(F.max("last") - F.min("first"), MICROS_PER_SECOND).alias(
                "span_seconds"
            ),
            F.max("views").alias("peak_minute_views"),
            count("*").alias("active_minutes"),
        )
    )
    item_metrics = (
        views.groupBy("user_ip", "item_id")
        .count()
        .groupBy("user_ip")
        .agg(
            count("item_id").alias("distinct_items"),
            F.max("count").alias("top_item_views"),
        )
    )
    return timing_metrics.join(item_metrics, "user_ip")


def build_behaviour_features(views: DataFrame) -> DataFrame:
    """Compute ``views`` and all ``FEATURE_NAMES`` per non-null IP address. No value is null."""
    metrics = compute_activity_metrics(views)
    for extra_metrics in (
        compute_timing_profile(views),
        _count_consecutive_items(views),
        _compute_device_metrics(views),
    ):
        metrics = metrics.join(extra_metrics, "user_ip", "left")
    # Floating-point sums vary slightly between runs, so round to keep the models reproducible.
    features = [
        expr(f"round(coalesce({formula}, 0), 6)").alias(name)
        for group in FEATURES.values()
        for name, formula in group.items()
    ]
    return metrics.select("user_ip", "views", *features)


def _count_consecutive_items(views: DataFrame) -> DataFrame:
    """Count the pairs of consecutive item IDs each IP address viewed, within buckets of 64 IDs."""
    return (
        views.select("user_ip", digits_as_int("item_id").alias("item"))
        .filter(present("user_ip", "item"))
        .groupBy("user_ip", shiftright("item", 6))
        .agg(expr("bit_or(shiftleft(1L, item % 64))").alias("viewed"))
        .groupBy("user_ip")
        .agg(expr("sum(bit_count(viewed & shiftleft(viewed, 1)))").alias("item_steps"))
    )


def _compute_device_metrics(views: DataFrame) -> DataFrame:
    """Count each IP's valid devices, their views, and the maximum IPs used by any one of them."""
    device_views = views.select("user_ip", clean_device_id().alias("device"))
    links = (
        device_views.filter(present("user_ip", "device"))
        .groupBy("user_ip", "device")
        .count()
    )
    links = materialize(links, "device-links")
    addresses_per_device = links.groupBy("device").agg(count("*").alias("addresses"))
    return (
        lookup_join(links, addresses_per_device, "device")
        .groupBy("user_ip")
        .agg(
            count("*").alias("devices"),
            F.sum("count").alias("identified_views"),
            F.max("addresses").alias("most_addresses"),
        )
    )
