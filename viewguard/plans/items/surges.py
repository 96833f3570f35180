"""Surge analysis: alert episodes, source attribution and anomaly detection against a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    sqrt,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from viewguard.functions.aggregates import sum_if
from viewguard.functions.clock import MICROS_PER_SECOND, MINUTE, floor_div
from viewguard.operators.joins import lookup_join
from viewguard.operators.sessions import events_to_spans, build_session_buckets
from viewguard.operators.timelines import with_trailing_sums
from viewguard.plans.blocklist.filters import flag_blocklisted
from viewguard.plans.items.alerts import ALERT_THRESHOLD, filter_above_threshold
from viewguard.plans.items.counts import (
    TRAILING_WINDOW_MICROS,
    compute_arrival_counts,
    filter_numeric_item_views,
    aggregate_views_by_tick,
)
from viewguard.storage.scratch import materialize


def group_alerts_into_episodes(
    views: DataFrame, threshold: int = ALERT_THRESHOLD, gap_seconds: int = MINUTE
) -> DataFrame:
    """Sessionize each item's per-view alerts into episodes, split on gaps over ``gap_seconds``."""
    session_buckets = build_session_buckets(
        events_to_spans(
            filter_above_threshold(compute_arrival_counts(views), threshold),
            col("tick"),
        ),
        ["item_id"],
        gap_seconds * MICROS_PER_SECOND,
        F.sum("views").alias("alerts"),
        F.max("items_count").alias("peak_count"),
    )
    return session_buckets.groupBy(
        "item_id", timestamp_micros("session_start").alias("started_at")
    ).agg(
        timestamp_micros(F.max("last_tick")).alias("ended_at"),
        F.sum("alerts").alias("alerts"),
        F.max("peak_count").alias("peak_count"),
    )


def attribute_peaks(
    views: DataFrame, blocklist: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the IP count, top IP and blocklisted views for each alerting item's peak minute."""
    peak = F.max(struct("items_count", (-col("tick")).alias("earliness")))
    peaks = materialize(
        filter_above_threshold(compute_arrival_counts(views), threshold)
        .groupBy("item_id")
        .agg((-peak["earliness"]).alias("peak_tick")),
        "item-peaks",
    )
    arrivals = filter_numeric_item_views(
        views.select("item_id", "user_ip", "arrived_at")
    )
    views_per_ip = (
        lookup_join(arrivals, peaks, "item_id")
        .filter(
            (col("peak_tick") - unix_micros("arrived_at")).between(
                0, TRAILING_WINDOW_MICROS
            )
        )
        .groupBy("item_id", timestamp_micros("peak_tick").alias("peak_at"), "user_ip")
        .agg(count("*").alias("views"))
    )
    has_ip = col("user_ip").isNotNull()
    sort_key = when(has_ip, struct(-col("views"), "user_ip"))
    return (
        flag_blocklisted(views_per_ip, blocklist)
        .groupBy("item_id", "peak_at")
        .agg(
            F.sum("views").alias("peak_count"),
            count("user_ip").alias("addresses"),
            sum_if(col("listed"), "views").alias("blocked_views"),
            min_by("user_ip", sort_key).alias("top_ip"),
            F.max(when(has_ip, col("views")).otherwise(0)).alias("top_ip_views"),
        )
    )


def find_minutes_above_baseline(
    views: DataFrame,
    baseline_minutes: int = 60,
    z_threshold: int = 3,
    min_views: int = 5,
) -> DataFrame:
    """Find arrival minutes in which the z-score of an item's view count exceeds ``z_threshold``.

    The baseline is the item's preceding ``baseline_minutes``. Minutes without views count as zero;
    they add nothing to the sum or the sum of squares, so no rows are generated for them. The
    comparison is squared and uses integer arithmetic, so borderline cases have no rounding error.
    """
    view_count = col("views").cast("decimal(16, 0)")
    minute_counts = aggregate_views_by_tick(
        views, floor_div(unix_seconds("arrived_at"), MINUTE)
    )
    trailing_sums = with_trailing_sums(
        minute_counts.withColumn("square", view_count * view_count),
        ["item_id"],
        {"sum": "views", "squares": "square"},
        reach=baseline_minutes,
    )
    baseline_sum = (col("sum") - col("views")).cast("decimal(16, 0)")
    scaled_excess = baseline_minutes * view_count - baseline_sum
    scaled_variance = (
        baseline_minutes * (col("squares") - col("square"))
        - baseline_sum * baseline_sum
    )
    return trailing_sums.filter(
        (col("views") >= min_views)
        & (scaled_excess > 0)
        & (scaled_excess * scaled_excess > z_threshold**2 * scaled_variance)
    ).select(
        "item_id",
        timestamp_seconds(col("tick") * MINUTE).alias("minute_start"),
        "views",
        (baseline_sum.cast("double") / baseline_minutes).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_minutes).alias("baseline_stddev"),
    )
