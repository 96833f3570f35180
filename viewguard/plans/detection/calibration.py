"""Threshold calibration and impact analysis for the rate rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from viewguard.functions.aggregates import sum_if
from viewguard.functions.clock import HOUR, truncate_timestamp, to_utc_date
from viewguard.functions.predicates import present
from viewguard.operators.joins import lookup_join
from viewguard.plans.blocklist.filters import flag_blocklisted
from viewguard.plans.detection.rate_rule import (
    MAX_RATE,
    activity_aggregates,
    activity_merge_aggregates,
    rate,
    activity_span_seconds,
    too_fast,
    aggregate_per_address,
)
from viewguard.storage.scratch import materialize

SWEEP_RATE_THRESHOLDS = (0.015625, 0.0625, 0.25, 0.5, 1.0, 2.0, 4.0)
RATE_QUANTILES = (0.5, 0.9, 0.95, 0.99)
_QUANTILE_ACCURACY = 4000
_SKETCH_MERGE_GROUPS = 256


def summarise_filter_impact(
    views: DataFrame, blocklist: DataFrame, max_rate: float = MAX_RATE
) -> DataFrame:
    """Count already blocklisted, newly flagged and retained views per device type."""
    partial_totals = materialize(
        views.groupBy("user_ip", "device_type").agg(*activity_aggregates()),
        "address-device-totals",
    )
    ip_totals = (
        partial_totals.filter(present("user_ip"))
        .groupBy("user_ip")
        .agg(*activity_merge_aggregates())
    )
    block_reason = when(col("listed"), "listed").when(too_fast(max_rate), "flagged")
    classified_ips = flag_blocklisted(ip_totals, blocklist, balanced=True).select(
        "user_ip", block_reason.alias("fate")
    )
    blocked_ips = classified_ips.filter(present("fate"))
    view_counts = partial_totals.select("user_ip", "device_type", "views")
    return (
        lookup_join(view_counts, blocked_ips, "user_ip", "left", measure=True)
        .groupBy("device_type")
        .agg(
            F.sum("views").alias("all_views"),
            sum_if(col("fate") == "listed", "views").alias("listed_views"),
            sum_if(col("fate") == "flagged", "views").alias("flagged_views"),
            sum_if(col("fate").isNull(), "views").alias("kept_views"),
        )
    )


def find_flagged_hours(
    views: DataFrame, blocklist: DataFrame, max_rate: float = MAX_RATE
) -> DataFrame:
    """Apply the rate rule to each arrival hour separately; return one row per flagged IP and hour.

    ``newly_blocked`` marks the first flagged hour of an IP that is not already blocklisted.
    """
    hourly_totals = aggregate_per_address(
        views, truncate_timestamp("arrived_at", HOUR).alias("hour_start")
    )
    first_hour = F.min("hour_start").over(Window.partitionBy("user_ip"))
    return flag_blocklisted(
        hourly_totals.filter(too_fast(max_rate)), blocklist, balanced=True
    ).select(
        "hour_start",
        "user_ip",
        "number_of_events",
        activity_span_seconds().alias("ts_diff"),
        ((col("hour_start") == first_hour) & ~col("listed")).alias("newly_blocked"),
    )


def find_clock_evading_addresses(
    views: DataFrame, blocklist: DataFrame, max_rate: float = MAX_RATE
) -> DataFrame:
    """Find IPs that violate the rate rule by arrival time but not by reported event time.

    The rule trusts ``ts``, so a single view backdated by years, or a frozen clock, can mask any
    rate. ``ts_diff`` is the event-time span used by the rule, and ``arrival_diff`` is the
    arrival-time span.
    """
    arrival_second = unix_seconds("arrived_at")
    evading_ips = (
        views.filter(present("user_ip"))
        .groupBy("user_ip")
        .agg(
            *activity_aggregates(),
            (F.max(arrival_second) - F.min(arrival_second)).alias("arrival_diff"),
        )
        .filter(
            ~too_fast(max_rate)
            & (try_divide("number_of_events", "arrival_diff") > max_rate)
        )
        .select(
            "user_ip",
            "number_of_events",
            activity_span_seconds().alias("ts_diff"),
            "arrival_diff",
        )
    )
    return flag_blocklisted(evading_ips, blocklist, balanced=True)


def sweep_thresholds(
    views: DataFrame,
    labels: DataFrame,
    thresholds: Sequence[float] = SWEEP_RATE_THRESHOLDS,
) -> DataFrame:
    """Count the IPs and views flagged at each threshold and evaluate the flags against ``labels``."""
    is_bot = col("is_bot")

    def build_metrics(threshold: float) -> Column:
        is_flagged = too_fast(threshold)
        return struct(
            lit(float(threshold)).alias("threshold"),
            count_if(is_flagged).alias("flagged_ips"),
            coalesce(sum_if(is_flagged, "views"), lit(0)).alias("flagged_views"),
            count_if(is_flagged & is_bot).alias("caught_bots"),
            count_if(is_flagged & ~is_bot).alias("blocked_people"),
            count_if(~is_flagged & is_bot).alias("missed_bots"),
        )

    labelled_totals = aggregate_per_address(views).join(labels, "user_ip", "full")
    return labelled_totals.agg(
        array(*map(build_metrics, thresholds)).alias("all")
    ).select(inline("all"))


def estimate_daily_rate_quantiles(
    views: DataFrame, quantiles: Sequence[float] = RATE_QUANTILES
) -> DataFrame:
    """Estimate quantiles of per-IP rates for each arrival day, with at most 0.025% rank error."""
    quantile_array = lit(list(quantiles))
    return (
        aggregate_per_address(views, to_utc_date("arrived_at").alias("arrival_day"))
        .filter(activity_span_seconds() > 0)
        .groupBy("arrival_day")
        .agg(
            count("*").alias("addresses"),
            percentile_approx(rate(), quantile_array, _QUANTILE_ACCURACY).alias(
                "rates"
            ),
        )
        .select(
            "*",
            explode(map_from_arrays(quantile_array, "rates")).alias("quantile", "rate"),
        )
        .select("arrival_day", "quantile", "addresses", "rate")
    )


def find_daily_heavy_hitters(views: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all IPs with at least ``share`` of an arrival day's views, and none below half of that.

    Fixed-size frequent-items sketches are built in a single pass and merged in two stages. They
    track ``20 / share`` IPs, which keeps the error below ``share / 5``, so a cutoff of
    ``0.75 * share`` satisfies both guarantees.
    """
    max_tracked = int(20 / share)
    top_k = int(2 / share)
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        views.filter(present("user_ip"))
        .select("user_ip", to_utc_date("arrived_at").alias("arrival_day"))
        .withColumn("merger", pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS)))
        .groupBy("arrival_day", "merger")
        .agg(
            count("*").alias("views"),
            expr(f"approx_top_k_accumulate(user_ip, {max_tracked})").alias("sketch"),
        )
        .groupBy("arrival_day")
        .agg(F.sum("views").alias("day_views"), expr(top_k_sql).alias("heaviest"))
        .selectExpr(
            "arrival_day", "inline(heaviest) AS (user_ip, estimated_views)", "day_views"
        )
        .filter(col("estimated_views") >= 0.75 * share * col("day_views"))
    )
