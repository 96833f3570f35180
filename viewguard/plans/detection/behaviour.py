"""Per-IP behavioural signals that the overall view rate does not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    max_by,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from viewguard.functions.clock import HOUR, MINUTE, truncate_timestamp
from viewguard.functions.fields import digits_as_int
from viewguard.functions.predicates import present
from viewguard.operators.runs import find_ascending_runs
from viewguard.operators.sessions import (
    events_to_spans,
    build_session_buckets,
    with_session,
)
from viewguard.operators.timelines import BLOCK_SIZE_MICROS, with_trailing_sums
from viewguard.plans.detection.rate_rule import MAX_RATE, too_fast
from viewguard.storage.scratch import materialize


def compute_peak_rates(
    views: DataFrame, window_seconds: int = MINUTE, max_rate: float = MAX_RATE
) -> DataFrame:
    """Return each IP's peak view count over a sliding event-time window.

    ``peak_end`` is the end of the earliest window that reaches the peak.
    """
    timeline = (
        views.filter(present("user_ip", "item_id", "ts"))
        .groupBy("user_ip", unix_seconds("ts").alias("tick"))
        .agg(count("*").alias("views"))
    )
    trailing_counts = with_trailing_sums(
        timeline, ["user_ip"], {"recent": "views"}, reach=window_seconds - 1
    )
    peak = F.max(struct("recent", (-col("tick")).alias("earliness")))
    return (
        trailing_counts.groupBy("user_ip")
        .agg(F.sum("views").alias("views"), peak.alias("peak"))
        .select(
            "user_ip",
            "views",
            col("peak.recent").alias("peak_views"),
            timestamp_seconds(-col("peak.earliness")).alias("peak_end"),
            (col("peak.recent") > max_rate * window_seconds).alias("bursting"),
        )
    )


def compute_timing_profile(views: DataFrame) -> DataFrame:
    """Compute statistics on the gaps, in whole seconds, between each IP's consecutive views.

    The statistics are derived from a gap histogram. An IP's gaps sum to its activity span, so there
    are at most sqrt(2 * span) distinct values, about 8,000 for a year. Each IP's histogram
    therefore fits in a single window partition.
    """
    gap, frequency = col("gap"), col("times")
    ip_window = Window.partitionBy("user_ip")
    ranked = _build_gap_histogram(views).withColumns(
        {
            "rank": F.sum(frequency).over(ip_window.orderBy("gap")),
            "total": F.sum(frequency).over(ip_window),
            "mean": F.sum(gap * frequency).over(ip_window)
            / F.sum(frequency).over(ip_window),
        }
    )
    return ranked.groupBy("user_ip").agg(
        F.sum(frequency).alias("gaps"),
        F.max("mean").alias("mean_gap"),
        sqrt(F.sum((gap - col("mean")) ** 2 * frequency) / F.sum(frequency)).alias(
            "stddev_gap"
        ),
        F.min(when(2 * col("rank") >= col("total"), gap)).alias("median_gap"),
        max_by(gap, struct(frequency, -gap)).alias("common_gap"),
        (F.max(frequency) / F.sum(frequency)).alias("common_gap_share"),
    )


def find_catalog_walks(views: DataFrame, min_length: int = 10) -> DataFrame:
    """Find runs in which an IP enumerates consecutive item IDs, regardless of its view rate."""
    item_events = views.select(
        "user_ip",
        unix_micros("ts").alias("tick"),
        digits_as_int("item_id").alias("value"),
    ).filter(present("user_ip", "tick", "value"))
    runs = find_ascending_runs(item_events, "user_ip", min_length, BLOCK_SIZE_MICROS)
    return runs.select(
        "user_ip",
        timestamp_micros("first_tick").alias("start_ts"),
        col("first_value").cast("int").alias("first_item"),
        timestamp_micros("last_tick").alias("end_ts"),
        (col("last_value") - col("first_value") + 1).alias("run_length"),
    )


def sessionize_views(
    views: DataFrame, gap_seconds: int = 30 * MINUTE, max_rate: float = MAX_RATE
) -> DataFrame:
    """Group views into sessions by IP and device, and apply the rate rule to each session."""
    visitor_keys = ["user_ip", "device_id"]
    valid_views = views.select(*visitor_keys, "item_id", "ts").filter(
        present("user_ip", "ts")
    )
    spans = events_to_spans(
        valid_views.fillna("NULL", "device_id"), unix_seconds("ts")
    ).drop("ts")
    return (
        with_session(
            spans,
            build_session_buckets(spans, visitor_keys, gap_seconds),
            visitor_keys,
            gap_seconds,
        )
        .groupBy(*visitor_keys, "session_start")
        .agg(
            F.min("first_tick").alias("first_second"),
            F.max("last_tick").alias("last_second"),
            count("*").alias("views"),
            count("item_id").alias("number_of_events"),
            count_distinct("item_id").alias("distinct_items"),
        )
        .select(
            *visitor_keys,
            timestamp_seconds("first_second").alias("start_ts"),
            timestamp_seconds("last_second").alias("end_ts"),
            "views",
            "distinct_items",
            too_fast(max_rate).alias("too_fast"),
        )
    )


def _build_gap_histogram(views: DataFrame) -> DataFrame:
    """Return the frequency (``times``) of each ``gap`` between consecutive views, per IP.

    Views are pre-aggregated to distinct seconds per hour, at most 3,600 even for a hot IP. Gaps
    between hours are computed from only the first and last active second of each hour.
    """
    hourly_activity = (
        views.filter(present("user_ip", "ts"))
        .groupBy("user_ip", truncate_timestamp("ts", HOUR))
        .agg(
            sort_array(collect_set(unix_seconds("ts"))).alias("seconds"),
            count("*").alias("views"),
        )
    )
    hourly_activity = materialize(
        hourly_activity.select("user_ip", "seconds", "views"), "active-seconds"
    )
    same_second_gaps = hourly_activity.selectExpr(
        "user_ip", "0L AS gap", "views - size(seconds) AS times"
    )
    same_hour_gaps = hourly_activity.selectExpr(
        "*", "posexplode(seconds) AS (index, second)"
    ).selectExpr("user_ip", "second - get(seconds, index - 1)", "1L")
    cross_hour_gaps = hourly_activity.selectExpr(
        "user_ip", "array_min(seconds) AS first", "array_max(seconds) AS last"
    ).selectExpr(
        "user_ip", "first - lag(last) OVER (PARTITION BY user_ip ORDER BY first)", "1L"
    )
    return (
        same_second_gaps.union(same_hour_gaps)
        .union(cross_hour_gaps)
        .filter("gap IS NOT NULL AND times > 0")
        .groupBy("user_ip", "gap")
        .agg(F.sum("times").alias("times"))
    )
