"""Forecast hourly views per item as a baseline for detecting surges.

Most items have too few views to estimate their own hourly seasonality. Each item therefore uses the
site-wide seasonality, scaled to its own level, as a prior that is updated with its own counts for
each hour (a gamma-Poisson estimate). Recent days are weighted more heavily, and past surges are
clipped so that they do not inflate the baseline.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    try_divide,
    try_element_at,
    unix_seconds,
    when,
)

from viewguard.functions.aggregates import sum_if
from viewguard.functions.clock import HOUR, floor_div
from viewguard.plans.items.alerts import get_latest_day_start
from viewguard.plans.items.counts import aggregate_views_by_tick
from viewguard.storage.scratch import materialize

log = logging.getLogger(__name__)

HOURS_PER_DAY = 24
# A day's weight relative to the day after it.
DAILY_DECAY = 0.9
# Prior strength: the hourly view count at which item data and site-wide seasonality weigh equally.
PRIOR_VIEWS = 20.0
# Hourly views above this multiple of the item's typical views, plus a margin, count as a surge.
SURGE_FACTOR = 3
SURGE_MARGIN = 10
# A view count that an item reaches in this many hours of the day is considered typical.
SUSTAINED_HOURS = 6
# Some item surges every day, so clipped views are redistributed to all items, up to this factor.
MAX_UPLIFT = 1.2
# Weights for neighbouring hours that halve the noise variance while preserving smooth curves.
SMOOTHING_KERNEL = {-2: -1 / 16, -1: 4 / 16, 0: 10 / 16, 1: 4 / 16, 2: -1 / 16}


@dataclass(frozen=True)
class ForecastErrors:
    """Root mean squared errors on the test day; None if nothing was forecast."""

    model: float | None
    day_before: float | None


def forecast_latest_day(views: DataFrame) -> DataFrame:
    """Forecast all 24 hours of the latest arrival day for each item with earlier views.

    ``expected_views`` is fitted on earlier days only. ``actual_views`` and ``views_day_before`` are
    included for evaluation.
    """
    day_start = get_latest_day_start(views)
    hour_offset = floor_div(unix_seconds("arrived_at") - day_start, HOUR)
    slot_stats = materialize(
        _aggregate_by_hour_of_day(aggregate_views_by_tick(views, hour_offset)),
        "item-hours",
    )
    seasonality, daily_scale = map(lit, _compute_hourly_seasonality(slot_stats))

    counts = struct("history", "actual_views", "views_day_before")
    items = slot_stats.groupBy("item_id").agg(
        F.sum("history").alias("level"),
        F.min("first_hour").alias("since"),
        map_from_entries(collect_list(struct("slot", counts))).alias("by_slot"),
    )

    def get_slot_views(field: str, slot: Column) -> Column:
        return coalesce(try_element_at("by_slot", slot)[field], lit(0))

    def estimate_views(slot: Column) -> Column:
        prior_mean = col("level") * seasonality[slot]
        adjustment = (PRIOR_VIEWS + get_slot_views("history", slot)) / (
            PRIOR_VIEWS + prior_mean
        )
        return prior_mean * adjustment * daily_scale[slot]

    hours_of_day = sequence(lit(0), lit(HOURS_PER_DAY - 1))
    slot = col("slot")
    smoothed = sum(
        weight * col("estimates")[(slot + HOURS_PER_DAY + offset) % HOURS_PER_DAY]
        for offset, weight in SMOOTHING_KERNEL.items()
    )
    return (
        items.filter("since < 0")
        .withColumn("estimates", transform(hours_of_day, estimate_views))
        .withColumn("slot", explode(hours_of_day))
        .select(
            "item_id",
            timestamp_seconds(slot.cast("long") * HOUR + day_start).alias("hour_start"),
            get_slot_views("actual_views", slot).alias("actual_views"),
            F.round(greatest(smoothed, lit(0.0)), 9).alias("expected_views"),
            get_slot_views("views_day_before", slot).alias("views_day_before"),
        )
    )


def _aggregate_by_hour_of_day(hourly_views: DataFrame) -> DataFrame:
    """Compute the weighted ``history``, excluding ``surge``, per item and hour of day (``slot``).

    Ticks in ``hourly_views`` are offsets from the start of the test day, so past ones are negative.
    """
    tick = col("tick")
    views = col("views")
    is_history = col("tick") < 0
    weight = when(
        is_history, F.pow(lit(DAILY_DECAY), floor_div(-1 - tick, HOURS_PER_DAY))
    ).otherwise(0.0)
    past_views = when(is_history, views).otherwise(0)
    slot_stats = hourly_views.groupBy(
        "item_id", pmod(tick, lit(HOURS_PER_DAY)).cast("int").alias("slot")
    ).agg(
        F.sum(weight * views).alias("history"),
        F.max(struct(past_views.alias("views"), weight.alias("weight"))).alias("peak"),
        try_divide(
            F.sum(past_views) - F.max(past_views), count_if(is_history) - 1
        ).alias("on_other_days"),
        sum_if(~is_history, "views").alias("actual_views"),
        sum_if(tick.between(-HOURS_PER_DAY, -1), "views").alias("views_day_before"),
        F.min(tick).alias("first_hour"),
    )
    peaks = sort_array(
        collect_list("peak.views").over(Window.partitionBy("item_id")), False
    )
    typical_views = greatest("on_other_days", get(peaks, SUSTAINED_HOURS - 1), lit(0))
    excess = greatest(
        col("peak.views") - SURGE_FACTOR * typical_views - SURGE_MARGIN, lit(0)
    )
    with_surge = slot_stats.withColumn("surge", col("peak.weight") * excess)
    return with_surge.withColumn("history", col("history") - col("surge")).drop("peak")


def _compute_hourly_seasonality(
    slot_stats: DataFrame,
) -> tuple[list[float], list[float]]:
    """Return each hour's share of all history and the factor that scales its history to one day."""
    rows = (
        slot_stats.filter("first_hour < 0")
        .groupBy("slot")
        .agg(
            F.sum("history").alias("views"),
            F.sum("surge").alias("surge"),
            F.min("first_hour").alias("since"),
        )
        .collect()
    )
    views_by_slot = {row.slot: row.views for row in rows}
    total = math.fsum(views_by_slot.values()) or 1.0
    uplift = min(MAX_UPLIFT, 1 + math.fsum(row.surge for row in rows) / total)
    first_hour = min((row.since for row in rows), default=-HOURS_PER_DAY)
    day_counts = [
        max(1, (slot - first_hour) // HOURS_PER_DAY) for slot in range(HOURS_PER_DAY)
    ]
    return (
        [views_by_slot.get(slot, 0.0) / total for slot in range(HOURS_PER_DAY)],
        [
            uplift * (1 - DAILY_DECAY) / (1 - DAILY_DECAY**num_days)
            for num_days in day_counts
        ],
    )


def evaluate_forecast(forecast: DataFrame) -> ForecastErrors:
    """Log and return the RMSE of the model and of a naive previous-day baseline."""
    errors = ForecastErrors(
        *forecast.selectExpr(
            "sqrt(avg(pow(expected_views - actual_views, 2)))",
            "sqrt(avg(pow(views_day_before - actual_views, 2)))",
        ).first()
    )
    log.info(
        "test day error: %s, against %s by the day before",
        errors.model,
        errors.day_before,
    )
    return errors
