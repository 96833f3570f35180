"""Trailing counts: for each view, the number of views of that item in the preceding minute.

A view is counted if its ``item_id`` contains only digits and fits in an INT, to which it is cast.
The window is inclusive at both ends, so an item's views with the same timestamp share a count.
Views are pre-aggregated into *tick counts*, one row per item and integer timestamp (``tick``) with
its number of ``views``, to limit skew from hot items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from viewguard.functions.clock import MICROS_PER_SECOND
from viewguard.functions.fields import digits_as_int
from viewguard.functions.predicates import present
from viewguard.operators.ordering import with_row_number, repeat_rows
from viewguard.operators.timelines import with_trailing_sums

TRAILING_WINDOW_SECONDS = 60
TRAILING_WINDOW_MICROS = TRAILING_WINDOW_SECONDS * MICROS_PER_SECOND

TICK_COUNT_SCHEMA = "item_id INT, tick BIGINT, views BIGINT"


def filter_numeric_item_views(views: DataFrame) -> DataFrame:
    """Keep the views with a numeric ``item_id`` and cast that column to INT."""
    return views.withColumn("item_id", digits_as_int("item_id")).filter(
        "item_id IS NOT NULL"
    )


def aggregate_views_by_tick(
    views: DataFrame,
    tick: Column,
    *extra_aggs: Column,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Count views per numeric ``item_id`` and non-null ``tick``, with any extra aggregates.

    Streaming callers pass the tick counts from their state as ``earlier`` to have them merged in.
    """
    df = filter_numeric_item_views(views).withColumns({"tick": tick, "views": lit(1)})
    df = df.filter(present("tick"))
    if earlier is not None:
        df = df.unionByName(earlier, allowMissingColumns=True)
    return df.groupBy("item_id", "tick").agg(F.sum("views").alias("views"), *extra_aggs)


def with_trailing_count(
    tick_counts: DataFrame, window_size: int = TRAILING_WINDOW_MICROS
) -> DataFrame:
    """Add the trailing ``items_count``. ``window_size`` must be in the same unit as ``tick``."""
    return with_trailing_sums(
        tick_counts, ["item_id"], {"items_count": "views"}, window_size
    ).drop("block")


def compute_arrival_counts(views: DataFrame) -> DataFrame:
    """Compute the trailing ``items_count`` per item and arrival time in microseconds."""
    return with_trailing_count(
        aggregate_views_by_tick(views, unix_micros("arrived_at"))
    )


def expand_arrival_counts(counts: DataFrame) -> DataFrame:
    """Expand counts to one row per view, sorted by arrival time, count descending, then item."""
    df = counts.select(
        "item_id", timestamp_micros("tick").alias("arrived_at"), "items_count", "views"
    )
    return repeat_rows(
        df, "views", order_by=["arrived_at", desc("items_count"), "item_id"]
    )


def expand_event_time_counts(counts: DataFrame) -> DataFrame:
    """Expand counts keyed by event time in whole seconds to one row per view."""
    df = counts.select(
        "item_id", timestamp_seconds("tick").alias("ts"), "items_count", "views"
    )
    return repeat_rows(df, "views")


def event_time_counts(views: DataFrame) -> DataFrame:
    """Compute each view's trailing count by event time, floored to seconds.

    Views with a null ``ts`` are dropped. Late-arriving views are counted in full.
    """
    tick_counts = aggregate_views_by_tick(views, unix_seconds("ts"))
    return expand_event_time_counts(
        with_trailing_count(tick_counts, TRAILING_WINDOW_SECONDS)
    )


def build_numbered_count_log(views: DataFrame) -> DataFrame:
    """Rebuild the count stream's output for these views, with row numbers starting at 1."""
    return with_row_number(
        expand_arrival_counts(compute_arrival_counts(views)), "row_no"
    )
