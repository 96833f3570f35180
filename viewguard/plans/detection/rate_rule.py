"""The rate rule: an IP address is suspicious if it sends more than one view per second.

An IP's *events* are its views with a non-null ``item_id``, including duplicates. Its *span* is the
time from the earliest to the latest ``ts`` of all its views, in whole seconds. The rate is events
divided by span and is undefined for a zero span, so a burst within one second is not flagged.
A rate of exactly one view per second is not flagged either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, unix_seconds

from viewguard.functions.predicates import present

MAX_RATE = 1.0


def activity_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the rule's activity totals from views."""
    return [
        count("*").alias("views"),
        count("item_id").alias("number_of_events"),
        unix_seconds(F.min("ts")).alias("first_second"),
        unix_seconds(F.max("ts")).alias("last_second"),
    ]


# The aggregate function used to merge partial totals for each column.
_MERGE_FUNCTIONS = {
    "views": F.sum,
    "number_of_events": F.sum,
    "first_second": F.min,
    "last_second": F.max,
}


def activity_merge_aggregates() -> list[Column]:
    """Return the expressions that merge partial results of :func:`activity_aggregates`."""
    return [merge_fn(name).alias(name) for name, merge_fn in _MERGE_FUNCTIONS.items()]


def activity_window_aggregates(window: WindowSpec) -> dict[str, Column]:
    """Return expressions that merge each :func:`activity_aggregates` column over ``window``."""
    return {
        name: merge_fn(name).over(window) for name, merge_fn in _MERGE_FUNCTIONS.items()
    }


def activity_span_seconds() -> Column:
    """Return an aggregated row's span in seconds, or null if none of its views has a ``ts``."""
    return col("last_second") - col("first_second")


def rate() -> Column:
    """Return an aggregated row's events per second, or null if its span is zero or null."""
    return try_divide("number_of_events", activity_span_seconds())


def too_fast(max_rate: float | Column = MAX_RATE) -> Column:
    """Return whether an aggregated row's rate exceeds ``max_rate``; never null."""
    return coalesce(rate() > max_rate, lit(False))


def aggregate_per_address(views: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute :func:`activity_aggregates` per non-null IP and any ``group_cols``, such as hour."""
    return (
        views.filter(present("user_ip"))
        .groupBy(*group_cols, "user_ip")
        .agg(*activity_aggregates())
    )


def compute_address_activity(views: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """Compute the event count, span, rate and suspicious flag per IP.

    Null IPs form their own group, which is never flagged.
    """
    totals = views.groupBy("user_ip").agg(*activity_aggregates())
    return totals.select(
        "user_ip",
        "number_of_events",
        activity_span_seconds().alias("ts_diff"),
        rate().alias("events_per_second"),
        (col("user_ip").isNotNull() & too_fast(max_rate)).alias("suspicious"),
    )


def find_high_rate_addresses(views: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """Return each ``user_ip`` whose rate across all of ``views`` exceeds ``max_rate``."""
    return aggregate_per_address(views).filter(too_fast(max_rate)).select("user_ip")
