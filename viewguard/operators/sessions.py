"""Gap-based sessionization that sorts each key's time buckets instead of its events.

Each time bucket (the ``cell`` column) is as wide as the maximum gap, so its events always share a
session. Events are therefore pre-aggregated per bucket, and the window runs only over a key's
buckets. Their number is bounded by the time range, not by the key's event volume.

The input consists of *spans*: rows with ``first_tick`` and ``last_tick`` that are known to lie
within one session. A single event is a span whose start and end are equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from viewguard.functions.clock import floor_to
from viewguard.operators.joins import lookup_join


def events_to_spans(events: DataFrame, tick: Column) -> DataFrame:
    """Convert events to zero-length spans."""
    return events.withColumns({"first_tick": tick, "last_tick": tick})


def build_session_buckets(
    spans: DataFrame, keys: Sequence[str], max_gap: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate to one span per key and time bucket, with ``agg_exprs`` and ``session_start``.

    A session continues while consecutive events are at most ``max_gap`` ticks apart.
    """
    buckets = spans.groupBy(*keys, _time_bucket(max_gap)).agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        *agg_exprs,
    )
    window = Window.partitionBy(*keys).orderBy("cell")
    continues_session = col("first_tick") - lag("last_tick").over(window) <= max_gap
    new_session_start = when(continues_session, lit(None)).otherwise(col("first_tick"))
    return buckets.withColumn("session_start", F.max(new_session_start).over(window))


def with_session(
    spans: DataFrame, buckets: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``cell`` and ``session_start`` to each span, dropping spans with no matching bucket."""
    join_keys = [*keys, "cell"]
    session_starts = buckets.select(*join_keys, "session_start")
    return lookup_join(
        spans.select("*", _time_bucket(max_gap)), session_starts, join_keys
    )


def _time_bucket(max_gap: int) -> Column:
    return floor_to(col("last_tick"), max_gap).alias("cell")
