"""Streaming jobs keyed by IP address: rate rule detection and burst reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_distinct,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from viewguard.functions.clock import MICROS_PER_SECOND, floor_to
from viewguard.functions.predicates import present
from viewguard.operators.joins import PrecountedHotKeys, lookup_join
from viewguard.operators.sessions import (
    events_to_spans,
    build_session_buckets,
    with_session,
)
from viewguard.operators.timelines import BLOCK_SIZE_MICROS
from viewguard.plans.blocklist.store import Blocklist
from viewguard.plans.detection.rate_rule import (
    MAX_RATE,
    activity_window_aggregates,
    activity_aggregates,
    activity_merge_aggregates,
    activity_span_seconds,
    too_fast,
    aggregate_per_address,
)
from viewguard.schemas import ARRIVED_VIEW_SCHEMA
from viewguard.storage.scratch import materialize
from viewguard.storage.tables import KeyedTable
from viewguard.streaming.filtering import filter_views_before_block
from viewguard.streaming.job import ArrivalOrderedJob, BatchResult, MicroBatch

_TOTALS_SCHEMA = """
    user_ip STRING, views BIGINT, number_of_events BIGINT,
    first_second BIGINT, last_second BIGINT, blocked_from BIGINT
"""


class StreamingRateDetector(ArrivalOrderedJob):
    """Blocks an IP at the first arrival time at which its running totals violate the rate rule.

    The IP is added to ``blocklist``, and its metrics at that time are written to ``blocks``. Views
    up to and including that time go to ``forwarded``; later ones are only counted. Each micro-batch
    shuffles and upserts ``totals`` only for the IPs it contains.
    """

    input_schema = ARRIVED_VIEW_SCHEMA
    memory_schemas = {"unsettled": ARRIVED_VIEW_SCHEMA}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        blocklist: Blocklist,
        max_rate: float = MAX_RATE,
        max_disorder_seconds: int = 0,
    ) -> None:
        super().__init__(spark, path, max_disorder_seconds)
        self._blocklist = blocklist
        self._max_rate = max_rate
        self.totals = KeyedTable(spark, f"{path}/totals", _TOTALS_SCHEMA, "user_ip")
        self.forwarded = self._output("forwarded", ARRIVED_VIEW_SCHEMA)
        self.blocks = self._output(
            "blocks",
            "user_ip STRING, blocked_at TIMESTAMP, number_of_events BIGINT, ts_diff BIGINT, "
            "passed_views BIGINT",
        )

    def advance(self, df: DataFrame, batch: MicroBatch) -> BatchResult:
        arrivals = df.unionByName(batch.memory["unsettled"])
        is_final = batch.settles(unix_micros("arrived_at"))
        views = arrivals.filter(is_final)
        # Aggregate the views only once, because every scan of a micro-batch reads all its columns.
        # Count null IPs too, since null may be the most skewed join key.
        per_block = (
            _to_arrival_timeline(views)
            .groupBy("user_ip", "block")
            .agg(*activity_aggregates())
        )
        per_block = materialize(per_block, "block-totals")
        ip_counts = per_block.groupBy("user_ip").agg(F.sum("views").alias("views"))
        totals = self.totals.read(before=batch.batch_id).join(
            ip_counts, "user_ip", "left_semi"
        )
        totals = materialize(totals, "sender-totals")

        self.blocks.append(
            batch.batch_id, self._first_failures(views, per_block, totals)
        )
        newly_blocked = self.blocks.read(batch.batch_id).select(
            "user_ip", (unix_micros("blocked_at") + 1).alias("blocked_from")
        )
        if self.blocks.has(batch.batch_id):
            self._blocklist.put(
                newly_blocked.select(col("user_ip").alias("suspicious_ip"))
            )
        already_blocked = totals.filter(present("blocked_from")).select(
            newly_blocked.columns
        )

        updated_totals = (
            totals.unionByName(
                per_block.filter(present("user_ip")), allowMissingColumns=True
            )
            .unionByName(newly_blocked, allowMissingColumns=True)
            .groupBy("user_ip")
            .agg(
                *activity_merge_aggregates(),
                F.min("blocked_from").alias("blocked_from"),
            )
        )
        self.totals.upsert(updated_totals, version=batch.batch_id)
        hot_keys = PrecountedHotKeys(views, "user_ip", ip_counts, "views")
        return BatchResult(
            {
                self.forwarded: filter_views_before_block(
                    views, already_blocked.union(newly_blocked), hot_keys
                )
            },
            {"unsettled": arrivals.filter(~is_final)},
        )

    def report(self) -> DataFrame:
        """Return each blocked IP with its metrics when blocked and its ``dropped_views`` since."""
        return (
            self.blocks.read()
            .join(self.totals.read().select("user_ip", "views"), "user_ip")
            .withColumn("dropped_views", col("views") - col("passed_views"))
            .drop("views", "passed_views")
        )

    def _first_failures(
        self, views: DataFrame, per_block: DataFrame, totals: DataFrame
    ) -> DataFrame:
        """Return the first rate rule violation in ``views`` for each IP that is not yet blocked.

        Running totals are first computed per time block. An IP's activity span never shrinks, so a
        violation is only possible in a block whose closing event count exceeds the limit for its
        opening span. Only those candidate blocks are then evaluated per arrival time.
        """
        combined = per_block.filter(present("user_ip")).unionByName(
            totals, allowMissingColumns=True
        )
        by_block = Window.partitionBy("user_ip").orderBy(asc_nulls_first("block"))
        preceding_blocks = by_block.rowsBetween(Window.unboundedPreceding, -1)
        is_candidate = (
            col("events_at_end") / greatest(activity_span_seconds(), lit(1))
            > self._max_rate
        )
        start_totals = materialize(
            combined.withColumns(
                {
                    "events_at_end": F.sum("number_of_events").over(by_block),
                    "blocked_from": F.min("blocked_from").over(by_block),
                    **activity_window_aggregates(preceding_blocks),
                }
            ).filter(present("block") & ~present("blocked_from") & is_candidate),
            "suspect-blocks",
        )

        views = _to_arrival_timeline(views)
        hot_keys = PrecountedHotKeys(views, ["user_ip", "block"], per_block, "views")
        candidates = lookup_join(
            views, start_totals.select(hot_keys.keys), hot_keys, "left_semi"
        )
        by_arrival = Window.partitionBy("user_ip", "block").orderBy(
            asc_nulls_first("tick")
        )
        # Running totals never decrease, so min() gives their values at the first violation.
        return (
            aggregate_per_address(candidates, col("block"), col("tick"))
            .unionByName(start_totals, allowMissingColumns=True)
            .withColumns(activity_window_aggregates(by_arrival))
            .filter(present("tick") & too_fast(self._max_rate))
            .groupBy("user_ip")
            .agg(
                timestamp_micros(F.min("tick")).alias("blocked_at"),
                F.min("number_of_events").alias("number_of_events"),
                F.min(activity_span_seconds()).alias("ts_diff"),
                F.min("views").alias("passed_views"),
            )
        )


def _to_arrival_timeline(views: DataFrame) -> DataFrame:
    """Select the rate rule's input columns, plus each view's arrival ``tick`` and ``block``."""
    tick = unix_micros("arrived_at")
    block = floor_to(tick, BLOCK_SIZE_MICROS)
    return views.select(
        "user_ip", "item_id", "ts", tick.alias("tick"), block.alias("block")
    )


class BurstReporter(ArrivalOrderedJob):
    """Sessionizes each IP's views by arrival time and appends closed sessions to ``bursts``.

    A session needs at least ``min_views`` views to be reported. State holds only open sessions,
    with one row per item, so idle IPs use no state and an unbounded session does not accumulate
    in a single row or task.
    """

    input_schema = "user_ip STRING, item_id STRING, arrived_at TIMESTAMP"
    memory_schemas = {
        "open": "user_ip STRING, item_id STRING, first_tick BIGINT, last_tick BIGINT, views BIGINT"
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = 10,
        min_views: int = 20,
        max_disorder_seconds: int = 0,
    ) -> None:
        super().__init__(spark, path, max_disorder_seconds)
        self._gap = gap_seconds * MICROS_PER_SECOND
        self._min_views = min_views
        self.bursts = self._output(
            "bursts",
            "user_ip STRING, started_at TIMESTAMP, ended_at TIMESTAMP, views BIGINT, "
            "distinct_items BIGINT",
        )

    def advance(self, df: DataFrame, batch: MicroBatch) -> BatchResult:
        spans = (
            events_to_spans(df.filter(present("user_ip")), unix_micros("arrived_at"))
            .drop("arrived_at")
            .withColumn("views", lit(1))
            .unionByName(batch.memory["open"])
        )
        total_views = F.sum("views").alias("views")
        by_session = Window.partitionBy("user_ip", "session_start")
        session_flags = {
            "is_open": F.max("last_tick").over(by_session) + self._gap >= batch.settled,
            "is_long": F.sum("views").over(by_session) >= self._min_views,
        }
        buckets = materialize(
            build_session_buckets(spans, ["user_ip"], self._gap, total_views)
            .withColumns(session_flags)
            .filter("is_open OR is_long"),
            "burst-cells",
        )

        closed_spans = with_session(
            spans, buckets.filter("NOT is_open"), ["user_ip"], self._gap
        )
        started_at = timestamp_micros("session_start").alias("started_at")
        bursts = closed_spans.groupBy("user_ip", started_at).agg(
            timestamp_micros(F.max("last_tick")).alias("ended_at"),
            total_views,
            count_distinct("item_id").alias("distinct_items"),
        )

        # Merge finalized buckets; keep those that can still receive views separate.
        pending_bucket = when(col("last_tick") >= batch.settled, col("cell"))
        open_spans = (
            with_session(spans, buckets.filter("is_open"), ["user_ip"], self._gap)
            .groupBy("user_ip", "item_id", "session_start", pending_bucket)
            .agg(F.max("last_tick").alias("last_tick"), total_views)
            .withColumnRenamed("session_start", "first_tick")
        )
        return BatchResult({self.bursts: bursts}, {"open": open_spans})
