"""Streaming jobs that count views per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    window,
)

from viewguard.functions.clock import MICROS_PER_SECOND, MINUTE, floor_to
from viewguard.functions.fields import digits_as_int
from viewguard.functions.predicates import present
from viewguard.operators.ordering import top_n_per_group
from viewguard.plans.blocklist.filters import exclude_blocklisted
from viewguard.plans.blocklist.store import BlocklistReader
from viewguard.plans.items.counts import (
    TICK_COUNT_SCHEMA,
    TRAILING_WINDOW_MICROS,
    TRAILING_WINDOW_SECONDS,
    expand_event_time_counts,
    expand_arrival_counts,
    aggregate_views_by_tick,
    with_trailing_count,
)
from viewguard.schemas import ARRIVED_VIEW_SCHEMA, COUNT_ENVELOPE_SCHEMA
from viewguard.sources.envelopes import RECORDS_PER_ENVELOPE, build_count_envelopes
from viewguard.storage.folders import Folder
from viewguard.storage.tables import ROWS_PER_LOG_FILE, AppendLog
from viewguard.streaming.job import (
    FINAL_BATCH_ID,
    ArrivalOrderedJob,
    BatchResult,
    MicroBatch,
    StreamJob,
)


def advance_arrival_counts(
    views: DataFrame, batch: MicroBatch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Update the trailing counts with one micro-batch of views.

    Returns the counts finalized by this batch, the ``instants`` state needed for later counts,
    and the timeline that both are derived from.
    """
    per_tick = aggregate_views_by_tick(
        views, unix_micros("arrived_at"), earlier=batch.memory["instants"]
    )
    timeline = with_trailing_count(per_tick)
    state = timeline.filter(col("tick") >= batch.settled - TRAILING_WINDOW_MICROS).drop(
        "items_count"
    )
    return timeline.filter(batch.settles(col("tick"))), state, timeline


class ArrivalCounter(ArrivalOrderedJob):
    """Appends to ``counts``, for each view, its item's trailing one-minute count by arrival time.

    Each output batch is sorted by arrival time, then by count descending.
    """

    input_schema = "item_id STRING, arrived_at TIMESTAMP"
    memory_schemas = {"instants": TICK_COUNT_SCHEMA}

    def __init__(
        self, spark: SparkSession, path: str, max_disorder_seconds: int = 0
    ) -> None:
        super().__init__(spark, path, max_disorder_seconds)
        self.counts = self._output(
            "counts", "item_id INT, arrived_at TIMESTAMP, items_count BIGINT"
        )

    def advance(self, df: DataFrame, batch: MicroBatch) -> BatchResult:
        counts, state, _ = advance_arrival_counts(df, batch)
        return BatchResult(
            {self.counts: expand_arrival_counts(counts)}, {"instants": state}
        )


class CountPublisher(ArrivalOrderedJob):
    """Like :class:`ArrivalCounter`, but appends to ``envelopes``, the stream that alerters read."""

    input_schema = ArrivalCounter.input_schema
    memory_schemas = ArrivalCounter.memory_schemas

    def __init__(
        self, spark: SparkSession, path: str, max_disorder_seconds: int = 0
    ) -> None:
        super().__init__(spark, path, max_disorder_seconds)
        self.envelopes = AppendLog(
            spark,
            f"{path}/envelopes",
            COUNT_ENVELOPE_SCHEMA,
            rows_per_file=ROWS_PER_LOG_FILE // RECORDS_PER_ENVELOPE,
        )

    def advance(self, df: DataFrame, batch: MicroBatch) -> BatchResult:
        counts, state, timeline = advance_arrival_counts(df, batch)
        envelopes = build_count_envelopes(
            expand_arrival_counts(counts), f"{batch.batch_id:012d}", self.path
        )
        # Sorting scans the counts twice: to sample range partition bounds, then to shuffle.
        return BatchResult(
            {self.envelopes: envelopes}, {"instants": state}, shared=timeline
        )


class EventTimeCounter(ArrivalOrderedJob):
    """Appends to ``counts`` each view's trailing count by event time, once it is final.

    A view that arrives more than ``lateness_seconds`` after its ``ts`` goes to ``late``. Each
    event-time second is finalized based on arrival time. With a watermark on ``ts``, one device
    whose clock is a year ahead would cause all other views to be treated as late.
    """

    input_schema = ARRIVED_VIEW_SCHEMA
    memory_schemas = {"seconds": TICK_COUNT_SCHEMA}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lateness_seconds: int = 5,
        max_disorder_seconds: int = 0,
    ) -> None:
        super().__init__(spark, path, max_disorder_seconds)
        self._lateness = lateness_seconds * MICROS_PER_SECOND
        self.counts = self._output(
            "counts", "item_id INT, ts TIMESTAMP, items_count BIGINT"
        )
        self.late = self._output("late", ARRIVED_VIEW_SCHEMA)

    def advance(self, df: DataFrame, batch: MicroBatch) -> BatchResult:
        is_late = unix_micros("arrived_at") - unix_micros("ts") > self._lateness
        prev_cutoff, cutoff = (
            (watermark - self._lateness) // MICROS_PER_SECOND
            for watermark in (batch.was_settled, batch.settled)
        )
        per_second = aggregate_views_by_tick(
            df.filter(~is_late), unix_seconds("ts"), earlier=batch.memory["seconds"]
        )
        closed = per_second.filter(col("tick") < cutoff)
        finalized = with_trailing_count(closed, TRAILING_WINDOW_SECONDS).filter(
            col("tick") >= prev_cutoff
        )
        return BatchResult(
            {
                self.counts: expand_event_time_counts(finalized),
                self.late: df.filter(is_late),
            },
            {
                "seconds": per_second.filter(
                    col("tick") >= cutoff - TRAILING_WINDOW_SECONDS
                )
            },
        )


class TumblingCounter(StreamJob):
    """Appends to ``counts`` each item's views per tumbling arrival-time window, once it closes."""

    uses_state_store = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: int = 10,
        max_disorder_seconds: int = 0,
    ) -> None:
        super().__init__(spark, path)
        self._interval = window("arrived_at", f"{window_seconds} seconds")
        self._max_disorder_seconds = max_disorder_seconds
        self.counts = self._output(
            "counts", "item_id INT, window_start TIMESTAMP, items_count BIGINT"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        views = stream.select(digits_as_int("item_id").alias("item_id"), "arrived_at")
        return (
            views.filter(present("item_id"))
            .withWatermark("arrived_at", f"{self._max_disorder_seconds} seconds")
            .groupBy(self._interval, "item_id")
            .agg(count("*").alias("items_count"))
            .select("item_id", col("window.start").alias("window_start"), "items_count")
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        if not self.counts.has(FINAL_BATCH_ID):
            self.counts.append(batch_id, df)

    def finish(self) -> None:
        """Flush the windows that are still open from Spark's state store to ``counts``."""
        checkpoint = f"{self.path}/checkpoint"
        if Folder(self.spark, f"{checkpoint}/commits").names():
            state = self.spark.read.format("statestore").load(checkpoint)
            df = state.select("key.item_id", "key.window.start", "value.count")
            self.counts.append(
                FINAL_BATCH_ID, df.toDF("item_id", "window_start", "items_count")
            )


class TrendingItemRanker(ArrivalOrderedJob):
    """Appends to ``rankings`` each sliding window's top items by distinct non-blocklisted IPs.

    A window spans ``slides_per_window`` slides and is ranked when it closes. State has one row per
    slide, item and IP, so row size does not grow with the number of IPs viewing an item.
    """

    input_schema = "item_id STRING, user_ip STRING, arrived_at TIMESTAMP"
    memory_schemas = {
        "slides": "item_id STRING, user_ip STRING, slide BIGINT, views BIGINT"
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        blocklist: BlocklistReader,
        size: int = 5,
        slide_seconds: int = 5 * MINUTE,
        slides_per_window: int = 3,
        max_disorder_seconds: int = 0,
    ) -> None:
        super().__init__(spark, path, max_disorder_seconds)
        self._blocklist = blocklist
        self._size = size
        self._slide = slide_seconds * MICROS_PER_SECOND
        self._length = slides_per_window * self._slide
        self.rankings = self._output(
            "rankings",
            "window_start TIMESTAMP, place INT, item_id STRING, addresses BIGINT, views BIGINT",
        )

    def advance(self, df: DataFrame, batch: MicroBatch) -> BatchResult:
        allowed = exclude_blocklisted(
            df.filter(present("item_id", "user_ip")), self._blocklist()
        )
        arrivals = allowed.select(
            "item_id",
            "user_ip",
            floor_to(unix_micros("arrived_at"), self._slide).alias("slide"),
            lit(1).alias("views"),
        ).unionByName(batch.memory["slides"])

        slide = col("slide")
        total_views = F.sum("views").alias("views")
        starts = array(
            *(slide - offset for offset in range(0, self._length, self._slide))
        )
        item_counts = (
            arrivals.withColumn("start", explode(starts))
            .filter(batch.settles(col("start") + (self._length - 1)))
            .groupBy(timestamp_micros("start").alias("window_start"), "item_id")
            .agg(count_distinct("user_ip").alias("addresses"), total_views)
        )
        order_by = [desc("addresses"), desc("views"), "item_id"]
        pending_views = arrivals.filter(slide + self._length > batch.settled)
        return BatchResult(
            {
                self.rankings: top_n_per_group(
                    item_counts, ["window_start"], order_by, self._size
                )
            },
            {
                "slides": pending_views.groupBy("item_id", "user_ip", "slide").agg(
                    total_views
                )
            },
        )
