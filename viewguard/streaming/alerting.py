"""Streaming alert jobs. Each writes to an ``outbox`` that ``AlertSender`` can deliver from."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from viewguard.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, floor_div
from viewguard.functions.predicates import present
from viewguard.operators.joins import lookup_join
from viewguard.operators.throttle import throttle
from viewguard.operators.timelines import with_trailing_sums
from viewguard.plans.blocklist.filters import exclude_blocklisted
from viewguard.plans.blocklist.store import BlocklistReader
from viewguard.plans.items.alerts import (
    ALERT_THRESHOLD,
    filter_above_threshold,
    with_alert_text,
)
from viewguard.plans.items.counts import (
    TICK_COUNT_SCHEMA,
    TRAILING_WINDOW_MICROS,
    filter_numeric_item_views,
)
from viewguard.sources.envelopes import decode_count_records, decode_view_records
from viewguard.storage.scratch import cached, materialize
from viewguard.storage.tables import BucketedLog
from viewguard.streaming.counting import advance_arrival_counts
from viewguard.streaming.filtering import REJECTED_RECORD_SCHEMA
from viewguard.streaming.job import (
    ArrivalOrderedJob,
    BatchResult,
    MicroBatch,
    StreamJob,
)
from viewguard.streaming.records import ROCKSDB_STATE_SETTINGS, dedupe_records

log = logging.getLogger(__name__)

_ALERT_TEXT_SCHEMA = "subject STRING, message STRING"


class SurgeAlerter(StreamJob):
    """Decodes item-count envelopes and raises one alert per valid record above the threshold.

    Invalid records do not fail the job: they are logged, written to ``invalid`` and skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, threshold: int = ALERT_THRESHOLD
    ) -> None:
        super().__init__(spark, path)
        self._threshold = threshold
        record_ddl = "invocation_id STRING, record_no INT"
        self.outbox = self._output(
            "outbox",
            f"{record_ddl}, item_id INT, items_count INT, {_ALERT_TEXT_SCHEMA}",
        )
        self.invalid = self._output("invalid", f"{record_ddl}, data STRING")

    def process(self, df: DataFrame, batch_id: int) -> None:
        is_valid = present("item_id", "items_count")
        with cached(
            decode_count_records(df).drop("record_id", "retry_hint")
        ) as records:
            alerts = with_alert_text(
                filter_above_threshold(records.filter(is_valid), self._threshold)
            )
            _, num_invalid = self._append(
                batch_id, {self.outbox: alerts, self.invalid: records.filter(~is_valid)}
            )
        if num_invalid:
            log.warning(
                "batch %d: skipped %d invalid count records", batch_id, num_invalid
            )


class ViewAlerter(StreamJob):
    """End-to-end streaming job for view envelopes: deduplicate, decode, filter, count and alert.

    Records are deduplicated by sequence number, keeping the first. Records without a sequence
    number, an arrival time, a parseable payload or an IP go to ``quarantine``.

    Late records are always accepted, and nothing is buffered. A record is written to ``outbox``
    once, as soon as its count exceeds the threshold. If late records increase that count, the new
    value is written to ``corrections``; :meth:`alerts` merges the two. Counted records are stored
    in arrival-time buckets of ``bucket_seconds``, and each micro-batch reads only its own and
    adjacent buckets.
    """

    output_mode = "update"
    uses_state_store = True
    query_settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        blocklist: BlocklistReader,
        threshold: int = ALERT_THRESHOLD,
        bucket_seconds: int = HOUR,
    ) -> None:
        super().__init__(spark, path)
        self._blocklist = blocklist
        self._threshold = threshold
        self._bucket = max(bucket_seconds * MICROS_PER_SECOND, TRAILING_WINDOW_MICROS)
        id_ddl = "sequence_number STRING, item_id INT"
        self._counted = BucketedLog(
            spark, f"{path}/counted", f"{id_ddl}, tick BIGINT, load BIGINT"
        )
        alert_ddl = f"{id_ddl}, arrived_at TIMESTAMP, items_count BIGINT"
        self.outbox = self._output("outbox", f"{alert_ddl}, {_ALERT_TEXT_SCHEMA}")
        self.corrections = self._output(
            "corrections", "sequence_number STRING, items_count BIGINT"
        )
        self.quarantine = self._output("quarantine", REJECTED_RECORD_SCHEMA)

    def alerts(self) -> DataFrame:
        """Return the outbox with the latest count corrections applied."""
        latest = self.corrections.read().groupBy("sequence_number")
        latest = latest.agg(F.max("items_count").alias("corrected"))
        joined = self.outbox.read().join(latest, "sequence_number", "left")
        current_count = coalesce("corrected", "items_count")
        return joined.withColumn("items_count", current_count).drop("corrected")

    def plan(self, stream: DataFrame) -> DataFrame:
        status = (
            when(col("sequence_number").isNull(), "no_sequence_number")
            .when(col("arrived_at").isNull(), "no_arrival_time")
            .otherwise(col("status"))
        )
        records = decode_view_records(stream).select(
            "batch_id",
            "record_no",
            "sequence_number",
            "item_id",
            "user_ip",
            "arrived_at",
            status.alias("status"),
            when(status != "ok", col("data")).alias("data"),
        )
        return dedupe_records(records, ["sequence_number"])

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_id, df.filter("status != 'ok'"))
        tick = unix_micros("arrived_at")
        views = exclude_blocklisted(
            filter_numeric_item_views(df.filter("status = 'ok'")), self._blocklist()
        )
        log_cols = {
            "tick": tick,
            "bucket": floor_div(tick, self._bucket),
            "load": lit(batch_id),
        }
        buckets = self._counted.append(batch_id, views.withColumns(log_cols))
        records = self._counted.read(
            bucket + offset for bucket in buckets for offset in (-1, 0, 1)
        )
        updated = materialize(
            self._recount(records, col("load") == batch_id), "recounted"
        )
        alerts = with_alert_text(updated.filter("NOT alerted"))
        self._append(
            batch_id, {self.outbox: alerts, self.corrections: updated.filter("alerted")}
        )

    def _recount(self, records: DataFrame, is_new: Column) -> DataFrame:
        """Return the records above the threshold whose trailing window contains a new record.

        The ``alerted`` column flags those that have already raised an alert.
        """
        item_ids = records.filter(is_new).select("item_id").distinct()
        per_tick = records.groupBy("item_id", "tick").agg(
            count("*").alias("views"), count_if(~is_new).alias("old_views")
        )
        sum_cols = {"items_count": "views", "old_count": "old_views"}
        counts = with_trailing_sums(
            per_tick.join(item_ids, "item_id", "left_semi"),
            ["item_id"],
            sum_cols,
            TRAILING_WINDOW_MICROS,
        )
        increased = filter_above_threshold(counts, self._threshold).filter(
            "items_count > old_count"
        )
        already_alerted = ~is_new & (col("old_count") > self._threshold)
        return lookup_join(
            records, increased, ["item_id", "tick"], measure=True
        ).withColumns(
            {"arrived_at": timestamp_micros("tick"), "alerted": already_alerted}
        )


class CooldownAlerter(ArrivalOrderedJob):
    """Alerts on trailing counts, throttled to one alert per item every ``wait_seconds``.

    An alert is written to ``outbox`` immediately. When its cooldown expires, it is also written to
    ``waits``, with the number of alerts suppressed for that item in ``held_back``. Suppressed
    alerts do not extend the cooldown.
    """

    input_schema = "item_id STRING, arrived_at TIMESTAMP"
    memory_schemas = {
        "instants": TICK_COUNT_SCHEMA,
        "waiting": f"{TICK_COUNT_SCHEMA}, items_count BIGINT",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int = ALERT_THRESHOLD,
        wait_seconds: int = 5 * MINUTE,
        max_disorder_seconds: int = 0,
    ) -> None:
        super().__init__(spark, path, max_disorder_seconds)
        self._threshold = threshold
        self._wait = wait_seconds * MICROS_PER_SECOND
        alert_ddl = "item_id INT, sent_at TIMESTAMP, items_count BIGINT"
        self.outbox = self._output("outbox", f"{alert_ddl}, {_ALERT_TEXT_SCHEMA}")
        self.waits = self._output("waits", f"{alert_ddl}, held_back BIGINT")

    def advance(self, df: DataFrame, batch: MicroBatch) -> BatchResult:
        counts, state, _ = advance_arrival_counts(df, batch)
        # An alert still in cooldown is restored as its item's earliest alert, so it passes the
        # throttle again and its cooldown carries over.
        alerts = filter_above_threshold(counts, self._threshold).unionByName(
            batch.memory["waiting"]
        )
        sent = materialize(
            throttle(alerts, "item_id", "views", self._wait), "sent-alerts"
        )
        sent = sent.withColumns(
            {"sent_at": timestamp_micros("tick"), "held_back": col("views") - 1}
        )
        is_expired = col("tick") + self._wait <= batch.settled
        new_alerts = with_alert_text(sent.filter(batch.settles(col("tick"))))
        return BatchResult(
            {self.outbox: new_alerts, self.waits: sent.filter(is_expired)},
            {"instants": state, "waiting": sent.filter(~is_expired)},
        )
