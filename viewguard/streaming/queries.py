"""Run the streaming jobs to completion on the standard tables in a data directory.

Each function returns its job's stored output. Order-independent jobs stream their source table
directly; the others replay it in order, restarting from the checkpoint for each replay batch.
"""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from viewguard.plans.blocklist.store import Blocklist, BlocklistReader
from viewguard.plans.items.alerts import ALERT_THRESHOLD
from viewguard.plans.loads.run_log import RunLog
from viewguard.schemas import VIEW_FIELDS
from viewguard.sources.tables import load_table, stream_table
from viewguard.sources.text_files import restore_folders
from viewguard.sources.views import parse_views
from viewguard.storage.scratch import new_scratch_path
from viewguard.streaming.addresses import BurstReporter, StreamingRateDetector
from viewguard.streaming.alerting import CooldownAlerter, SurgeAlerter, ViewAlerter
from viewguard.streaming.chains import count_then_alert, publish_then_filter
from viewguard.streaming.counting import (
    ArrivalCounter,
    EventTimeCounter,
    TrendingItemRanker,
    TumblingCounter,
)
from viewguard.streaming.filtering import (
    EnvelopeFilter,
    LiveBlocklistFilter,
    run_abuse_pipeline,
)
from viewguard.streaming.loading import ArrivalLoader
from viewguard.streaming.records import RecordDeduplicator
from viewguard.streaming.replay import replay, replay_files, replay_views
from viewguard.streaming.reporting import DeviceTotalsReporter


def stream_filter_blocked_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view records that pass the blocklist filter, with their forwarded lines."""
    job = EnvelopeFilter(
        spark, new_scratch_path(spark, "filter"), _blocklist(spark, data_dir)
    )
    job.catch_up(stream_table(spark, data_dir, "view_batches"))
    return job.forwarded.read()


def detect_then_stream_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect abusive IPs in raw files, filter the stream, and count remaining views per device type."""
    root, path = posixpath.split(
        restore_folders(load_table(spark, data_dir, "view_lines"))
    )
    blocklist = Blocklist.working_copy(load_table(spark, data_dir, "ip_blocklist"))
    envelopes = stream_table(spark, data_dir, "view_batches")
    return run_abuse_pipeline(
        root, path, envelopes, blocklist, new_scratch_path(spark, "abuse-path")
    )


def publish_then_filter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored views to the filter and return those it forwarded or rejected."""
    views = load_table(spark, data_dir, "item_views")
    path = new_scratch_path(spark, "replayed-views")
    job = publish_then_filter(views, "stored-views", _blocklist(spark, data_dir), path)
    forwarded = job.lines.read().select(lit("forwarded").alias("outcome"), "line")
    rejected = job.quarantine.read().select(lit("rejected"), "data")
    return parse_views(forwarded.union(rejected)).select("outcome", *VIEW_FIELDS)


def stream_live_blocklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views that pass a blocklist that grows while the stream runs."""
    read_puts = partial(load_table, spark, data_dir, "blocklist_puts")
    path = new_scratch_path(spark, "live-filter")
    job = LiveBlocklistFilter(spark, path, _blocklist(spark, data_dir), read_puts)
    replay(load_table(spark, data_dir, "item_views"), unix_micros("arrived_at"), job)
    return job.forwarded.read()


def stream_item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item's trailing one-minute view count for each incoming view."""
    job = ArrivalCounter(spark, new_scratch_path(spark, "view-counts"))
    replay_views(_load_views(spark, data_dir, "item_id"), job)
    return job.counts.read()


def stream_item_trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing counts by event time, dropping views that arrive over five seconds late."""
    job = EventTimeCounter(spark, new_scratch_path(spark, "event-time-counts"))
    replay_views(load_table(spark, data_dir, "item_views"), job)
    return job.counts.read()


def stream_item_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in ten-second tumbling windows, for less output than per-view counts."""
    job = TumblingCounter(spark, new_scratch_path(spark, "tumbling-counts"))
    replay_views(_load_views(spark, data_dir, "item_id"), job)
    return job.counts.read()


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items per 15-minute window by distinct IPs, which one sender cannot inflate."""
    job = TrendingItemRanker(
        spark, new_scratch_path(spark, "trending"), _blocklist(spark, data_dir)
    )
    replay_views(_load_views(spark, data_dir, "item_id", "user_ip"), job)
    return job.rankings.read()


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the outbox of alerts for item counts above the threshold."""
    job = SurgeAlerter(spark, new_scratch_path(spark, "surge-alerts"), threshold)
    job.catch_up(stream_table(spark, data_dir, "count_batches"))
    return job.outbox.read()


def stream_count_then_alert(
    spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the outbox of an alerter that consumes a separate counting job's stored output."""
    path = new_scratch_path(spark, "count-alerts")
    alerter = count_then_alert(_load_views(spark, data_dir, "item_id"), path, threshold)
    return alerter.outbox.read().drop("invocation_id", "record_no")


def stream_views_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts generated from view envelopes in a single streaming query."""
    job = ViewAlerter(
        spark, new_scratch_path(spark, "view-alerts"), _blocklist(spark, data_dir)
    )
    replay(load_table(spark, data_dir, "view_batches"), col("batch_id"), job)
    return job.alerts()


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one alert per item every five minutes, each with its suppressed alert count."""
    job = CooldownAlerter(spark, new_scratch_path(spark, "cooldown"))
    replay_views(_load_views(spark, data_dir, "item_id"), job)
    return job.waits.read()


def stream_detect_and_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs blocked by the streaming rate rule, with block time, rate metrics and dropped views."""
    blocklist = Blocklist(spark, new_scratch_path(spark, "blocklist"))
    job = StreamingRateDetector(
        spark, new_scratch_path(spark, "live-detector"), blocklist
    )
    replay_views(load_table(spark, data_dir, "item_views"), job)
    return job.report()


def stream_ip_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sustained bursts per IP, based on arrival time because senders cannot forge it."""
    job = BurstReporter(spark, new_scratch_path(spark, "bursts"))
    replay_views(_load_views(spark, data_dir, "user_ip", "item_id"), job)
    return job.bursts.read()


def stream_device_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final daily view counts per device type, excluding blocklisted IPs."""
    job = DeviceTotalsReporter(
        spark, new_scratch_path(spark, "device-totals"), _blocklist(spark, data_dir)
    )
    job.catch_up(stream_table(spark, data_dir, "item_views"))
    return job.report.read()


def stream_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the view stream, regardless of how often or how late records are redelivered."""
    job = RecordDeduplicator(spark, new_scratch_path(spark, "distinct-records"))
    job.catch_up(stream_table(spark, data_dir, "view_batches"))
    return job.records.read()


def stream_load_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming request files into the run log and return one completion row per file."""
    run_log = RunLog(spark, new_scratch_path(spark, "run-log"))
    run_log.load("history", load_table(spark, data_dir, "run_log"))
    job = ArrivalLoader(spark, new_scratch_path(spark, "arrivals"), run_log)
    replay_files(load_table(spark, data_dir, "run_requests"), job)
    return job.completions.read()


def _blocklist(spark: SparkSession, data_dir: str) -> BlocklistReader:
    return partial(load_table, spark, data_dir, "ip_blocklist")


def _load_views(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Load views pruned to ``fields`` and ``arrived_at``, since a replay copies its input."""
    return load_table(spark, data_dir, "item_views").select(*fields, "arrived_at")
