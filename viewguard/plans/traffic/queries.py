"""Traffic jobs that run on the standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewguard.operators.partitions import spread
from viewguard.plans.traffic import publishing, quality, reports
from viewguard.plans.traffic.archive import (
    HourlyArchive,
    ViewCompactor,
    purge_blocklisted,
)
from viewguard.schemas import VIEW_FIELDS
from viewguard.sources.envelopes import decode_view_records
from viewguard.sources.tables import load_table
from viewguard.sources.text_files import restore_files, restore_folders
from viewguard.sources.views import read_view_files
from viewguard.storage.scratch import new_scratch_path


def raw_file_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw view files as the detector does; a malformed line becomes an all-null row."""
    raw_dir = restore_folders(load_table(spark, data_dir, "view_lines"))
    return read_view_files(spark, raw_dir).select(*VIEW_FIELDS)


def views_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per device type, leaving the raw files registered as temp view ``views_view``."""
    return reports.build_device_report(
        spark, restore_folders(load_table(spark, data_dir, "view_lines"))
    )


def device_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact audience sizes per day and device type, with subtotals and a grand total."""
    return reports.build_audience_rollup(load_table(spark, data_dir, "item_views"))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per hour, to help choose watermarks for event-time jobs."""
    return reports.compute_hourly_delays(load_table(spark, data_dir, "item_views"))


def partition_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view stream load per partition key, to identify hot shards."""
    return reports.compute_partition_key_load(
        load_table(spark, data_dir, "view_batches")
    )


def decode_view_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived view envelopes into typed views with stream metadata and a status."""
    metadata_cols = (
        "batch_id",
        "record_no",
        "partition_key",
        "sequence_number",
        "arrived_at",
        "status",
    )
    records = decode_view_records(load_table(spark, data_dir, "view_batches"))
    return records.select(*metadata_cols, *VIEW_FIELDS)


def decode_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived count envelopes into typed item counts, deduplicating retried records."""
    return quality.deduplicate_count_retries(
        load_table(spark, data_dir, "count_batches")
    )


def dedupe_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate views that were sent more than once."""
    return quality.deduplicate_views(load_table(spark, data_dir, "item_views"))


def view_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, malformed, incomplete and duplicate lines in each raw file."""
    return quality.summarise_file_quality(_load_view_lines(spark, data_dir))


def profile_view_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile incoming fields and JSON types to detect drift that a fixed schema would hide."""
    return quality.profile_json_fields(_load_view_lines(spark, data_dir))


def reconcile_stream_and_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find views that are missing or duplicated in either the stream or the raw files."""
    return quality.reconcile(
        load_table(spark, data_dir, "view_batches"), _load_view_lines(spark, data_dir)
    )


def publish_keyed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored views as keyed JSON records, then read them back from the feed."""
    views = load_table(spark, data_dir, "item_views")
    feed = publishing.publish_views(
        views, new_scratch_path(spark, "view-feed"), "item_views"
    )
    return publishing.with_payload_fields(feed.read())


def compact_view_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw view files into a typed table partitioned by event date."""
    compactor = ViewCompactor(spark, new_scratch_path(spark, "compacted-views"))
    compactor.compact(restore_files(load_table(spark, data_dir, "view_lines")))
    return compactor.table.read()


def purge_blocked_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive views by hour, purge those from blocklisted IPs, and return hourly statistics."""
    archive = HourlyArchive(spark, new_scratch_path(spark, "hourly-archive"))
    archive.replace_hours(load_table(spark, data_dir, "item_views"))
    return purge_blocklisted(archive, load_table(spark, data_dir, "ip_blocklist"))


def _load_view_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load_table(spark, data_dir, "view_lines"), "file_path", "line_no")
