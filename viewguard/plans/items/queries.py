"""Entry points for the item jobs, which read the standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewguard.plans.items import alerts, counts, popularity, reach, related, surges
from viewguard.plans.items.alerts import ALERT_THRESHOLD
from viewguard.sources.tables import load_table, load_tables
from viewguard.storage.scratch import new_scratch_path
from viewguard.storage.tables import SnapshotTable


def item_trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored view, count its item's views in the preceding minute of event time."""
    return counts.event_time_counts(load_table(spark, data_dir, "item_views"))


def item_counts_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the count stream's output from stored views as a sorted log with row numbers."""
    return counts.build_numbered_count_log(load_table(spark, data_dir, "item_views"))


def alert_messages(
    spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Rebuild alerts from the stored views, to backfill an outbox after an outage."""
    return alerts.build_view_alerts(
        load_table(spark, data_dir, "item_views"), threshold
    )


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each threshold would have raised, with and without blocklist filtering."""
    return alerts.backtest_thresholds(
        *load_tables(spark, data_dir, "item_views", "ip_blocklist")
    )


def item_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each item's alert threshold from its history and backtest it on the latest day."""
    views = load_table(spark, data_dir, "item_views")
    return alerts.calibrate_thresholds(
        views, new_scratch_path(spark, "item-thresholds")
    )


def surge_episodes(
    spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Group per-view alerts into episodes with a start time, end time and peak count."""
    return surges.group_alerts_into_episodes(
        load_table(spark, data_dir, "item_views"), threshold
    )


def surge_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each item's peak minute came from many IPs, one IP or blocklisted IPs."""
    return surges.attribute_peaks(
        *load_tables(spark, data_dir, "item_views", "ip_blocklist")
    )


def item_surge_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes far above an item's trailing-hour baseline, so steady traffic is not flagged."""
    return surges.find_minutes_above_baseline(load_table(spark, data_dir, "item_views"))


def top_items_described(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's ten most viewed items in unblocked traffic, with their descriptions."""
    tables = load_tables(
        spark, data_dir, "item_views", "ip_blocklist", "item_descriptions"
    )
    return popularity.get_hourly_top_items(*tables)


def item_rank_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much blocklisted traffic inflates each item's view count and popularity rank."""
    return popularity.compute_rank_distortion(
        *load_tables(spark, data_dir, "item_views", "ip_blocklist")
    )


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IPs per item, daily and overall, from stored daily sketches."""
    path = new_scratch_path(spark, "reach-sketches")
    sketch_table = SnapshotTable(
        spark, path, reach.SKETCH_SCHEMA, partition_by=["arrival_day"]
    )
    sketch_table.replace(
        reach.build_daily_sketches(load_table(spark, data_dir, "item_views"))
    )
    return reach.estimate_reach(sketch_table.read())


def also_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's ten most similar items by audience overlap in unblocked traffic."""
    return related.find_related_items(
        *load_tables(spark, data_dir, "item_views", "ip_blocklist")
    )
