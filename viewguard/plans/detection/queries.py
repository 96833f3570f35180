"""Entry points for the detection jobs, which read the standard tables in a data directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from viewguard.plans.blocklist.store import Blocklist
from viewguard.plans.detection import behaviour, calibration, rate_rule
from viewguard.plans.detection.detector import DailyDetector, detect_and_block
from viewguard.plans.detection.rate_rule import MAX_RATE
from viewguard.sources.tables import load_table, load_tables
from viewguard.sources.text_files import restore_folders
from viewguard.storage.scratch import new_scratch_path


def detect_and_block_ips(
    spark: SparkSession, data_dir: str, max_rate: float = MAX_RATE
) -> DataFrame:
    """Block IPs that exceed ``max_rate`` in the raw view files and return the updated blocklist."""
    root, path = posixpath.split(
        restore_folders(load_table(spark, data_dir, "view_lines"))
    )
    blocklist = Blocklist.working_copy(load_table(spark, data_dir, "ip_blocklist"))
    detect_and_block(spark, root, path, blocklist, max_rate)
    return blocklist.read().select("suspicious_ip", "name")


def suspicious_ips(
    spark: SparkSession, data_dir: str, max_rate: float = MAX_RATE
) -> DataFrame:
    """Return the IPs the rate rule flags in the stored views, without blocking them (dry run)."""
    return rate_rule.find_high_rate_addresses(
        load_table(spark, data_dir, "item_views"), max_rate
    )


def ip_activity(
    spark: SparkSession, data_dir: str, max_rate: float = MAX_RATE
) -> DataFrame:
    """Return each IP's suspicious flag with the event count, time span and rate behind it."""
    return rate_rule.compute_address_activity(
        load_table(spark, data_dir, "item_views"), max_rate
    )


def incremental_ip_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rate rule to the full history, updating per-IP totals one day at a time."""
    detector = DailyDetector(spark, new_scratch_path(spark, "address-totals"))
    detector.catch_up(load_table(spark, data_dir, "item_views"))
    return detector.verdicts()


def detect_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views that the blocklist and the rate rule would filter out, per device type."""
    return calibration.summarise_filter_impact(
        *load_tables(spark, data_dir, "item_views", "ip_blocklist")
    )


def hourly_ip_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which an IP exceeded the rate limit, even if its overall rate is low."""
    return calibration.find_flagged_hours(
        *load_tables(spark, data_dir, "item_views", "ip_blocklist")
    )


def clock_evading_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-rate IPs that evade the rate rule only because of their reported timestamps."""
    return calibration.find_clock_evading_addresses(
        *load_tables(spark, data_dir, "item_views", "ip_blocklist")
    )


def rate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detected bots, missed bots and false positives at several rate thresholds."""
    return calibration.sweep_thresholds(
        *load_tables(spark, data_dir, "item_views", "ip_labels")
    )


def approx_ip_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of per-IP rates, for comparison with the threshold."""
    return calibration.estimate_daily_rate_quantiles(
        load_table(spark, data_dir, "item_views")
    )


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter IPs using a fixed-size sketch."""
    return calibration.find_daily_heavy_hitters(
        load_table(spark, data_dir, "item_views")
    )


def ip_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each IP's peak minute, to expose bursts that its average rate hides."""
    return behaviour.compute_peak_rates(load_table(spark, data_dir, "item_views"))


def ip_timing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the intervals between each IP's views, to help detect low-rate bots."""
    return behaviour.compute_timing_profile(load_table(spark, data_dir, "item_views"))


def catalog_walk_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scrapers that enumerate ten or more consecutive item IDs."""
    return behaviour.find_catalog_walks(load_table(spark, data_dir, "item_views"))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize views by IP and device, to isolate an abusive device behind a shared IP."""
    return behaviour.sessionize_views(load_table(spark, data_dir, "item_views"))
