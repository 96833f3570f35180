"""Entry points that run the blocklist jobs on the standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewguard.plans.blocklist import filters, history, reports
from viewguard.plans.blocklist.screen import BlocklistScreen
from viewguard.plans.blocklist.store import Blocklist
from viewguard.sources.tables import load_table, load_tables
from viewguard.storage.scratch import new_scratch_path


def blocklist_apply_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored blocklist after upserting the latest put for each IP."""
    blocklist = Blocklist.working_copy(load_table(spark, data_dir, "ip_blocklist"))
    blocklist.apply_puts(load_table(spark, data_dir, "blocklist_puts"))
    return blocklist.read()


def blocklist_publish_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily versions and return them as a new reader sees them after an uncommitted reset."""
    entries, puts = load_tables(spark, data_dir, "ip_blocklist", "blocklist_puts")
    path = new_scratch_path(spark, "blocklist-versions")
    blocklist = Blocklist(spark, path, retention=None)
    blocklist.publish_days(entries, puts)
    blocklist.stage_replacement(entries.limit(0))
    return Blocklist(spark, path).read_all_versions()


def blocklist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP in the views with its blocklist entry, if any."""
    return filters.look_up_addresses(
        *load_tables(spark, data_dir, "item_views", "ip_blocklist")
    )


def unblocked_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views whose IP is not blocklisted, including duplicates and null IPs."""
    return filters.exclude_blocklisted(
        *load_tables(spark, data_dir, "item_views", "ip_blocklist")
    )


def blocklist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each blocklist entry with its validity interval."""
    blocklist, puts = load_tables(spark, data_dir, "ip_blocklist", "blocklist_puts")
    return history.write_history(
        blocklist, puts, new_scratch_path(spark, "blocklist-history")
    )


def blocklist_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blocked traffic per blocklist entry, including inactive entries."""
    return reports.summarise_hits_per_entry(
        *load_tables(spark, data_dir, "ip_blocklist", "item_views")
    )


def views_before_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each newly blocked IP's view count and exposure time before it was blocked."""
    tables = load_tables(
        spark, data_dir, "blocklist_puts", "ip_blocklist", "item_views"
    )
    return reports.compute_exposure_before_block(*tables)


def subnet_abuse_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic and blocked IPs by /8, /16 and /24 subnet to identify ranges to block."""
    return reports.summarise_traffic_per_subnet(
        *load_tables(spark, data_dir, "item_views", "ip_blocklist")
    )


def blocked_device_evasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that evaded a block by switching to another IP."""
    return reports.find_evading_devices(
        *load_tables(spark, data_dir, "item_views", "ip_blocklist")
    )


def approx_blocklist_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the IPs that need an exact lookup, using a persisted Bloom filter of the blocklist."""
    screen = BlocklistScreen(spark, new_scratch_path(spark, "blocklist-screen"))
    screen.rebuild(load_table(spark, data_dir, "ip_blocklist"))
    return screen.screen(load_table(spark, data_dir, "item_views"))
