"""Coordinated-traffic detection jobs that run on the standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewguard.plans.rings import devices, items
from viewguard.sources.tables import load_table, load_tables


def ip_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IPs by shared devices, so a client that rotates IPs is treated as one actor."""
    views, blocklist = load_tables(spark, data_dir, "item_views", "ip_blocklist")
    return devices.cluster_by_shared_devices(devices.device_links(views), blocklist)


def blocklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of shared-device hops from each IP to the nearest blocklisted IP."""
    views, blocklist = load_tables(spark, data_dir, "item_views", "ip_blocklist")
    return devices.compute_distance_to_blocklist(devices.device_links(views), blocklist)


def ip_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk over shared devices, so IPs closely linked to the blocklist score high."""
    views, blocklist = load_tables(spark, data_dir, "item_views", "ip_blocklist")
    return devices.propagate_risk(devices.device_links(views), blocklist)


def view_inflation_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of IPs that repeatedly view the same items, a sign of view inflation."""
    return items.find_inflation_core(load_table(spark, data_dir, "item_views"))


def lookalike_ip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP pairs with near-identical item sets, a sign of one script on many machines."""
    return items.find_lookalike_pairs(load_table(spark, data_dir, "item_views"))
