"""Graph analysis of IP addresses linked by shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from viewguard.functions.fields import clean_device_id
from viewguard.functions.predicates import present
from viewguard.operators.graphs import (
    connected_components,
    find_nearest_sources,
    propagate_scores,
)
from viewguard.operators.joins import lookup_join
from viewguard.plans.blocklist.filters import flag_blocklisted
from viewguard.storage.scratch import materialize


def device_links(views: DataFrame) -> DataFrame:
    """Return distinct (IP, valid device ID) pairs, materialized so the views are read only once."""
    links = views.select("user_ip", clean_device_id().alias("device_id"))
    return materialize(
        links.filter(present("user_ip", "device_id")).distinct(), "device-links"
    )


def cluster_by_shared_devices(links: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return each linked IP with its cluster ID (the cluster's smallest IP) and cluster counts."""
    # Assign each device to a single IP address so that it is counted once per cluster.
    devices = links.groupBy("device_id").agg(F.min("user_ip").alias("user_ip"))
    members = materialize(
        connected_components(links, "user_ip", "device_id")
        .join(_get_linked_addresses(links, blocklist), "user_ip")
        .join(devices.groupBy("user_ip").count(), "user_ip", "left"),
        "cluster-members",
    )
    clusters = members.groupBy("component").agg(
        F.min("user_ip").alias("cluster_id"),
        count("*").alias("cluster_ips"),
        F.sum("count").alias("cluster_devices"),
        count_if("listed").alias("cluster_blocked_ips"),
    )
    return lookup_join(
        members.select("component", "user_ip"), clusters, "component"
    ).drop("component")


def compute_distance_to_blocklist(links: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the nearest blocklisted IP and hop count for each IP connected to one via devices."""
    sources = _get_linked_addresses(links, blocklist).filter("listed")
    distances = find_nearest_sources(links, "user_ip", "device_id", sources)
    return distances.select(
        "user_ip", "hops", col("source").alias("nearest_blocked_ip")
    )


def propagate_risk(
    links: DataFrame,
    blocklist: DataFrame,
    damping: float = 0.85,
    num_iterations: int = 10,
) -> DataFrame:
    """Compute each linked IP's ``risk`` (0 to 1), propagated from blocklisted IPs through devices.

    Risk is averaged at each step, so a gateway with many legitimate devices keeps a low score.
    """
    addresses = _get_linked_addresses(links, blocklist)
    seeds = addresses.filter("listed").select("user_ip")
    scores = propagate_scores(
        links, "user_ip", "device_id", seeds, damping, num_iterations
    )
    return addresses.join(scores, "user_ip", "left").select(
        "user_ip", "listed", coalesce("score", lit(0.0)).alias("risk")
    )


def _get_linked_addresses(links: DataFrame, blocklist: DataFrame) -> DataFrame:
    return flag_blocklisted(
        links.select("user_ip").distinct(), blocklist, balanced=True
    )
