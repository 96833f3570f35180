"""Reports on blocklist hits, coverage gaps and candidates for blocking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from viewguard.functions.aggregates import sum_if
from viewguard.functions.clock import MICROS_PER_SECOND, floor_div, to_utc_date
from viewguard.functions.fields import ipv4_network, is_ipv4, clean_device_id
from viewguard.functions.predicates import present
from viewguard.operators.joins import HotKeys, lookup_join
from viewguard.operators.timelines import BLOCK_SIZE_MICROS, with_running_aggregates
from viewguard.plans.blocklist.filters import (
    flag_blocklisted,
    keep_blocklisted,
    exclude_blocklisted,
)
from viewguard.storage.scratch import materialize


def summarise_hits_per_entry(blocklist: DataFrame, views: DataFrame) -> DataFrame:
    """Summarise blocked traffic per entry. Entries with no hits get zero counts and null times."""
    hits = (
        keep_blocklisted(views.select("user_ip", "item_id", "arrived_at"), blocklist)
        .groupBy(col("user_ip").alias("suspicious_ip"))
        .agg(
            count("*").alias("hits"),
            count_distinct("item_id").alias("distinct_items"),
            count_distinct(to_utc_date("arrived_at")).alias("active_days"),
            F.min("arrived_at").alias("first_hit_at"),
            F.max("arrived_at").alias("last_hit_at"),
        )
    )
    entries = blocklist.select("suspicious_ip", "name")
    return entries.join(hits, "suspicious_ip", "left").fillna(0)


def compute_exposure_before_block(
    puts: DataFrame, blocklist: DataFrame, views: DataFrame
) -> DataFrame:
    """Count each newly blocked IP's views allowed before its first put and blocked from then on.

    ``exposure_seconds`` is the time from the first allowed view to that put, or null if no views
    were allowed.
    """
    newly_blocked_ips = (
        puts.filter(present("suspicious_ip"))
        .groupBy("suspicious_ip")
        .agg(F.min("put_at").alias("blocked_at"))
        .join(blocklist, "suspicious_ip", "left_anti")
    )
    arrivals = views.select(col("user_ip").alias("suspicious_ip"), "arrived_at")
    lead_micros = unix_micros("blocked_at") - unix_micros("arrived_at")
    exposure = (
        lookup_join(arrivals, newly_blocked_ips, "suspicious_ip", measure=True)
        .groupBy("suspicious_ip")
        .agg(
            count_if(lead_micros > 0).alias("passed_views"),
            count_if(lead_micros <= 0).alias("stopped_views"),
            floor_div(
                F.max(when(lead_micros > 0, lead_micros)), MICROS_PER_SECOND
            ).alias("exposure_seconds"),
        )
    )
    return newly_blocked_ips.join(exposure, "suspicious_ip", "left").fillna(
        0, ["passed_views", "stopped_views"]
    )


def summarise_traffic_per_subnet(
    views: DataFrame, blocklist: DataFrame, prefix_lengths: Sequence[int] = (8, 16, 24)
) -> DataFrame:
    """Return total and blocked counts of addresses and views per IPv4 subnet."""
    views_per_ip = (
        views.filter(is_ipv4()).groupBy("user_ip").agg(count("*").alias("views"))
    )
    networks = [
        struct(
            lit(bits).alias("prefix_length"),
            ipv4_network("user_ip", bits).alias("network"),
        )
        for bits in prefix_lengths
    ]
    return (
        flag_blocklisted(views_per_ip, blocklist, balanced=True)
        .select(inline(array(*networks)), "views", "listed")
        .groupBy("prefix_length", "network")
        .agg(
            count("*").alias("addresses"),
            F.sum("views").alias("views"),
            count_if("listed").alias("blocked_addresses"),
            sum_if(col("listed"), "views").alias("blocked_views"),
        )
    )


def find_evading_devices(views: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Find devices seen on a blocklisted IP that later appeared on an unlisted IP.

    Returns one row per device and new IP. ``blocked_ip`` and ``blocked_seen_at`` describe the
    device's last blocked view strictly before its first evading view from that IP.
    """
    device_views = views.select(
        clean_device_id().alias("device_id"),
        "user_ip",
        unix_micros("arrived_at").alias("tick"),
    ).filter(present("device_id", "user_ip"))
    blocked_views = materialize(
        keep_blocklisted(device_views, blocklist)
        .groupBy("device_id", "tick")
        .agg(F.min("user_ip").alias("blocked_ip")),
        "blocked-sightings",
    )
    first_blocked = blocked_views.groupBy("device_id").agg(
        F.min("tick").alias("first_blocked")
    )
    post_block_activity = (
        lookup_join(device_views, first_blocked, "device_id", measure=True)
        .filter(col("tick") > col("first_blocked"))
        .groupBy("device_id", "user_ip")
        .agg(count("*").alias("evading_views"), F.min("tick").alias("tick"))
    )
    evasions = materialize(
        exclude_blocklisted(post_block_activity, blocklist), "evasions"
    )

    hot_keys = HotKeys(evasions, ["device_id", "tick"])
    timeline = (
        blocked_views.unionByName(
            evasions.select(hot_keys.keys), allowMissingColumns=True
        )
        .groupBy(hot_keys.keys)
        .agg(F.min("blocked_ip").alias("blocked_ip"))
    )
    blocked_event = when(col("blocked_ip").isNotNull(), struct("tick", "blocked_ip"))
    last_blocked_agg = {"last_blocked": (F.max, blocked_event)}
    as_of = with_running_aggregates(
        timeline,
        ["device_id"],
        last_blocked_agg,
        BLOCK_SIZE_MICROS,
        include_current=False,
    )
    return lookup_join(evasions, as_of, hot_keys).select(
        "device_id",
        "user_ip",
        "evading_views",
        timestamp_micros("tick").alias("first_evasion_at"),
        "last_blocked.blocked_ip",
        timestamp_micros("last_blocked.tick").alias("blocked_seen_at"),
    )
