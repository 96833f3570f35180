"""Graph and similarity analysis of IP addresses that view the same items."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from viewguard.functions.predicates import present
from viewguard.operators.graphs import find_dense_core
from viewguard.operators.joins import HotKeys, lookup_join
from viewguard.operators.similarity import find_similar_sets


def find_inflation_core(
    views: DataFrame, min_views: int = 3, min_items: int = 5, min_addresses: int = 4
) -> DataFrame:
    """Find the dense core of the bipartite IP-item graph, using edges with at least ``min_views``.

    In the core, each IP has at least ``min_items`` items and each item at least ``min_addresses`` IPs.
    """
    edges = (
        views.filter(present("user_ip", "item_id"))
        .groupBy("user_ip", "item_id")
        .agg(count("*").alias("views"))
        .filter(col("views") >= min_views)
    )
    core = find_dense_core(edges, {"user_ip": min_items, "item_id": min_addresses})
    result = core
    for join_key, degree_column in (
        ("user_ip", "core_items"),
        ("item_id", "core_addresses"),
    ):
        degrees = core.groupBy(join_key).agg(count("*").alias(degree_column))
        result = lookup_join(result, degrees, HotKeys(core, join_key))
    return result.select("user_ip", "item_id", "views", "core_items", "core_addresses")


def find_lookalike_pairs(
    views: DataFrame, min_items: int = 10, min_similarity: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Find IP pairs whose viewed item sets have Jaccard similarity of at least ``min_similarity``."""
    viewed_items = views.filter(present("user_ip", "item_id")).select(
        "user_ip", "item_id"
    )
    pairs = find_similar_sets(
        viewed_items.toDF("owner", "element"), min_items, min_similarity
    )
    return pairs.toDF("ip_a", "ip_b", "shared_items", "similarity")
