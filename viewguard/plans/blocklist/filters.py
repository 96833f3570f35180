"""Filters and lookups that match rows against the blocklist on ``user_ip``.

IP addresses must match exactly, and a null address never matches. The blocklist grows with
traffic, so it is broadcast only while Spark estimates that it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from viewguard.functions.predicates import present
from viewguard.operators.joins import lookup_join


def exclude_blocklisted(df: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the rows whose IP is not blocklisted, preserving the input columns."""
    return lookup_join(
        df, _select_blocklisted_ips(blocklist), "user_ip", "left_anti"
    ).select(df.columns)


def keep_blocklisted(df: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the rows whose IP is blocklisted, preserving the input columns."""
    return lookup_join(
        df, _select_blocklisted_ips(blocklist), "user_ip", "left_semi"
    ).select(df.columns)


def flag_blocklisted(
    df: DataFrame, blocklist: DataFrame, balanced: bool = False
) -> DataFrame:
    """Add a non-null ``listed`` column indicating whether each row's IP is blocklisted.

    Set ``balanced`` if the input cannot be skewed by IP, for example after aggregating by IP. This
    skips the hot key detection pass.
    """
    listed_ips = _select_blocklisted_ips(blocklist).withColumn("listed", lit(True))
    if balanced:
        joined = df.join(listed_ips, "user_ip", "left")
    else:
        joined = lookup_join(df, listed_ips, "user_ip", "left")
    return joined.select(*df.columns, col("listed").isNotNull().alias("listed"))


def look_up_addresses(views: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return each distinct non-null IP with a ``found`` flag and its blocklist entry's ``name``."""
    distinct_ips = views.select("user_ip").filter(present("user_ip")).distinct()
    return distinct_ips.join(
        blocklist, col("user_ip") == col("suspicious_ip"), "left"
    ).select("user_ip", col("suspicious_ip").isNotNull().alias("found"), "name")


def _select_blocklisted_ips(blocklist: DataFrame) -> DataFrame:
    return blocklist.select(col("suspicious_ip").alias("user_ip"))
