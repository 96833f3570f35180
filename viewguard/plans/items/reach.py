"""Estimate distinct IP addresses per item from mergeable daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from viewguard.functions.clock import to_utc_date
from viewguard.functions.predicates import present

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, and a standard error of 1.2%.
REGISTER_BITS = 13

SKETCH_SCHEMA = "item_id STRING, views BIGINT, addresses BINARY, arrival_day DATE"


def build_daily_sketches(views: DataFrame) -> DataFrame:
    """Compute the exact ``views`` count and an ``addresses`` sketch per item and arrival day."""
    # Hash the IP first: sketches ignore empty strings, which must count as an address here.
    ip_hash = when(col("user_ip").isNotNull(), xxhash64("user_ip"))
    return (
        views.filter(present("item_id"))
        .groupBy("item_id", to_utc_date("arrived_at").alias("arrival_day"))
        .agg(
            count("*").alias("views"),
            hll_sketch_agg(ip_hash, REGISTER_BITS).alias("addresses"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each item's daily and overall ``reach``; ``arrival_day`` is null on overall rows."""
    merged_sketches = sketches.groupBy("item_id").agg(
        F.sum("views").alias("views"), hll_union_agg("addresses").alias("addresses")
    )
    return sketches.unionByName(merged_sketches, allowMissingColumns=True).select(
        "item_id",
        "arrival_day",
        "views",
        hll_sketch_estimate("addresses").alias("reach"),
    )
