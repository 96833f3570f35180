"""Rank items by popularity and measure how blocklisted traffic distorts the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from viewguard.functions.clock import HOUR, truncate_timestamp
from viewguard.functions.predicates import present
from viewguard.operators.joins import HotKeys, lookup_join
from viewguard.operators.ordering import top_n_per_group
from viewguard.operators.timelines import with_running_aggregates
from viewguard.plans.blocklist.filters import flag_blocklisted, exclude_blocklisted
from viewguard.plans.loads.descriptions import one_per_item
from viewguard.storage.scratch import materialize


def get_hourly_top_items(
    views: DataFrame, blocklist: DataFrame, descriptions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each event hour's top items in unblocked traffic, with view share and description."""
    valid_views = views.select("item_id", "ts", "user_ip").filter(
        present("item_id", "ts")
    )
    counts = (
        exclude_blocklisted(valid_views, blocklist)
        .groupBy(truncate_timestamp("ts", HOUR).alias("hour_start"), "item_id")
        .agg(count("*").alias("views"))
    )
    hourly_totals = counts.groupBy("hour_start").agg(F.sum("views").alias("hour_views"))
    return (
        top_n_per_group(counts, ["hour_start"], [desc("views"), "item_id"], top_n)
        .join(hourly_totals, "hour_start")
        .join(one_per_item(descriptions), "item_id", "left")
        .withColumn("share", col("views") / col("hour_views"))
        .select("hour_start", "place", "item_id", "views", "share", "description")
    )


def compute_rank_distortion(views: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Compute each item's view count and rank with and without blocklisted traffic.

    Tied items share a rank. Ranks are computed per distinct view count to avoid sorting the items.
    """
    item_totals = materialize(
        flag_blocklisted(
            views.select("item_id", "user_ip").filter(present("item_id")), blocklist
        )
        .groupBy("item_id")
        .agg(
            count("*").alias("all_views"), count_if(~col("listed")).alias("clean_views")
        ),
        "item-totals",
    )
    histogram = (
        item_totals.selectExpr(
            "stack(2, 'raw', -all_views, 'clean', -clean_views) AS (kind, tick)"
        )
        .groupBy("kind", "tick")
        .count()
    )
    cumulative_counts = with_running_aggregates(
        histogram, ["kind"], {"through": (F.sum, col("count"))}, block=65_536
    )

    ranked = item_totals
    for kind, views_col in (("raw", "all_views"), ("clean", "clean_views")):
        rank_lookup = cumulative_counts.filter(col("kind") == kind).select(
            (-col("tick")).alias(views_col),
            (col("through") - col("count") + 1).alias(f"{kind}_rank"),
        )
        ranked = lookup_join(
            ranked, rank_lookup, HotKeys(item_totals, views_col), measure=True
        )
    return ranked.select(
        *item_totals.columns,
        ((col("all_views") - col("clean_views")) / col("all_views")).alias(
            "blocked_share"
        ),
        "raw_rank",
        "clean_rank",
        (col("clean_rank") - col("raw_rank")).alias("places_gained"),
    )
