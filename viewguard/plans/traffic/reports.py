"""Aggregate traffic reports by device type, day and arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping,
    lit,
    octet_length,
    posexplode,
    unix_micros,
    unix_seconds,
    when,
)

from viewguard.functions.aggregates import sum_if
from viewguard.functions.clock import HOUR, floor_div, truncate_timestamp, to_utc_date
from viewguard.functions.fields import clean_device_id
from viewguard.functions.predicates import present
from viewguard.operators.quantiles import exact_percentiles
from viewguard.schemas import VIEW_FIELDS
from viewguard.sources.envelopes import explode_view_records
from viewguard.sources.views import read_view_files
from viewguard.storage.scratch import materialize

SQL_VIEW_NAME = "views_view"
LATE_AFTER_MS = 5000


def register_view_files(spark: SparkSession, input_dir: str) -> None:
    """Register the JSON Lines files under ``input_dir`` as the temp view ``views_view``."""
    read_view_files(spark, input_dir).select(*VIEW_FIELDS).createOrReplaceTempView(
        SQL_VIEW_NAME
    )


def build_device_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the files under ``input_dir`` and count views per raw ``device_type`` value."""
    register_view_files(spark, input_dir)
    return spark.sql(
        f"SELECT device_type, count(*) AS views FROM {SQL_VIEW_NAME} GROUP BY device_type"
    )


def build_audience_rollup(views: DataFrame) -> DataFrame:
    """Count views and exact distinct IPs, devices and items by day and device type, with subtotals.

    Three distinct counts over a cube would expand each view into sixteen rows. Instead, the three
    columns are unpivoted and deduplicated first, so only distinct values are expanded across the
    four grouping sets.
    """
    value_counts = (
        views.select(
            to_utc_date("ts").alias("view_day"),
            "device_type",
            posexplode(array("user_ip", clean_device_id(), "item_id")).alias(
                "column", "value"
            ),
        )
        .groupBy("view_day", "device_type", "column", "value")
        .count()
    )
    level = lit(["day_device", "day", "device", "total"])[
        2 * grouping("view_day") + grouping("device_type")
    ]
    grouping_sets = (["view_day", "device_type"], ["view_day"], ["device_type"], [])
    level_counts = value_counts.groupingSets(
        [[*keys, "column", "value"] for keys in grouping_sets],
        *grouping_sets[0],
        "column",
        "value",
    ).agg(level.alias("level"), F.sum("count").alias("count"))
    distinct_counts = [
        count(when(col("column") == index, col("value"))).alias(name)
        for index, name in enumerate(("addresses", "devices", "distinct_items"))
    ]
    return level_counts.groupBy("level", "view_day", "device_type").agg(
        sum_if(col("column") == 0, "count").alias("views"), *distinct_counts
    )


def compute_hourly_delays(
    views: DataFrame, late_after_ms: int = LATE_AFTER_MS
) -> DataFrame:
    """Summarise the ``ts`` to ``arrived_at`` delay per arrival hour, with exact percentiles."""
    delay_ms = floor_div(unix_micros("arrived_at") - unix_micros("ts"), 1000)
    histogram = materialize(
        views.groupBy(
            truncate_timestamp("arrived_at", HOUR).alias("hour_start"),
            delay_ms.alias("delay"),
        ).count(),
        "delay-histogram",
    )
    delay = col("delay")
    hourly_stats = histogram.groupBy("hour_start").agg(
        F.sum("count").alias("views"),
        sum_if(delay.isNull(), "count").alias("untimed_views"),
        sum_if(delay < 0, "count").alias("early_views"),
        sum_if(delay > late_after_ms, "count").alias("late_views"),
        F.max(delay).alias("max_ms"),
    )
    non_null_delays = histogram.filter(present("delay"))
    percentiles = exact_percentiles(
        non_null_delays,
        ["hour_start"],
        "delay",
        "count",
        {"median_ms": 50, "p99_ms": 99},
    )
    return hourly_stats.join(percentiles, "hour_start", "left").select(
        *hourly_stats.columns[:-1], "median_ms", "p99_ms", "max_ms"
    )


def compute_partition_key_load(envelopes: DataFrame) -> DataFrame:
    """Compute total and peak per-second record counts and encoded bytes for each partition key.

    A stream routes all records for a key to one shard, so the peaks identify hot keys that need
    splitting. Redeliveries add load to the consumer, not the shard, and are counted separately.
    """
    records = (
        explode_view_records(envelopes)
        .filter(present("sequence_number", "arrived_at"))
        .groupBy("partition_key", "sequence_number")
        .agg(
            F.min(unix_seconds("arrived_at")).alias("second"),
            coalesce(F.max(octet_length("data")), lit(0)).alias("bytes"),
            (count("*") - 1).alias("redeliveries"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("bytes", "redeliveries")]
    load_per_second = records.groupBy("partition_key", "second").agg(
        count("*").alias("records"), *sum_exprs
    )
    return load_per_second.groupBy("partition_key").agg(
        F.sum("records").alias("records"),
        *sum_exprs,
        F.max("records").alias("peak_records_per_second"),
        F.max("bytes").alias("peak_bytes_per_second"),
    )
