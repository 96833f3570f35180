"""Exact quantiles of integer values for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from viewguard.functions.clock import floor_to


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    bucket_widths: Sequence[int] = (2**32, 2**16),
) -> DataFrame:
    """Compute each named percentile p per group: the value at rank ceil(p * n / 100) of n values.

    ``histogram`` has one row per non-null key and value, with the value's frequency in
    ``weight_col``. Spark's built-in exact percentile holds all of a group's distinct values in one
    task's memory. This function instead counts progressively narrower buckets, refining only those
    that contain a target rank. With the default widths and 48-bit values, no window partition
    exceeds 65,536 rows. Each width must be a multiple of the next.
    """

    def reaches_rank(count: Column, percentile: int) -> Column:
        return count * 100 >= col("_total") * percentile

    bucket_size = col("_size")
    count_before = col("_before")
    contains_rank = reduce(
        or_,
        (
            reaches_rank(count_before + bucket_size, p) & ~reaches_rank(count_before, p)
            for p in percentiles.values()
        ),
    )
    target_buckets = None
    for parent_width, width in pairwise([None, *bucket_widths, 1]):
        buckets = histogram.groupBy(
            *keys, floor_to(col(value_col), width).alias("_bucket")
        ).agg(F.sum(weight_col).alias("_size"))
        if target_buckets is None:
            window = Window.partitionBy(*keys)
            total = F.sum(bucket_size).over(window)
            buckets = buckets.withColumns({"_before": lit(0), "_total": total})
        else:
            window = Window.partitionBy(*keys, "_outer")
            parents = target_buckets.select(
                *keys, col("_bucket").alias("_outer"), "_before", "_total"
            )
            buckets = buckets.withColumn(
                "_outer", floor_to(col("_bucket"), parent_width)
            )
            buckets = buckets.join(parents, [*keys, "_outer"])
        cumulative_count = count_before + F.sum(bucket_size).over(
            window.orderBy("_bucket")
        )
        target_buckets = buckets.withColumn(
            "_before", cumulative_count - bucket_size
        ).filter(contains_rank)

    return target_buckets.groupBy(*keys).agg(
        *(
            F.min(
                when(
                    reaches_rank(count_before + bucket_size, percentile), col("_bucket")
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
