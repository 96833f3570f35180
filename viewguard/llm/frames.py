"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from viewguard.storage.scratch import materialize


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to data with a hot key.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle.
    Grouping by a struct prevents the join from reusing this aggregation's partitioning.
    """
    grouped = df.groupBy(struct(key).alias("_group")).agg(*aggregates)
    return grouped.select("_group.*", *grouped.columns[1:])


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a compact key that distinguishes rows by content, even with null or duplicate IDs."""
    hashes = [xxhash64(col_name) for col_name in content_cols]
    return struct(col(id_col).alias("id"), xxhash64(*hashes).alias("content"))


def anti_join_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column DataFrame ``excluded_keys``.

    The keys are materialized first so that Spark knows their size and can broadcast a small key
    set instead of shuffling ``df``.
    """
    temp_col = "_" * (1 + max(map(len, df.columns)))
    return df.join(
        materialize(excluded_keys.toDF(temp_col), "rejected"),
        key == col(temp_col),
        "left_anti",
    )
