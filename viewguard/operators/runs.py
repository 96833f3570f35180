"""Detect runs of consecutive integer values per key (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, expr, lag, lead, lit, when

from viewguard.functions.clock import floor_to
from viewguard.operators.joins import lookup_join
from viewguard.storage.scratch import materialize

VALUE_BLOCK_SIZE = 65_536


def find_ascending_runs(
    df: DataFrame,
    key: str,
    min_length: int,
    tick_block: int,
    value_block: int = VALUE_BLOCK_SIZE,
) -> DataFrame:
    """Find maximal runs of at least ``min_length`` rows in which the value increments by 1.

    ``df`` has the non-null columns ``key``, ``tick`` and the integer ``value``, and is processed in
    that sort order after deduplication. The result has ``key``, ``first_tick``, ``last_tick``,
    ``first_value`` and ``last_value``.

    Runs are merged in progressively larger scopes: a range of values at one tick, a block of
    ticks, then the whole key. Only the first and last run of a scope can still be extended, so at
    most two of its rows enter the next scope and no task receives all rows of a hot key.
    """
    candidate_keys = materialize(
        _find_candidate_keys(df, key, min_length), "run-candidates"
    )
    df = lookup_join(
        df.select(key, "tick", "value"), candidate_keys, key, "left_semi"
    ).distinct()
    runs = df.select(
        key,
        col("tick").alias("first_tick"),
        col("tick").alias("last_tick"),
        col("value").cast("long").alias("first_value"),
        col("value").cast("long").alias("last_value"),
        lit(True).alias("open_start"),
        lit(True).alias("open_end"),
    )
    merge_scopes = (
        [col("first_tick"), floor_to(col("first_value"), value_block)],
        [floor_to(col("first_tick"), tick_block), lit(0)],
        [lit(0), lit(0)],
    )
    meets_min_length = col("last_value") - col("first_value") + 1 >= min_length
    for scope in merge_scopes:
        runs = _merge_adjacent_runs(runs, key, scope)
        runs = runs.filter(col("open_start") | col("open_end") | meets_min_length)
    return runs.filter(meets_min_length).drop("open_start", "open_end")


def _find_candidate_keys(df: DataFrame, key: str, min_length: int) -> DataFrame:
    """Prefilter to keys that could contain a run, so that most keys need no sorting.

    A run must cover every value of some aligned range half its length.
    """
    width = min((min_length + 1) // 2, 62)
    return (
        df.groupBy(key, floor_to(col("value").cast("long"), width))
        .agg(expr(f"bit_or(shiftleft(1L, int(pmod(value, {width}))))").alias("covered"))
        .filter(bit_count("covered") == width)
        .select(key)
        .distinct()
    )


def _merge_adjacent_runs(
    runs: DataFrame, key: str, scope: Sequence[Column]
) -> DataFrame:
    """Merge contiguous runs within ``scope`` and mark ends that border another run as closed."""
    is_open = col("open_start") | col("open_end")
    # Give each closed run its own window partition to avoid skew on hot keys.
    group_cols = {
        "_open": is_open,
        "_major": when(is_open, scope[0]).otherwise(col("first_tick")),
        "_minor": when(is_open, scope[1]).otherwise(col("first_value")),
    }
    window = Window.partitionBy(key, *group_cols).orderBy("first_tick", "first_value")
    expected_value = lag(when(col("open_end"), col("last_value") + 1)).over(window)
    boundary_flags = {
        "_starts": ~(col("open_start") & col("first_value").eqNullSafe(expected_value)),
        "open_start": col("open_start") & lag("first_tick").over(window).isNull(),
        "open_end": col("open_end") & lead("first_tick").over(window).isNull(),
    }
    return (
        runs.withColumns(group_cols)
        .withColumns(boundary_flags)
        .withColumn("_run", count_if("_starts").over(window))
        .groupBy(key, *group_cols, "_run")
        .agg(
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
            F.min("first_value").alias("first_value"),
            F.max("last_value").alias("last_value"),
            F.max("open_start").alias("open_start"),
            F.max("open_end").alias("open_end"),
        )
        .drop(*group_cols, "_run")
    )
