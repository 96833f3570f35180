"""Skew-safe ordered window computations that split each key's rows into time blocks.

A *timeline* has key columns, a non-null integer time column ``tick`` and one row per key and tick,
so callers must pre-aggregate events. Windows are partitioned by key and *block*, a fixed-size range
of ticks. Partition size is therefore bounded by the block size, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, explode, lit, sequence

from viewguard.functions.clock import MICROS_PER_SECOND, MINUTE, floor_to

# Block size for microsecond timelines. At millisecond resolution, a block has at most 600,000 rows.
BLOCK_SIZE_MICROS = 10 * MINUTE * MICROS_PER_SECOND

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input expression.
AggregateSpec = tuple[Callable[[str], Column], Column]


def with_trailing_sums(
    timeline: DataFrame,
    keys: Sequence[str],
    sum_columns: Mapping[str, str],
    reach: int,
    block: int | None = None,
) -> DataFrame:
    """Add trailing sums over the inclusive range from ``tick - reach`` to ``tick``.

    ``sum_columns`` maps each output column to its input column. Rows near the end of a block are
    replicated into the next block to cover its lookback. Each sum is the difference of two running
    sums, which takes constant time per row, whereas Spark recomputes a sliding frame for every row.
    The result keeps the ``block`` column, so another window over the same blocks needs no shuffle.
    """
    block = block or 10 * (reach + 1)
    if block < reach:
        raise ValueError("a block must be at least as long as the reach")
    tick = col("tick")
    target_blocks = sequence(
        floor_to(tick, block), floor_to(tick + reach, block), lit(block)
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("tick")
    running_window = block_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = block_window.rangeBetween(Window.unboundedPreceding, -reach - 1)
    trailing_sums = {
        name: F.sum(column).over(running_window)
        - coalesce(F.sum(column).over(expired_window), lit(0))
        for name, column in sum_columns.items()
    }
    return (
        timeline.withColumn("block", explode(target_blocks))
        .withColumns(trailing_sums)
        .filter(tick >= col("block"))
    )


def with_running_aggregates(
    timeline: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, AggregateSpec],
    block: int,
    include_current: bool = True,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add running sums, minima or maxima per key. The result is null for an empty frame.

    Partial aggregates are computed per block and accumulated per key. The aggregate of all
    preceding blocks is then prepended to each block's window as a seed row. Rows with the same tick
    are ordered by ``tie_break``.
    """
    input_exprs = {name: expr for name, (_, expr) in aggregates.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    bucketed = timeline.withColumns(
        {"_block": floor_to(col("tick"), block), **input_exprs}
    )

    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed.groupBy(*keys, "_block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(prior_blocks_window) for name, expr in agg_exprs.items()}
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first("tick"), *tie_break)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter(col("tick").isNotNull())
        .drop("_block")
    )
