"""Per-key rate limiting: emit an event, then suppress that key's events for a fixed interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from viewguard.functions.clock import floor_to
from viewguard.operators.joins import HotKeys, lookup_join
from viewguard.storage.scratch import materialize, materialize_with_count

MAX_ROWS_PER_SCAN = 50_000
INTERVALS_PER_BLOCK = 8


def throttle(
    events: DataFrame,
    key: str,
    weight_col: str,
    interval: int,
    max_scan_rows: int = MAX_ROWS_PER_SCAN,
) -> DataFrame:
    """Emit each key's first row, then each row at least ``interval`` ticks after the last emitted.

    An emitted row's ``weight_col`` becomes the total weight of itself and the rows it suppressed.

    Whether a row is emitted depends on all earlier rows. Keys with up to ``max_scan_rows`` rows are
    scanned sequentially in one expression. Larger keys use pointer jumping, which gives the same
    result without collecting their rows in one task.
    """
    events, num_rows = materialize_with_count(events, "throttle-input")
    if num_rows <= max_scan_rows:
        return _throttle_by_sequential_scan(events, key, weight_col, interval)
    key_counts = events.groupBy(key).count()
    large_keys, num_large_keys = materialize_with_count(
        key_counts.filter(col("count") > max_scan_rows), "busy-keys"
    )
    if not num_large_keys:
        return _throttle_by_sequential_scan(events, key, weight_col, interval)
    hot_keys = HotKeys(events, key)
    scan_result = _throttle_by_sequential_scan(
        lookup_join(events, large_keys, hot_keys, "left_anti"),
        key,
        weight_col,
        interval,
    )
    return scan_result.union(
        _throttle_by_pointer_jumping(
            lookup_join(events, large_keys, hot_keys, "left_semi"),
            key,
            weight_col,
            interval,
        )
    )


def _throttle_by_sequential_scan(
    events: DataFrame, key: str, weight_col: str, interval: int
) -> DataFrame:
    def make_state(finalized: Column, last: Column) -> Column:
        return struct(finalized.alias("done"), last.alias("last"))

    def get_emitted_rows(acc: Column) -> Column:
        return concat(acc["done"], array(acc["last"]))

    def merge_row(acc: Column, row: Column) -> Column:
        last = acc["last"]
        suppressed_state = make_state(
            acc["done"], last.withField(weight_col, last[weight_col] + row[weight_col])
        )
        interval_elapsed = row["tick"] >= last["tick"] + interval
        return when(interval_elapsed, make_state(get_emitted_rows(acc), row)).otherwise(
            suppressed_state
        )

    row = struct(
        "tick", *(name for name in events.columns if name not in (key, "tick"))
    )
    rows = col("rows")
    initial_state = make_state(F.slice(rows, 1, 0), rows[0])
    remaining_rows = F.slice(rows, 2, size(rows))
    return (
        events.groupBy(key)
        .agg(sort_array(collect_list(row)).alias("rows"))
        .select(
            key,
            inline(
                aggregate(remaining_rows, initial_state, merge_row, get_emitted_rows)
            ),
        )
        .select(events.columns)
    )


def _throttle_by_pointer_jumping(
    events: DataFrame, key: str, weight_col: str, interval: int
) -> DataFrame:
    """Throttle by following successor pointers, doubling the jump distance each iteration.

    Starts from rows that follow a gap of at least ``interval``, since those are always emitted.
    """
    candidates = materialize(
        _with_successors(events, key, weight_col, interval), "throttle-rows"
    )
    emitted = candidates.filter("after_pause").select(key, "tick")
    pointers = candidates.filter("successor IS NOT NULL").select(
        key, "tick", "successor"
    )
    remaining = True
    while remaining:
        reached = pointers.join(emitted, [key, "tick"], "left_semi").select(
            key, "successor"
        )
        emitted = materialize(emitted.union(reached).distinct(), "throttle-passed")
        doubled = pointers.toDF(key, "tick", "middle").join(
            pointers.toDF(key, "middle", "successor"), [key, "middle"]
        )
        pointers, remaining = materialize_with_count(
            doubled.select(pointers.columns), "throttle-jumps"
        )
    return candidates.join(emitted, [key, "tick"], "left_semi").select(events.columns)


def _with_successors(
    events: DataFrame, key: str, weight_col: str, interval: int
) -> DataFrame:
    """Compute each row's total interval weight and next emitted tick, assuming it is emitted.

    Windows are partitioned by time block, with some overlap into adjacent blocks. A successor
    beyond that overlap follows a gap and is always emitted, so it needs no pointer.
    """
    tick = col("tick")
    block_size = INTERVALS_PER_BLOCK * interval
    block_range = [
        floor_to(tick - 2 * interval, block_size),
        floor_to(tick + interval, block_size),
    ]
    # Sort descending, because Spark evaluates preceding frames much faster than following frames.
    desc_window = Window.partitionBy(key, "block").orderBy(desc("tick"))
    after_interval = desc_window.rangeBetween(Window.unboundedPreceding, -interval)
    weight_after_interval = coalesce(F.sum(weight_col).over(after_interval), lit(0))
    derived_cols = {
        weight_col: F.sum(weight_col).over(desc_window) - weight_after_interval,
        "successor": F.min("tick").over(after_interval),
        "after_pause": coalesce(
            tick - lead("tick").over(desc_window) >= interval, lit(True)
        ),
    }
    return (
        events.withColumn("block", explode(sequence(*block_range, lit(block_size))))
        .withColumns(derived_cols)
        .filter(col("block") == floor_to(tick, block_size))
    )
