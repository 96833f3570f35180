"""Expanding, numbering and ranking rows without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from viewguard.session import get_shuffle_partitions
from viewguard.storage.scratch import materialize

COPIES_PER_CHUNK = 10_000

# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def repeat_rows(
    df: DataFrame,
    count_col: str,
    order_by: Sequence[Column | str] = (),
    chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Large counts are split into chunks, which are repartitioned before being exploded.
    With ``order_by``, the same shuffle also sorts the result across and within partitions.
    """
    columns = [name for name in df.columns if name != count_col]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunks = df.withColumn(
        "_done", explode(sequence(lit(0), col(count_col) - 1, lit(chunk)))
    )
    if order_by:
        chunks = chunks.repartitionByRange(num_partitions, *order_by, "_done")
        chunks = chunks.sortWithinPartitions(*order_by)
    else:
        chunks = chunks.repartition(num_partitions, *columns, "_done")
    num_copies = least(col(count_col) - col("_done"), lit(chunk)).cast("int")
    return chunks.select(*columns, explode(array_repeat(lit(0), num_copies))).select(
        columns
    )


def with_row_number(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Prepend consecutive, 1-based row numbers to an already sorted DataFrame.

    Rows are numbered within each partition and materialized to fix the partitioning. Each
    partition's numbers are then shifted by one offset: the row count of all preceding partitions.
    """
    materialized = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    starts = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_start = expr(f"array({', '.join(f'{start}L' for start in starts)})")[
        partition_id
    ]
    row_offset = col("_id").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return materialized.select(
        (partition_start + row_offset).alias(output_col), *sorted_df.columns
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit to each input partition before the shuffle, so no single task
    receives all rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
