"""Helpers for estimating DataFrame sizes and balancing partitions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from viewguard.session import get_shuffle_partitions

# Default Parquet row group size. A row group is the smallest file split that a task can read.
ROW_GROUP_BYTES = 128 * 2**20
MAX_ROWS_PER_FILE = 20_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_file_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= broadcast_threshold(df.sparkSession)


def compute_num_partitions(
    spark: SparkSession, total_work: float, work_per_task: int
) -> int:
    """Return a partition count that keeps cores busy and caps tasks at about ``work_per_task``.

    Intended for data that expands after a shuffle, where Spark would size partitions by the
    shuffled bytes alone.
    """
    min_partitions = min(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(total_work / work_per_task))


def spread(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition rows that are expensive to decode if their scan might leave cores idle.

    Raw JSON compresses tenfold in Parquet, so a modest table or micro-batch is read by only one or
    two tasks. Streaming inputs and inputs with a file or row group per core are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) >= num_cores * ROW_GROUP_BYTES:
        return df
    return (
        df
        if len(df.inputFiles()) >= num_cores
        else df.repartition(num_cores, *unique_key)
    )


def with_salt(df: DataFrame, salt_col: str) -> DataFrame:
    """Add a pseudorandom salt for splitting hot keys, which varies even between duplicate rows.

    A recomputed task may receive its rows in a different order but must assign the same salts. The
    salt is therefore deterministic: a hash of the row's position after sorting its partition.
    """
    sorted_df = df.sortWithinPartitions(xxhash64(*df.columns), *df.columns)
    return sorted_df.withColumn(salt_col, F.hash(monotonically_increasing_id()))


def repartition_for_write(df: DataFrame, key: str) -> DataFrame:
    """Range-partition evenly, with few keys per partition, to write a few large files per key."""
    return with_salt(df, "_salt").repartitionByRange(key, "_salt").drop("_salt")


def create_partitioned_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that partitions by ``partition_cols`` and caps the rows per file."""
    return df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
        *partition_cols
    )
