"""Backfill a streaming job by replaying a stored table in its original order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros, when

from viewguard.operators.joins import lookup_join
from viewguard.storage.folders import Folder
from viewguard.streaming.job import StreamJob

MIN_REPLAY_BATCHES = 2
ROWS_PER_CORE = 2_000_000
MIN_ROWS_PER_FILE = 20_000


def replay(df: DataFrame, order_key: Column, job: StreamJob) -> None:
    """Replay a table into a watched directory in ordered batches, running the job after each one.

    Batches are staged under the job's path, so an interrupted replay resumes where it stopped and
    rerunning a completed replay is a no-op.
    """
    spark = df.sparkSession
    replay_dir = Folder(df.sparkSession, f"{job.path}/replay")
    if replay_dir.exists("ended"):
        return
    replay_dir.publish(
        "feed", lambda path: _write_replay_batches(df, order_key, f"{path}/pending")
    )
    pending_dir, input_dir = (
        Folder(spark, replay_dir.child(f"feed/{name}")) for name in ("pending", "in")
    )
    input_dir.create()
    stream = spark.readStream.schema(df.schema).parquet(
        input_dir.path, recursiveFileLookup=True
    )
    if input_dir.names():
        job.catch_up(stream)
    for batch_index in sorted(
        int(name.removeprefix("delivery=")) for name in pending_dir.names()
    ):
        input_dir.take_in(
            pending_dir.child(f"delivery={batch_index}"), str(batch_index)
        )
        job.catch_up(stream)
    replay_dir.write_text("ended", "")
    replay_dir.discard_own("feed")


def replay_views(views: DataFrame, job: StreamJob) -> None:
    """Replay views in arrival order, then finish the job."""
    replay(views, unix_micros("arrived_at"), job)
    job.finish()


def replay_files(df: DataFrame, job: StreamJob) -> None:
    """Replay archived files in arrival order, keeping all rows of a ``file_path`` in one batch."""
    file_arrivals = df.groupBy("file_path").agg(
        unix_micros(F.min("arrived_at")).alias("file_tick")
    )
    replay(
        lookup_join(df, file_arrivals, "file_path", measure=True), col("file_tick"), job
    )


def _write_replay_batches(df: DataFrame, order_key: Column, path: str) -> None:
    """Write ``df`` in batches split at quantiles of the integer ``order_key``.

    Each batch targets about ``ROWS_PER_CORE`` rows per core. No shuffle is needed, since rows
    within a micro-batch are unordered.
    """
    row_count = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_batches = max(
        MIN_REPLAY_BATCHES, math.ceil(row_count / (num_cores * ROWS_PER_CORE))
    )
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(order_key, probabilities, 100 * num_batches)).first()[
            0
        ]
        or []
    )
    writer = df.withColumn(
        "delivery", _count_boundaries_below(order_key, boundaries)
    ).write.partitionBy("delivery")
    rows_per_file = max(MIN_ROWS_PER_FILE, row_count // (num_batches * num_cores))
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def _count_boundaries_below(
    value: Column, boundaries: list[int], offset: int = 0
) -> Column:
    """Count the ascending ``boundaries`` that are less than ``value``, using binary search."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    upper = _count_boundaries_below(value, boundaries[mid + 1 :], offset + mid + 1)
    return when(value > boundaries[mid], upper).otherwise(
        _count_boundaries_below(value, boundaries[:mid], offset)
    )
