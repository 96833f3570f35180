"""Load request files into the run log as they arrive in a watched directory."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, unix_seconds

from viewguard.functions.clock import HOUR, floor_to
from viewguard.plans.loads.run_log import LoadReport, RunLog, is_valid_entry
from viewguard.schemas import RUN_ENTRY_SCHEMA
from viewguard.storage.folders import Folder
from viewguard.streaming.job import StreamJob


def read_request_stream(
    spark: SparkSession, input_dir: str, file_format: str = "json"
) -> DataFrame:
    """Stream entries from the files in ``input_dir``, adding each file's path and arrival time."""
    reader = spark.readStream.schema(RUN_ENTRY_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.load(input_dir, file_format).select(
        "*",
        "_metadata.file_path",
        col("_metadata.file_modification_time").alias("arrived_at"),
    )


class ArrivalLoader(StreamJob):
    """Appends valid entries from incoming files to a run log, which quarantines the invalid ones.

    ``completions`` has one row per file with the log's row count after that file, accumulated by
    arrival time and then by path. All rows of a file must be in the same micro-batch, as they are
    with a file source.
    """

    def __init__(self, spark: SparkSession, path: str, run_log: RunLog) -> None:
        super().__init__(spark, path)
        self._run_log = run_log
        # Namespace load IDs: other streams may write to this log, and their batch IDs also start at 0.
        self._load_prefix = uuid.uuid5(uuid.NAMESPACE_URL, path).hex
        self.markers = Folder(spark, f"{path}/markers")
        self.completions = self._output(
            "completions",
            "file_path STRING, arrived_at TIMESTAMP, appended_rows BIGINT, rejected_rows BIGINT, "
            "table_rows BIGINT",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        report = self._run_log.load(f"{self._load_prefix}-{batch_id}", batch)
        file_stats = batch.groupBy("file_path").agg(
            F.min("arrived_at").alias("arrived_at"),
            count_if(is_valid_entry()).alias("appended_rows"),
            count_if(~is_valid_entry()).alias("rejected_rows"),
        )
        self.completions.append(
            batch_id, _with_cumulative_row_count(file_stats, report)
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Load all available files, then write a completion marker named after the run's start time."""
        started_at = datetime.now(UTC)
        super().catch_up(stream)
        self.markers.write_text(f"completed_{started_at:%Y%m%dT%H%M%S.%f}Z", "")


def _with_cumulative_row_count(file_stats: DataFrame, report: LoadReport) -> DataFrame:
    """Add the log's row count after each file, as a per-hour running sum plus that hour's offset."""
    file_stats = file_stats.withColumn(
        "hour", floor_to(unix_seconds("arrived_at"), HOUR)
    )
    row_count = report.table_rows - report.load_rows
    offset_entries = []
    for hour, appended_rows in sorted(
        file_stats.groupBy("hour").sum("appended_rows").collect()
    ):
        offset_entries.append(f"{hour}L, {row_count}L")
        row_count += appended_rows
    hour_offset = expr(
        f"CAST(map({', '.join(offset_entries)}) AS MAP<BIGINT, BIGINT>)[hour]"
    )
    hour_window = Window.partitionBy("hour").orderBy("arrived_at", "file_path")
    return file_stats.withColumn(
        "table_rows", hour_offset + F.sum("appended_rows").over(hour_window)
    )
