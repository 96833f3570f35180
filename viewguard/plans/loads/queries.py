"""Auxiliary load jobs that run on the standard tables in a data directory."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json

from viewguard.plans.loads import crashes
from viewguard.plans.loads.run_log import RunLog, with_ids_and_timestamp
from viewguard.sources.csv_files import (
    decode_archived_records,
    restore_and_read_records,
)
from viewguard.sources.tables import load_table
from viewguard.sources.text_files import restore_files
from viewguard.storage.scratch import materialize, new_scratch_path

DEFAULT_LOAD_TIME = datetime(2025, 3, 11)


def crash_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes per year from the UTF-8 copy of the windows-1252 files."""
    files = crashes.CrashFiles(spark, new_scratch_path(spark, "crash-files"))
    counts, _ = crashes.convert_and_count(
        files, _load_crash_files(spark, data_dir), by_header=False
    )
    return counts


def crash_csv_to_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the crash files to UTF-8 and read the records back."""
    files = crashes.CrashFiles(spark, new_scratch_path(spark, "crash-files"))
    files.convert(_load_crash_files(spark, data_dir))
    return files.read()


def crash_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load crash files of any schema; count records and non-missing values per year and column."""
    files = crashes.CrashFiles(spark, new_scratch_path(spark, "crash-files"))
    files.load_by_header(
        decode_archived_records(load_table(spark, data_dir, "crash_csv_records"))
    )
    return crashes.count_values_by_year(files.table.read())


def crash_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each crash column's type from all its values."""
    return crashes.profile_columns(_load_crash_records(spark, data_dir))


def crash_records_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crash records cast to their inferred column types."""
    return crashes.with_inferred_types(_load_crash_records(spark, data_dir))


def crash_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten valid crash records, for inspecting a batch before it is loaded."""
    return crashes.preview_records(_load_crash_records(spark, data_dir))


def crash_year_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly crash counts as one JSON object that a scheduler can pass downstream."""
    by_year = crashes.to_year_map(
        crashes.count_records_by_year(_load_crash_records(spark, data_dir))
    )
    return by_year.select(to_json("crashes_by_year").alias("crashes_by_year"))


def run_log_stamp_and_append(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Load historical entries into a new run log, then append one timestamped entry per request."""
    run_log = RunLog(spark, new_scratch_path(spark, "run-log"))
    run_log.load("history", load_table(spark, data_dir, "run_log"))
    report = run_log.load(
        "requests",
        with_ids_and_timestamp(load_table(spark, data_dir, "run_requests"), load_time),
    )
    return run_log.read().withColumn("table_rows", lit(report.table_rows).cast("long"))


def _load_crash_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return restore_and_read_records(load_table(spark, data_dir, "crash_csv_records"))


def _load_crash_records(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = load_table(spark, data_dir, "crash_csv_records")
    return crashes.to_standard_schema(decode_archived_records(archive))
