"""Readers for the standard tables in a data directory, each stored as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewguard.schemas import TABLE_SCHEMAS


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables in the order given."""
    return [load_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files in place as a stream, in no guaranteed order.

    Each micro-batch reads up to ``files_per_batch`` files, by default four per cluster core.
    """
    max_files = files_per_batch or 4 * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files
    )
    # The file source requires a directory unless the path is a glob, which can match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
