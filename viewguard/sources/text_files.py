"""Read text files into DataFrames and restore archived rows to text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    repeat,
    replace,
    substring_index,
    url_decode,
    when,
)

from viewguard.functions.clock import floor_to
from viewguard.operators.partitions import spread
from viewguard.operators.timelines import with_running_aggregates
from viewguard.session import get_shuffle_partitions
from viewguard.storage.scratch import new_scratch_path

RECORDS_PER_PART = 50_000

# A part's partition directory encodes the original file name and the part's record offset.
_PART_FOLDER_PATTERN = r"/archived=([^/]*)@(-?\d+)/[^/]*\z"


def get_original_path(path_col: str) -> Column:
    """Return the original path of a :func:`write_files` part; leave other paths unchanged."""
    path = col(path_col)
    escaped = regexp_extract(path, _PART_FOLDER_PATTERN, 1)
    # The name is escaped twice: as a partition value and again as part of a URI.
    return when(escaped == "", path).otherwise(_unescape(_unescape(escaped)))


def get_record_offset(path_col: str) -> Column:
    """Return a :func:`write_files` part's record offset in its source file; 0 for other files."""
    return coalesce(
        regexp_extract(path_col, _PART_FOLDER_PATTERN, 2).try_cast("long"), lit(0)
    )


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` recursively into ``file_path`` and ``line`` columns."""
    return _scan_text_files(spark, folder).select("_metadata.file_path", "line")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_path``, ``line_no`` and ``line``. Large files are numbered split by split."""
    lines = _scan_text_files(spark, folder).select(
        col("_metadata.file_path").alias("stored_file"),
        col("_metadata.file_block_start").alias("tick"),
        monotonically_increasing_id().alias("place"),
        get_original_path("_metadata.file_path").alias("file_path"),
        "line",
    )
    numbered = with_running_aggregates(
        lines,
        ["stored_file"],
        {"line_no": (F.sum, lit(1))},
        block=1,
        tie_break=["place"],
    )
    line_no = get_record_offset("stored_file") + col("line_no")
    return numbered.select("file_path", line_no.alias("line_no"), "line")


def _scan_text_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("line STRING").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )


def write_files(
    records: DataFrame, folder: str, records_per_part: int = RECORDS_PER_PART
) -> None:
    """Reconstruct the source files of ``records`` under ``folder``, which must not exist yet.

    The first three columns are the file name, the 1-based record position, and the record as text
    or bytes, which is written unchanged. Output is partitioned by original folder, then by file.
    Large files are split into parts that are written in parallel. An optional fourth column holds
    the file header, which is prepended to each part. Without it, missing positions are padded with
    empty lines to preserve line numbers.
    """
    file_path, position, content, *header = (col(column) for column in records.columns)
    offset = floor_to(position - 1, records_per_part)
    prev_position = lag(position).over(
        Window.partitionBy("folder", "archived").orderBy(position)
    )
    if header:
        header_line = concat(header[0].cast("string"), lit("\n"))
        prefix = when(prev_position.isNull(), header_line).otherwise("")
    else:
        prefix = repeat(
            lit("\n"), (position - coalesce(prev_position, offset) - 1).cast("int")
        )
    partition_cols = {
        "folder": _parent_folder(file_path),
        "archived": concat_ws("@", file_path, offset),
    }
    (
        records.withColumns(partition_cols)
        .repartition(get_shuffle_partitions(records.sparkSession), *partition_cols)
        .select(
            *partition_cols,
            position,
            concat(prefix, content.cast("string")).alias("value"),
        )
        .sortWithinPartitions(*partition_cols, position)
        .drop(position)
        .write.partitionBy(*partition_cols)
        .text(folder)
    )


def restore_files(records: DataFrame, records_per_part: int = RECORDS_PER_PART) -> str:
    """Restore an archive table to a new scratch folder with :func:`write_files`; return the path."""
    folder = new_scratch_path(records.sparkSession, "restored")
    write_files(records, folder, records_per_part)
    return folder


def restore_folders(lines: DataFrame, depth: int = 3) -> str:
    """Restore archived lines to a new scratch folder, keeping only the top ``depth`` path levels.

    For jobs that need neither source file names nor line numbers. Unlike
    :func:`restore_files`, this does not sort the lines, and writes a few large files.
    """
    path_prefix = substring_index(_parent_folder(col("file_path")), "/", depth).alias(
        "folder"
    )
    df = spread(lines, "file_path", "line_no").select(path_prefix, "line")
    folder = new_scratch_path(lines.sparkSession, "restored")
    df.write.partitionBy("folder").text(folder)
    return folder


def _parent_folder(file_path: Column) -> Column:
    return regexp_extract(file_path, "^(.*)/", 1)
