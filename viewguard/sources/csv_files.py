"""Read Windows-1252 CSV with a header and RFC 4180 quoting, preserving field values.

Files and archive tables are read into the same *record* schema: ``file_path``, an ascending
``position``, the decoded ``text`` and the file's ``header``. ``text`` is null for headers and empty
records. All splitting, padding and rejection of records is handled by :func:`parse_fields`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    decode,
    first,
    format_string,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    struct,
    transform,
    translate,
    when,
)

from viewguard.functions.payloads import with_pushdown_barrier
from viewguard.operators.joins import lookup_join
from viewguard.operators.partitions import spread
from viewguard.sources.text_files import (
    get_original_path,
    get_record_offset,
    restore_files,
)

# Spark's defaults would treat backslashes as escapes.
_CSV_OPTIONS = {"escape": '"', "multiLine": "true", "recursiveFileLookup": "true"}

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\n]*+'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_EMPTY_NAME = b'""'

# Windows-1252 differs from Latin-1 only in these bytes; the undefined ones become U+FFFD.
_WINDOWS_1252_SPECIFIC_BYTES = bytes(range(0x80, 0xA0))


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records from all files under ``input_dir``.

    Multiline fields make the files unsplittable, so parallelism depends on the number of files.
    They also mean that an unclosed quote extends into subsequent records.
    """
    # Spark puts the raw text of records that don't match this one-field schema in the
    # corrupt-record column.
    raw_df = (
        spark.read.schema("only STRING, text STRING")
        .options(**_CSV_OPTIONS)
        .csv(input_dir, encoding="ISO-8859-1", columnNameOfCorruptRecord="text")
    )
    indexed_df = raw_df.select(
        col("_metadata.file_path").alias("stored_file"),
        monotonically_increasing_id().alias("place"),
        struct("only", "text").alias("record"),
    )
    escaped_field = replace(coalesce("record.only", lit("")), lit('"'), lit('""'))
    text = coalesce(
        btrim("record.text", lit("\r\n")), format_string('"%s"', escaped_field)
    )
    file_window = Window.partitionBy("stored_file").orderBy("place")
    row_number = F.row_number().over(file_window)
    return indexed_df.withColumn("text", _latin_1_to_windows_1252(text)).select(
        get_original_path("stored_file").alias("file_path"),
        (get_record_offset("stored_file") + row_number).alias("position"),
        when(row_number > 1, col("text")).alias("text"),
        first("text").over(file_window).alias("header"),
    )


def decode_archived_records(archive: DataFrame) -> DataFrame:
    """Decode records from a table of ``file_path``, 1-based ``record_no`` and ``raw_bytes``."""
    return _decode_records(
        _join_headers(spread(archive, "file_path", "record_no"), archive)
    )


def restore_and_read_records(archive: DataFrame) -> DataFrame:
    """Like :func:`decode_archived_records`, but round-trip through files in scratch space.

    Malformed records would corrupt adjacent records in a file, so they are decoded directly.
    """
    is_valid_record, is_valid_header = (
        _decode_latin_1(name).rlike(_VALID_RECORD_PATTERN)
        for name in ("raw_bytes", "header")
    )
    data_rows = _join_headers(archive.filter("record_no != 1"), archive)
    header = when(is_valid_header & (length("header") > 0), col("header")).otherwise(
        _EMPTY_NAME
    )
    valid_rows = data_rows.filter(is_valid_record).select(
        "file_path", "record_no", "raw_bytes", header.alias("header")
    )
    restored_records = read_records(archive.sparkSession, restore_files(valid_rows))
    return restored_records.union(_decode_records(data_rows.filter(~is_valid_record)))


def parse_fields(records: DataFrame, num_fields: Column | None = None) -> DataFrame:
    """Parse each record into a ``fields`` array of unquoted values, with empty values as null.

    Short records are padded to ``num_fields`` in both ``fields`` and ``text``. ``fields`` is null
    for records with too many fields, an unclosed quote or an unquoted line break. If ``num_fields``
    is omitted, it is inferred from the header, whose fields are added as ``names``.
    """
    if num_fields is None:
        records = records.withColumn(
            "names", with_pushdown_barrier(_split_fields("header"))
        )
        num_fields = array_size("names")
    num_missing = num_fields - array_size("fields")
    padded_fields = concat(
        "fields", array_repeat(lit(None).cast("string"), num_missing)
    )
    return records.withColumn(
        "fields", with_pushdown_barrier(_split_fields("text"))
    ).withColumns(
        {
            "text": concat("text", repeat(lit(","), greatest(num_missing, lit(0)))),
            "fields": when(num_missing >= 0, padded_fields),
        }
    )


def read_utf8(spark: SparkSession, input_dir: str, columns: Sequence[str]) -> DataFrame:
    """Read the UTF-8 CSV files under ``input_dir``, mapping fields to ``columns`` by position."""
    schema = ", ".join(f"`{name}` STRING" for name in columns)
    return spark.read.schema(schema).options(**_CSV_OPTIONS).csv(input_dir, header=True)


def _join_headers(df: DataFrame, archive: DataFrame) -> DataFrame:
    header_rows_by_file = archive.filter("record_no = 1").groupBy("file_path")
    headers = header_rows_by_file.agg(F.min("raw_bytes").alias("header"))
    return lookup_join(df, headers, "file_path", "left", measure=True)


def _decode_records(df: DataFrame) -> DataFrame:
    has_data = (col("record_no") != 1) & (length("raw_bytes") > 0)
    return df.select(
        "file_path",
        col("record_no").alias("position"),
        when(has_data, _latin_1_to_windows_1252(_decode_latin_1("raw_bytes"))).alias(
            "text"
        ),
        _latin_1_to_windows_1252(_decode_latin_1("header")).alias("header"),
    )


def _split_fields(col_name: str) -> Column:
    def unquote(field: Column) -> Column:
        stripped = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
        unescaped = when(field.startswith('"'), replace(stripped, lit('""'), lit('"')))
        return when(~field.isin("", '""'), unescaped.otherwise(field))

    fields = regexp_extract_all(
        concat(col_name, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(col(col_name).rlike(_VALID_RECORD_PATTERN), transform(fields, unquote))


def _decode_latin_1(col_name: str) -> Column:
    return decode(col_name, "ISO-8859-1")


def _latin_1_to_windows_1252(latin_1: Column) -> Column:
    """Remap the 32 characters that differ, since Spark needs a legacy setting for Windows-1252."""
    translated = translate(
        latin_1,
        _WINDOWS_1252_SPECIFIC_BYTES.decode("latin-1"),
        _WINDOWS_1252_SPECIFIC_BYTES.decode("cp1252", "replace"),
    )
    return when(octet_length(latin_1) == length(latin_1), latin_1).otherwise(translated)
