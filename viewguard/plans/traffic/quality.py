"""Quality checks on producer data: malformed lines, schema drift, missing and duplicate views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    map_entries,
    min_by,
    regexp_replace,
    reverse,
    sha2,
    size,
    struct,
    substr,
    substring,
    unhex,
    when,
)

from viewguard.functions.fields import digits_as_int
from viewguard.functions.payloads import with_pushdown_barrier, parse_json_object
from viewguard.functions.predicates import present
from viewguard.schemas import VIEW_FIELDS
from viewguard.sources.envelopes import decode_count_records, decode_view_records
from viewguard.sources.views import is_blank, parse_views

_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
# Maps a value's first character to its JSON type, once every string has been prefixed with "s".
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def summarise_file_quality(lines: DataFrame) -> DataFrame:
    """Count the blank, malformed, incomplete, valid and duplicate lines in each file.

    A line is a duplicate if its text appears earlier in the same file or in a file that sorts
    before it. A file's duplicate count is therefore its non-blank lines minus its first
    occurrences, so only a hash and a file path need to be shuffled per distinct line.
    """
    readable = col("readable")
    missing_ip = col("user_ip").isNull()
    invalid_item = digits_as_int("item_id").isNull()
    invalid_ts = col("ts").isNull()
    file_stats = (
        parse_views(lines)
        .groupBy("file_path")
        .agg(
            count("*").alias("total_lines"),
            count_if(~readable & is_blank()).alias("blank_lines"),
            count_if(~readable & ~is_blank()).alias("malformed_lines"),
            count_if(readable & missing_ip).alias("no_ip"),
            count_if(readable & invalid_item).alias("bad_item"),
            count_if(readable & invalid_ts).alias("bad_ts"),
            count_if(~(missing_ip | invalid_item | invalid_ts)).alias("good_lines"),
        )
    )
    first_seen_counts = (
        lines.filter(~is_blank())
        .groupBy(unhex(sha2("line", 256)))
        .agg(F.min("file_path").alias("file_path"))
        .groupBy("file_path")
        .count()
    )
    duplicate_count = (
        col("total_lines") - col("blank_lines") - coalesce("count", lit(0))
    )
    return file_stats.join(first_seen_counts, "file_path", "left").select(
        *file_stats.columns, duplicate_count.alias("repeated_lines")
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile the occurrences of each top-level key and JSON type in lines that are JSON objects.

    In a map of strings, the string "1" and the number 1 are indistinguishable. Prefixing every
    JSON string with a marker before parsing preserves the type.
    """
    prefixed_json = regexp_replace("line", _JSON_STRING_PATTERN, '"s$1')
    entries = map_entries(parse_json_object(prefixed_json, "MAP<STRING, STRING>"))
    json_type = when(col("initial").isNull(), "null")
    for first_char, type_name in _JSON_TYPES.items():
        json_type = json_type.when(col("initial") == first_char, type_name)
    return (
        lines.select("file_path", with_pushdown_barrier(entries).alias("entries"))
        .select("file_path", inline(_deduplicate_keys_keep_last(col("entries"))))
        .withColumn("initial", substring("value", 1, 1))
        .groupBy("file_path", "key", json_type.otherwise("number").alias("json_type"))
        .count()
        .groupBy(substr("key", lit(2)).alias("field_name"), "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            count("*").alias("file_count"),
            F.min("file_path").alias("first_file"),
        )
        .withColumn("declared", col("field_name").isin(*VIEW_FIELDS))
    )


def _deduplicate_keys_keep_last(entries: Column) -> Column:
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def reconcile(envelopes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the parseable views whose record counts differ between the stream and the files."""
    stream_views = decode_view_records(envelopes).filter(col("status") != "unreadable")
    file_views = parse_views(lines).filter("readable")
    return (
        stream_views.select(*VIEW_FIELDS, lit(True).alias("streamed"))
        .union(file_views.select(*VIEW_FIELDS, lit(False)))
        .groupBy(*VIEW_FIELDS)
        .agg(
            count_if("streamed").alias("stream_copies"),
            count_if(~col("streamed")).alias("file_copies"),
        )
        .filter("stream_copies != file_copies")
    )


def deduplicate_views(views: DataFrame) -> DataFrame:
    """Return each distinct view with its first and last arrival times and occurrence count."""
    return views.groupBy(*VIEW_FIELDS).agg(
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        count("*").alias("copies"),
    )


def deduplicate_count_retries(envelopes: DataFrame) -> DataFrame:
    """Deduplicate item counts by ``record_id``, keeping the first delivery attempt's values."""
    attempt_order = struct(
        col("retry_hint").isNull(), "retry_hint", "invocation_id", "record_no"
    )
    return (
        decode_count_records(envelopes)
        .filter(present("record_id"))
        .groupBy("record_id")
        .agg(
            min_by(struct("item_id", "items_count"), attempt_order).alias("first"),
            count("*").alias("deliveries"),
            F.max("retry_hint").alias("max_retry_hint"),
        )
        .select("record_id", "first.*", "deliveries", "max_retry_hint")
    )
