"""Parse JSON view events from raw files and payloads, and serialize them as payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from viewguard.functions.clock import parse_iso_timestamp
from viewguard.functions.payloads import with_pushdown_barrier, parse_json_object
from viewguard.schemas import VIEW_FIELDS
from viewguard.sources.text_files import read_lines

# Parse every field as a string first, so one malformed value does not affect the other fields.
_RAW_VIEW_SCHEMA = f"STRUCT<{', '.join(f'{name}: STRING' for name in VIEW_FIELDS)}>"

_PAYLOAD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


def is_blank(text_col: str = "line") -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~col(text_col).rlike(r"\S")


def parse_views(df: DataFrame, json_col: str = "line") -> DataFrame:
    """Add the five view fields and ``readable``, true if ``json_col`` is a single JSON object.

    Missing fields are null, numbers are read as strings, and unknown fields are ignored. ``ts`` is
    null unless it is an ISO-8601 instant. All five fields are null if ``readable`` is false.
    """
    fields = {name: col("_view")[name] for name in VIEW_FIELDS}
    fields["ts"] = parse_iso_timestamp(fields["ts"])
    return (
        df.withColumn(
            "_view",
            with_pushdown_barrier(parse_json_object(json_col, _RAW_VIEW_SCHEMA)),
        )
        .withColumns({"readable": col("_view").isNotNull(), **fields})
        .drop("_view")
    )


def read_view_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON Lines files under ``folder`` recursively, one view per non-blank line.

    Each row has its ``file_path`` and raw ``line`` as well as the columns from :func:`parse_views`.
    """
    return parse_views(read_lines(spark, folder).filter(~is_blank()))


def serialize_view() -> Column:
    """Serialize a view as one line of JSON with all five keys and ``ts`` in whole UTC seconds."""
    return to_json(struct(*VIEW_FIELDS), _PAYLOAD_JSON_OPTIONS)
