"""Publish stored views as keyed records to feed or replay the view stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, json_tuple, lit, nullif

from viewguard.schemas import VIEW_FIELDS
from viewguard.sources.views import serialize_view
from viewguard.storage.tables import AppendLog

RECORD_SCHEMA = "partition_key STRING, data STRING"
DEFAULT_PARTITION_KEY = "none"


def to_keyed_records(views: DataFrame) -> DataFrame:
    """Convert each view to a record with its IP as ``partition_key`` and its JSON as ``data``."""
    key = coalesce(nullif("user_ip", lit("")), lit(DEFAULT_PARTITION_KEY))
    return views.select(key.alias("partition_key"), serialize_view().alias("data"))


def publish_views(views: DataFrame, path: str, publication_id: str) -> AppendLog:
    """Append views to the feed at ``path``. The write is idempotent per ``publication_id``.

    Records are written without a shuffle, since repartitioning by key would skew a hot IP's
    records onto one task. Consumers read the feed with ``read_stream``.
    """
    feed = AppendLog(views.sparkSession, path, RECORD_SCHEMA)
    feed.append(publication_id, to_keyed_records(views))
    return feed


def with_payload_fields(records: DataFrame) -> DataFrame:
    """Add the five view fields from the JSON payload as string columns."""
    return records.select("*", json_tuple("data", *VIEW_FIELDS).alias(*VIEW_FIELDS))
