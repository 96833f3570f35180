"""Parse and build stream record envelopes. Decoding supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    base64,
    col,
    collect_list,
    format_string,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from viewguard.functions.clock import floor_div, from_epoch_seconds
from viewguard.functions.payloads import (
    decode_base64_text,
    with_pushdown_barrier,
    parse_json_ints,
)
from viewguard.operators.partitions import spread
from viewguard.schemas import COUNT_ENVELOPE_SCHEMA, VIEW_ENVELOPE_SCHEMA
from viewguard.sources.views import parse_views

RECORDS_PER_ENVELOPE = 512

# Handler event schemas: the same fields as the envelopes, using the stream service's JSON names.
_VIEW_EVENT_SCHEMA = """
    Records ARRAY<STRUCT<
        kinesis: STRUCT<
            kinesisSchemaVersion: STRING,
            partitionKey: STRING,
            sequenceNumber: STRING,
            data: STRING,
            approximateArrivalTimestamp: DOUBLE>,
        eventSource: STRING>>
"""
_COUNT_EVENT_SCHEMA = """
    invocationId STRING,
    applicationArn STRING,
    records ARRAY<STRUCT<
        recordId: STRING,
        lambdaDeliveryRecordMetadata: STRUCT<retryHint: INT>,
        data: STRING>>
"""


def parse_view_events(events: DataFrame, json_col: str = "value") -> DataFrame:
    """Parse JSON handler events into view envelopes. Events have no ID, so their hash is used."""
    envelope = struct(
        xxhash64(json_col), from_json(json_col, _VIEW_EVENT_SCHEMA)["Records"]
    )
    return events.select(
        inline(array(envelope.cast(f"STRUCT<{VIEW_ENVELOPE_SCHEMA}>")))
    )


def parse_count_events(events: DataFrame, json_col: str = "value") -> DataFrame:
    """Parse JSON handler events into count envelopes."""
    envelope = from_json(json_col, _COUNT_EVENT_SCHEMA)
    return events.select(
        inline(array(envelope.cast(f"STRUCT<{COUNT_ENVELOPE_SCHEMA}>")))
    )


def explode_view_records(envelopes: DataFrame) -> DataFrame:
    """Explode view envelopes into one row per record, with its metadata and encoded ``data``."""
    record = col("record.kinesis")
    return _explode_records(envelopes, "batch_id").select(
        "batch_id",
        "record_no",
        record["partition_key"].alias("partition_key"),
        record["sequence_number"].alias("sequence_number"),
        from_epoch_seconds(record["approximate_arrival_timestamp"]).alias("arrived_at"),
        record["data"].alias("data"),
    )


def decode_view_records(envelopes: DataFrame) -> DataFrame:
    """Extend :func:`explode_view_records` with the decoded ``payload``, view fields and ``status``.

    The status is ``unreadable`` if the data is not a base64-encoded UTF-8 JSON object, ``no_ip`` if
    the object has no IP address, and ``ok`` otherwise.
    """
    records = explode_view_records(envelopes).withColumn(
        "payload", decode_base64_text("data")
    )
    status = (
        when(~col("readable"), "unreadable")
        .when(col("user_ip").isNull(), "no_ip")
        .otherwise("ok")
    )
    return parse_views(records, "payload").withColumn("status", status).drop("readable")


def decode_count_records(envelopes: DataFrame) -> DataFrame:
    """Decode item-count envelopes into one row per record.

    ``item_id`` and ``items_count`` are each null unless the payload has them as JSON integers that
    fit INT; an invalid field does not affect the other.
    """
    record = col("record")
    parsed = parse_json_ints(
        decode_base64_text(record["data"]), "item_id", "items_count"
    )
    return (
        _explode_records(envelopes, "invocation_id")
        .withColumn("payload", with_pushdown_barrier(parsed))
        .select(
            "invocation_id",
            "record_no",
            record["record_id"].alias("record_id"),
            record["delivery_metadata"]["retry_hint"].alias("retry_hint"),
            record["data"].alias("data"),
            "payload.*",
        )
    )


def build_count_envelopes(
    counts: DataFrame, id_prefix: str, application_arn: str
) -> DataFrame:
    """Batch sorted ``item_id`` and ``items_count`` rows into envelopes of consecutive records."""

    def format_id(index_col: str) -> Column:
        return format_string("%s-%019d", lit(id_prefix), index_col)

    payload = to_json(struct("item_id", "items_count")).cast("binary")
    record = struct(
        format_id("place").alias("record_id"),
        struct(lit(0).alias("retry_hint")).alias("delivery_metadata"),
        base64(payload).alias("data"),
    )
    return (
        counts.withColumn("place", monotonically_increasing_id())
        .groupBy(floor_div(col("place"), RECORDS_PER_ENVELOPE).alias("envelope"))
        .agg(sort_array(collect_list(record)).alias("records"))
        .select(format_id("envelope"), lit(application_arn), "records")
        .toDF("invocation_id", "application_arn", "records")
    )


def _explode_records(envelopes: DataFrame, id_col: str) -> DataFrame:
    """Explode ``records`` with the envelope ID and 1-based ``record_no``; skip null/empty lists."""
    records = envelopes.select(id_col, posexplode("records").alias("index", "record"))
    return spread(records, id_col, "index").withColumn("record_no", col("index") + 1)
